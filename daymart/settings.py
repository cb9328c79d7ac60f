"""Application settings: user thresholds, valid measurement ranges and time-of-day windows."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


@dataclass(frozen=True)
class Limits:
    """User preference thresholds for computing verdicts, applied when the mart is read.

    Each threshold is either a constant or a Column of per-row values.
    """

    max_bike_aqi: int | Column = 100
    max_bike_wind_kmh: float | Column = 35.0
    max_bike_precip_prob: int | Column = 40
    min_run_temp_c: float | Column = 4.0
    max_run_temp_c: float | Column = 30.0
    cheap_power_percentile: int | Column = 30

    def per_person(self) -> Limits:
        """Read thresholds from the matching profile columns, using these values for nulls."""
        names = [field.name for field in fields(self)]
        return Limits(
            **{name: coalesce(name, lit(getattr(self, name))) for name in names}
        )


@dataclass(frozen=True)
class Bounds:
    """An inclusive range, with no upper bound if ``high`` is None."""

    low: float
    high: float | None = None

    def holds(self, column: str | Column) -> Column:
        """Return whether the value is within the range, or null if the value is null."""
        value = col(column) if isinstance(column, str) else column
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


DEFAULT_LIMITS = Limits()

# Valid range for each measure. Out-of-range values indicate a sentinel or a unit mismatch.
TEMPERATURE_RANGE = Bounds(-60, 60)
RAIN_RANGE = Bounds(0, 100)
WIND_RANGE = Bounds(0)
AQI_RANGE = Bounds(0, 500)
MEASURE_RANGES = {
    "temperature_c": TEMPERATURE_RANGE,
    "precipitation_prob": RAIN_RANGE,
    "wind_speed_kmh": WIND_RANGE,
}

# Time-of-day windows, in local hours.
DAYLIGHT_HOURS = tuple(range(7, 21))
COMMUTE_HOURS = (8, 9, 17, 18)

# Data quality check thresholds.
FRESHNESS_WARN_HOURS = 8
FRESHNESS_LIMIT_HOURS = 24
COMPLETE_DAY_HOURS = 20

# Maximum length of a stored error message, in characters.
MAX_MESSAGE_LENGTH = 500

# Source names as they appear in the run ledger and source registry.
WEATHER_SOURCE = "weather"
AIR_SOURCE = "air_quality"
CALENDAR_SOURCE = "calendar"
TRANSIT_SOURCE = "transit"

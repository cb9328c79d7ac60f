"""Build the daily mart from hourly rows. The mart holds facts only; limits apply at read time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, when

from daymart.functions.clock import date_of
from daymart.functions.decimals import mean_to_tenth
from daymart.schemas import HOUR_KEY, MEASURE_COLUMNS, VERSION_ORDER
from daymart.session import built_once
from daymart.settings import COMMUTE_HOURS, DAYLIGHT_HOURS, TEMPERATURE_RANGE, Bounds


def stage(
    hourly: DataFrame, temperature_range: Bounds = TEMPERATURE_RANGE
) -> DataFrame:
    """Add the local date and hour, and drop rows with a null or out-of-range temperature."""
    return hourly.filter(temperature_range.holds("temperature_c")).select(
        *HOUR_KEY,
        date_of("valid_at").alias("valid_date"),
        hour("valid_at").cast("long").alias("valid_hour"),
        *MEASURE_COLUMNS,
        *VERSION_ORDER,
    )


def aggregate_daily(
    staged: DataFrame,
    by: Sequence[str] = ("location_name",),
    daylight_hours: Sequence[int] = DAYLIGHT_HOURS,
    commute_hours: Sequence[int] = COMMUTE_HOURS,
) -> DataFrame:
    """Compute daily metrics over the full day, daylight hours and commute hours.

    Daylight and commute metrics use conditional aggregation, so only one shuffle of partial
    aggregates is needed. A period with no values yields nulls without dropping the day's row.
    """
    aggregates = _daily_aggregates(tuple(daylight_hours), tuple(commute_hours))
    return staged.groupBy(*by, "valid_date").agg(*aggregates)


def daily_conditions(hourly: DataFrame) -> DataFrame:
    """Build the daily mart: one row per location and day with at least one valid hourly row."""
    return aggregate_daily(stage(hourly))


@built_once
def _daily_aggregates(
    daylight_hours: tuple[int, ...], commute_hours: tuple[int, ...]
) -> list[Column]:
    temperature, precip_prob, wind_speed = map(col, MEASURE_COLUMNS)
    is_daylight = col("valid_hour").isin(*daylight_hours)
    is_commute = col("valid_hour").isin(*commute_hours)
    return [
        count("*").alias("hours_observed"),
        F.round(F.min(temperature), 1).alias("temp_min_c"),
        F.round(F.max(temperature), 1).alias("temp_max_c"),
        mean_to_tenth(temperature).alias("temp_avg_c"),
        F.max(precip_prob).alias("precip_prob_max"),
        mean_to_tenth(wind_speed).alias("wind_avg_kmh"),
        F.round(F.max(wind_speed), 1).alias("wind_max_kmh"),
        mean_to_tenth(when(is_daylight, temperature)).alias("daylight_temp_avg_c"),
        F.max(when(is_daylight, precip_prob)).alias("daylight_precip_prob_max"),
        F.max(when(is_commute, precip_prob)).alias("commute_precip_prob_max"),
        F.round(F.max(when(is_commute, wind_speed)), 1).alias("commute_wind_max_kmh"),
        F.max("ingested_at").alias("last_ingested_at"),
    ]

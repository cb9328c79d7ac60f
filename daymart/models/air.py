"""Air quality validation, hourly aggregation and joins with weather data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    struct,
    when,
)

from daymart.functions.clock import (
    HOUR,
    date_of,
    floor_timestamp,
    timestamp_ntz_lit,
    to_local,
    units_between,
)
from daymart.functions.rules import any_of, bike_verdict, bike_verdict_with_air
from daymart.models.daily import stage
from daymart.models.places import with_timezone
from daymart.operators import checks, spread
from daymart.operators.checks import QualityCheck
from daymart.operators.merge import latest_per_key
from daymart.operators.timelines import with_lookback_max
from daymart.schemas import DAY_KEY, HOUR_KEY, READING_KEY
from daymart.settings import (
    AIR_SOURCE,
    AQI_RANGE,
    COMMUTE_HOURS,
    DEFAULT_LIMITS,
    FRESHNESS_LIMIT_HOURS,
    Limits,
)

PM25 = "pm25"
READING_VALID_FOR = timedelta(hours=3)


def is_valid_reading() -> Column:
    """Return whether a reading's AQI is within the valid range. The result is never null."""
    return any_of([AQI_RANGE.holds("aqi")])


def latest_valid_readings(raw_readings: DataFrame) -> DataFrame:
    """Return the latest valid version of each reading, ignoring invalid corrections."""
    return latest_per_key(
        raw_readings.filter(is_valid_reading()), READING_KEY, ["ingested_at"]
    )


def station_report(
    raw_readings: DataFrame, registry: DataFrame, as_of: datetime
) -> DataFrame:
    """Run freshness, value range and key uniqueness checks on each station's raw readings."""
    source_threshold = registry.filter(col("source") == AIR_SOURCE).select(
        "error_after_hours"
    )
    freshness_limit = coalesce(source_threshold.scalar(), lit(FRESHNESS_LIMIT_HOURS))
    metrics = (
        raw_readings.groupBy(*READING_KEY, "ingested_at")
        .agg(
            count("*").alias("copies"), count_if(~is_valid_reading()).alias("bad_rows")
        )
        .groupBy("station_id")
        .agg(
            units_between(F.max("ingested_at"), timestamp_ntz_lit(as_of), HOUR).alias(
                "age"
            ),
            F.sum("bad_rows").alias("bad_rows"),
            count_if(col("copies") > 1).alias("duplicate_keys"),
        )
    )
    age_hours = col("age")
    invalid_count = col("bad_rows")
    duplicate_count = col("duplicate_keys")
    station_checks = [
        QualityCheck("freshness", age_hours, age_hours < col("limit")),
        QualityCheck("value_ranges", invalid_count, invalid_count == 0),
        QualityCheck("grain_unique", duplicate_count, duplicate_count == 0),
    ]
    report = checks.report(
        metrics.withColumn("limit", freshness_limit), station_checks, by=["station_id"]
    )
    return report.drop("blocking", "detail")


def hourly_air(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Aggregate the current readings by location, pollutant and UTC hour."""
    group_keys = ["location_name", "pollutant", "hour_start"]
    with_hour = readings.withColumn("hour_start", floor_timestamp("measured_at", HOUR))
    partitioned = spread.repartition_by_range(
        with_hour.select(*group_keys, "station_id", "aqi"), group_keys, readings.count()
    )
    return partitioned.groupBy(*group_keys).agg(
        count("*").alias("readings"),
        count_distinct("station_id").alias("stations"),
        avg("aqi").alias("aqi_avg"),
        F.max("aqi").alias("aqi_max"),
        (F.max("aqi") > limits.max_bike_aqi).alias("over_bike_limit"),
    )


def enrich_mart_with_air(
    mart: DataFrame, readings: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add air quality metrics per local day. As in the rest of the mart, no limits are applied."""
    local_time = to_local("measured_at")
    commute_aqi = when(hour(local_time).isin(*COMMUTE_HOURS), col("aqi"))
    daily_air = (
        with_timezone(readings, locations)
        .groupBy("location_name", date_of(local_time).alias("valid_date"))
        .agg(
            count("*").alias("readings"),
            F.max("aqi").alias("aqi_max"),
            F.max(commute_aqi).alias("commute_aqi_max"),
        )
    )
    return mart.join(daily_air, list(DAY_KEY), "left").fillna(0, "readings")


def bike_verdicts_with_air(
    enriched_mart: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Override the weather-based verdict when commute AQI is too high. Missing AQI is ignored."""
    return enriched_mart.select(
        *DAY_KEY,
        "readings",
        "aqi_max",
        "commute_aqi_max",
        bike_verdict(limits).answer.alias("weather_answer"),
        bike_verdict_with_air(limits).answer.alias("answer"),
    )


def weather_with_air(
    hourly: DataFrame,
    readings: DataFrame,
    locations: DataFrame,
    pollutant: str = PM25,
    tolerance: timedelta = READING_VALID_FOR,
) -> DataFrame:
    """As-of join each valid hourly row to its location's latest reading within ``tolerance``.

    Timestamp ties are broken by highest AQI, then by lowest station ID.
    """
    lowest_station_first = bitwise_not("station_id").alias("precedence")
    candidates = with_timezone(
        readings.filter(col("pollutant") == pollutant), locations
    ).select(
        "location_name",
        to_local("measured_at").alias("valid_at"),
        struct("measured_at", "aqi", lowest_station_first, "station_id").alias("value"),
    )
    weather = stage(hourly).select(*HOUR_KEY, "temperature_c", "wind_speed_kmh")
    matched = with_lookback_max(
        weather, candidates, ["location_name"], "valid_at", tolerance
    )
    return matched.select(
        *weather.columns, "value.station_id", "value.measured_at", "value.aqi"
    )

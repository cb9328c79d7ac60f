"""Handle issues the quality gate cannot detect: hourly gaps and daily temperature anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    datediff,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    unix_date,
    when,
)

from daymart.functions.clock import HOUR, date_of, floor_timestamp, whole_units_between
from daymart.functions.decimals import to_decimal
from daymart.models.daily import stage
from daymart.operators.merge import latest_per_key
from daymart.operators.quantiles import nearest_rank
from daymart.operators.timelines import with_next_row
from daymart.schemas import DAY_KEY, HOUR_KEY, VERSION_ORDER
from daymart.settings import COMPLETE_DAY_HOURS

MAX_INTERPOLATED_HOURS = 3
BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 5
ANOMALY_THRESHOLD_DEGREES = 10.0

_HOURS_PER_CHUNK = 1024


def find_missing_hour_gaps(hourly: DataFrame) -> DataFrame:
    """Return each range of missing or invalid hours between two valid rows of a location."""
    valid_hours = stage(hourly).select(
        "location_name", floor_timestamp("valid_at", HOUR).alias("valid_at")
    )
    current_hour = col("valid_at")
    next_hour = col("next.valid_at")
    return (
        with_next_row(valid_hours, ["location_name"], "valid_at")
        .filter(next_hour > current_hour + HOUR)
        .select(
            "location_name",
            (current_hour + HOUR).alias("gap_start"),
            (next_hour - HOUR).alias("gap_end"),
            (whole_units_between(current_hour, next_hour, HOUR) - 1).alias(
                "missing_hours"
            ),
            greatest(datediff(date_of(next_hour), date_of(current_hour)) - 1, lit(0))
            .cast("long")
            .alias("whole_days"),
        )
    )


def interpolate_temperatures(
    hourly: DataFrame, max_gap: int = MAX_INTERPOLATED_HOURS
) -> DataFrame:
    """Return a temperature and its ``origin`` for every hour in each location's time range.

    Gaps of up to ``max_gap`` hours are 'filled' by linear interpolation; the rest stay 'missing'.
    """
    on_the_hour = stage(hourly).filter(
        col("valid_at") == floor_timestamp("valid_at", HOUR)
    )
    latest_temps = latest_per_key(
        on_the_hour.select(*HOUR_KEY, "temperature_c", *VERSION_ORDER),
        HOUR_KEY,
        VERSION_ORDER,
    )
    span = col("_span")
    step = col("_step")
    chunk_start = col("_chunk")
    start_temp = col("temperature_c")
    end_temp = col("next.temperature_c")
    interpolated_temp = F.round(
        (to_decimal(start_temp) * (span - step) + to_decimal(end_temp) * step) / span, 2
    ).cast("double")
    can_interpolate = span - 1 <= max_gap
    hours_to_next = whole_units_between("valid_at", "next.valid_at", HOUR).cast("int")
    origin = (
        when(step == 0, "stored").when(can_interpolate, "filled").otherwise("missing")
    )
    # Generate hours in chunks so that a multi-year gap does not create one huge array.
    chunk_end = least(chunk_start + _HOURS_PER_CHUNK, span)
    return (
        with_next_row(latest_temps.drop(*VERSION_ORDER), ["location_name"], "valid_at")
        .withColumn("_span", coalesce(hours_to_next, lit(1)))
        .withColumn(
            "_chunk", explode(sequence(lit(0), span - 1, lit(_HOURS_PER_CHUNK)))
        )
        .withColumn("_step", explode(sequence(chunk_start, chunk_end - 1)))
        .select(
            "location_name",
            (col("valid_at") + step * HOUR).alias("valid_at"),
            when(step == 0, start_temp)
            .when(can_interpolate, interpolated_temp)
            .alias("temperature_c"),
            origin.alias("origin"),
        )
    )


def detect_temperature_anomalies(mart: DataFrame) -> DataFrame:
    """Compare each complete day with the median of the complete days in the preceding two weeks.

    A switch to Fahrenheit can pass the range check but deviates from the location's baseline.
    The window holds one row per day, regardless of how many hourly rows the location has.
    """
    window = Window.partitionBy("location_name").orderBy(unix_date("valid_date"))
    recent_temps = collect_list("temp_avg_c").over(
        window.rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_days = col("baseline_days")
    median = element_at(
        sort_array("_recent"), nearest_rank(50, baseline_days).cast("int")
    )
    return (
        mart.filter(col("hours_observed") >= COMPLETE_DAY_HOURS)
        .select(*DAY_KEY, "temp_avg_c", recent_temps.alias("_recent"))
        .withColumn("baseline_days", array_size("_recent").cast("long"))
        .withColumn("baseline_c", when(baseline_days >= MIN_BASELINE_DAYS, median))
        .withColumn("deviation_c", F.round(col("temp_avg_c") - col("baseline_c"), 1))
        .withColumn(
            "is_anomaly",
            coalesce(F.abs("deviation_c") > ANOMALY_THRESHOLD_DEGREES, lit(False)),
        )
        .drop("_recent")
    )

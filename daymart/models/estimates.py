"""Approximate quantiles and distinct counts computed from fixed-size sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from daymart.functions.clock import SECOND, date_of, units_between
from daymart.models.daily import stage
from daymart.models.places import with_timezone
from daymart.schemas import HOUR_KEY, READING_KEY
from daymart.settings import AIR_SOURCE, MEASURE_RANGES, TRANSIT_SOURCE

WEEK_DAYS = 7

# Quantiles have a relative rank error of at most 1/accuracy; distinct count error is about 0.4%.
WEATHER_ACCURACY = 1_000
LAG_ACCURACY = 5_000
SKETCH_LG_CONFIG_K = 16


def estimate_weather_percentiles(hourly: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate the p05, p50 and p95 of each measure, by time zone and hour of day."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    summaries = []
    for measure, bounds in MEASURE_RANGES.items():
        value = when(bounds.holds(measure), col(measure).cast("double"))
        summaries.append(
            struct(
                lit(measure).alias("measure"),
                count(value).alias("value_count"),
                *_approx_quantiles(value, quantiles, WEATHER_ACCURACY),
            )
        )
    return (
        with_timezone(stage(hourly), locations)
        .groupBy("timezone", "valid_hour")
        .agg(array(*summaries).alias("summaries"))
        .select("timezone", "valid_hour", inline("summaries"))
        .filter(col("value_count") > 0)
    )


def estimate_forecast_coverage(versions: DataFrame) -> DataFrame:
    """Count daily ingested rows and estimate distinct locations and hours per day and rolling week.

    The table is scanned once. Weekly estimates are unions of the daily HyperLogLog sketches.
    """
    sketch_keys = {"locations": ["location_name"], "hours": HOUR_KEY}
    daily_sketches = versions.groupBy(date_of("ingested_at").alias("day")).agg(
        count("*").alias("rows"),
        *[
            hll_sketch_agg(xxhash64(*columns), SKETCH_LG_CONFIG_K).alias(name)
            for name, columns in sketch_keys.items()
        ],
    )
    is_same_day = col("day") == col("ingest_date")
    window_end_dates = sequence("day", date_add("day", WEEK_DAYS - 1))
    return (
        daily_sketches.withColumn("ingest_date", explode(window_end_dates))
        .groupBy("ingest_date")
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("rows_delivered"),
            *[
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(f"{name}_day")
                for name in sketch_keys
            ],
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_week")
                for name in sketch_keys
            ],
        )
        .filter(col("rows_delivered").isNotNull())
    )


def estimate_arrival_lag(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Estimate event-to-first-arrival lag percentiles in seconds, by source and event date."""
    air_arrivals = readings.groupBy(*READING_KEY).agg(
        F.min("ingested_at").alias("ingested_at")
    )
    transit_arrivals = updates.select("update_id", "feed_at", "received_at").distinct()
    lags = _compute_lags(
        air_arrivals, AIR_SOURCE, "measured_at", "ingested_at"
    ).unionByName(
        _compute_lags(transit_arrivals, TRANSIT_SOURCE, "feed_at", "received_at")
    )
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return lags.groupBy("source", "event_date").agg(
        count("*").alias("item_count"),
        *_approx_quantiles(col("seconds"), quantiles, LAG_ACCURACY),
        F.max("seconds").alias("max_seconds"),
    )


def _compute_lags(
    events: DataFrame, source: str, event_time_col: str, arrival_time_col: str
) -> DataFrame:
    return events.select(
        lit(source).alias("source"),
        date_of(event_time_col).alias("event_date"),
        units_between(event_time_col, arrival_time_col, SECOND).alias("seconds"),
    )


def _approx_quantiles(
    value: Column, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Return one named aggregate column per quantile, all computed from a single sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), accuracy)
    return [get(estimates, index).alias(name) for index, name in enumerate(quantiles)]

"""Queries that ingest and validate air quality data, a second source, and join it to weather."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daymart.functions.clock import DAY, candidate_local_dates, in_time_range
from daymart.jobs.air_quality import load_new_readings
from daymart.models import air, serving
from daymart.plans import defaults
from daymart.plans.common import build_mart_from_input
from daymart.plans.quality.queries import quality_gate
from daymart.sources.inputs import read_input, read_inputs
from daymart.sources.warehouse import Warehouse


def ingest_air_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cuts: Sequence[datetime] = defaults.AIR_BATCH_CUTOFFS,
) -> DataFrame:
    """Load readings incrementally, using ``cuts`` as ingest-time cutoffs, and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_readings = read_input(spark, data_dir, "air_quality_readings")
    for cutoff in [*sorted(cuts), None]:
        load_new_readings(warehouse, raw_readings, cutoff)
    return warehouse.air_readings.read()


def air_quality_checks(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Run freshness, value range and key uniqueness checks for each station."""
    raw_readings, registry = read_inputs(
        spark, data_dir, "air_quality_readings", "source_registry"
    )
    return air.station_report(raw_readings, registry, as_of)


def bike_verdicts_with_air(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the mart enriched with air quality, and override bike verdicts where it is poor."""
    wide_mart = _build_wide_mart(spark, data_dir)
    published = Warehouse(spark, warehouse_dir).publish(
        "daily_conditions_with_air", wide_mart
    )
    return air.bike_verdicts_with_air(published)


def personal_morning_answers(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return today's quality-gated verdicts using each user's weather and air quality limits."""
    profiles, locations = read_inputs(spark, data_dir, "user_profiles", "locations")
    gate_results = quality_gate(spark, data_dir, as_of=as_of)
    # Any local day containing as_of extends at most one day plus a DST shift on either side of it.
    is_recent = in_time_range("measured_at", as_of - 2 * DAY, as_of + 2 * DAY)
    readings = _load_current_readings(spark, data_dir).filter(is_recent)
    mart = air.enrich_mart_with_air(
        build_mart_from_input(spark, data_dir, candidate_local_dates(as_of)),
        readings,
        locations,
    )
    return serving.build_user_answers(profiles, locations, mart, gate_results, as_of)


def hourly_weather_with_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast hour to the most recent particulate matter reading for its location."""
    hourly, locations = read_inputs(spark, data_dir, "raw_weather_hourly", "locations")
    return air.weather_with_air(
        hourly, _load_current_readings(spark, data_dir), locations
    )


def _build_wide_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    locations = read_input(spark, data_dir, "locations")
    return air.enrich_mart_with_air(
        build_mart_from_input(spark, data_dir),
        _load_current_readings(spark, data_dir),
        locations,
    )


def _load_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return air.latest_valid_readings(
        read_input(spark, data_dir, "air_quality_readings")
    )

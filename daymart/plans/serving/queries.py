"""Serving queries: the daily refresh, the morning brief, and verdicts by location and user."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from daymart.functions import rules
from daymart.functions.clock import candidate_local_dates
from daymart.jobs import refresh, serve
from daymart.models import serving
from daymart.models.appointments import get_timed_appointments
from daymart.plans import defaults
from daymart.plans.common import build_mart_from_input, seed_warehouse
from daymart.settings import DEFAULT_LIMITS, Limits
from daymart.sources.inputs import read_input, read_inputs
from daymart.sources.warehouse import Warehouse


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Ingest, build and validate, then publish today's verdicts where the quality gate passes."""
    warehouse = seed_warehouse(spark, data_dir, warehouse_dir)
    locations, payloads = read_inputs(spark, data_dir, "locations", "forecast_payloads")
    return refresh.refresh(warehouse, locations, payloads, as_of, limits).verdicts


def morning_brief(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    target_dates: Sequence[date] | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Publish each location's text summary and verdicts, withheld if a blocking check failed."""
    locations, hourly = read_inputs(spark, data_dir, "locations", "raw_weather_hourly")
    warehouse = Warehouse(spark, warehouse_dir)
    mart = build_mart_from_input(
        spark, data_dir, serving.get_brief_dates(as_of, target_dates)
    )
    return serve.publish_brief(
        warehouse, locations, hourly, mart, as_of, target_dates, limits
    )


def day_lookup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the daily conditions for each user on their local date at ``as_of``."""
    profiles, locations = read_inputs(spark, data_dir, "user_profiles", "locations")
    mart = build_mart_from_input(spark, data_dir, candidate_local_dates(as_of))
    return serving.get_todays_facts(profiles, locations, mart, as_of)


def serve_day_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Return stored data or a rejection reason for each location and date with an appointment.

    A populated warehouse is not modified. An empty one is first seeded from the hourly input.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.hourly.days():
        seed_warehouse(spark, data_dir, warehouse.root, with_mart=True)
    tables = read_inputs(
        spark, data_dir, "calendar_entries", "user_profiles", "locations"
    )
    requests = get_timed_appointments(*tables).withColumnRenamed(
        "local_date", "target_date"
    )
    return serve.answer_requests(warehouse, tables[-1], requests, as_of)


def bike_verdicts(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the 'Bike to work?' verdict and reasons for each location and day."""
    return serving.evaluate_verdict(
        build_mart_from_input(spark, data_dir), rules.bike_verdict(limits)
    )


def run_verdicts(
    spark: SparkSession, data_dir: str, *, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the 'Run outside?' verdict and reasons for each location and day."""
    return serving.evaluate_verdict(
        build_mart_from_input(spark, data_dir), rules.run_verdict(limits)
    )


def personal_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike and run verdicts for each user and day, using that user's thresholds."""
    profiles = read_input(spark, data_dir, "user_profiles")
    return serving.compute_user_verdicts(
        profiles, build_mart_from_input(spark, data_dir)
    )

"""Staging and daily mart queries, with full and incremental refresh."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from daymart.functions.clock import in_time_range
from daymart.jobs import build
from daymart.models import daily
from daymart.plans import defaults
from daymart.plans.common import seed_warehouse
from daymart.sources.inputs import has_input, read_input
from daymart.sources.warehouse import Warehouse


def stage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter hourly rows to valid temperatures and add the local date and hour."""
    return daily.stage(read_input(spark, data_dir, "raw_weather_hourly"))


def build_daily_conditions(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging view and write daily aggregates for each location.

    If there is no hourly input, fall back to the warehouse table, which is empty until first loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    has_hourly_input = has_input(spark, data_dir, "raw_weather_hourly")
    hourly = (
        read_input(spark, data_dir, "raw_weather_hourly") if has_hourly_input else None
    )
    build.build_models(warehouse, hourly)
    return warehouse.mart.read()


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    cuts: Sequence[datetime] = defaults.FORECAST_BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert restatements and refresh the mart in batches split at the given ingestion times."""
    warehouse = seed_warehouse(spark, data_dir, warehouse_dir, with_mart=True)
    versions = read_input(spark, data_dir, "forecast_versions")
    for start, end in pairwise([None, *sorted(cuts), None]):
        build.merge_and_refresh(
            warehouse, versions.filter(in_time_range("ingested_at", start, end))
        )
    return warehouse.mart.read()

"""Setup helpers shared by the named queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daymart.functions.clock import on_days
from daymart.jobs.build import update_mart
from daymart.models.daily import daily_conditions
from daymart.sources.inputs import read_input
from daymart.sources.warehouse import Warehouse


def build_mart_from_input(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Build the daily mart from the hourly input, optionally filtered to ``days``.

    Spark prunes any columns that the downstream query does not use.
    """
    hourly = read_input(spark, data_dir, "raw_weather_hourly")
    return daily_conditions(
        hourly if days is None else hourly.filter(on_days("valid_at", days))
    )


def seed_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    with_mart: bool = False,
) -> Warehouse:
    """Return a warehouse with its hourly table seeded from the input, keeping existing tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.hourly.seed(read_input(spark, data_dir, "raw_weather_hourly"))
    if with_mart:
        update_mart(warehouse)
    return warehouse

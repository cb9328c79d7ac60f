"""Run ledger and source health queries: run outcomes, SLAs, staleness and arrival lag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daymart.models import estimates, history, ledger
from daymart.plans import defaults
from daymart.sources.inputs import read_input, read_inputs
from daymart.sources.warehouse import Warehouse


def run_ledger(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive the current state of each run from its events and publish the result."""
    return Warehouse(spark, warehouse_dir).publish(
        "ingestion_runs", _load_ledger(spark, data_dir)
    )


def latest_run_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run and its outcome for each source."""
    return ledger.get_latest_runs(_load_ledger(spark, data_dir))


def source_health_daily(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the health mart: outcomes, volume and run duration for each source and day."""
    health = ledger.compute_daily_health(_load_ledger(spark, data_dir))
    return Warehouse(spark, warehouse_dir).publish("source_health", health)


def source_sla_status(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Evaluate each source against its freshness SLA."""
    registry = read_input(spark, data_dir, "source_registry")
    return ledger.compute_sla_status(_load_ledger(spark, data_dir), registry, as_of)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by error message to show each source's most common failure causes."""
    return ledger.summarize_failure_causes(_load_ledger(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose delivered rows do not reconcile with the ledger."""
    versions = read_input(spark, data_dir, "forecast_versions")
    return ledger.find_unreconciled_runs(versions, _load_ledger(spark, data_dir))


def stale_periods(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Find all periods in which a location's latest forecast was more than a day old."""
    return history.find_stale_periods(
        read_input(spark, data_dir, "forecast_versions"), as_of
    )


def approx_forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many locations and hours are refreshed each day and each trailing week."""
    return estimates.estimate_forecast_coverage(
        read_input(spark, data_dir, "forecast_versions")
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival lag of air quality and transit data to help set freshness thresholds."""
    readings, updates = read_inputs(
        spark, data_dir, "air_quality_readings", "transit_updates"
    )
    return estimates.estimate_arrival_lag(readings, updates)


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.get_current_run_states(read_input(spark, data_dir, "run_events"))

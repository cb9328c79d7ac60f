"""Forecast restatement queries: point-in-time snapshots, revisions, drift and verdict flips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daymart.models import history
from daymart.plans import defaults
from daymart.sources.inputs import read_input, read_inputs
from daymart.sources.warehouse import Warehouse


def forecast_as_of(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.SNAPSHOT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the hourly forecast at ``as_of``."""
    return history.get_snapshot_as_of(
        read_input(spark, data_dir, "forecast_versions"), as_of
    )


def forecast_revision_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish hourly revisions with validity intervals, keeping the history upserts overwrite."""
    revisions = history.build_revision_history(
        read_input(spark, data_dir, "forecast_versions")
    )
    return Warehouse(spark, warehouse_dir).publish("forecast_revisions", revisions)


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast drift relative to the final version, by location and lead time."""
    versions, locations = read_inputs(spark, data_dir, "forecast_versions", "locations")
    return history.compute_drift_by_lead_time(
        history.compute_forecast_errors(versions, locations)
    )


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-location linear correction for temperature bias as a function of lead time."""
    versions, locations = read_inputs(spark, data_dir, "forecast_versions", "locations")
    return history.fit_bias_correction(
        history.compute_forecast_errors(versions, locations)
    )


def verdict_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often forecast restatements changed each day's bike and run verdicts."""
    return history.verdict_flips(
        history.outlooks(read_input(spark, data_dir, "forecast_versions"))
    )


def gate_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    mornings: int = defaults.BACKTEST_MORNINGS,
) -> DataFrame:
    """Backtest each location's quality gate on past mornings using point-in-time data."""
    locations, versions = read_inputs(spark, data_dir, "locations", "forecast_versions")
    return history.backtest_quality_gate(locations, versions, as_of, mornings)

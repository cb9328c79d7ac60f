"""Streaming queries that run until all available input has been processed.

When rerun with the same ``warehouse_dir``, each query resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daymart.models import alerts, serving
from daymart.plans import defaults
from daymart.sources.warehouse import Warehouse
from daymart.streaming import air, forecasts, runs, transit
from daymart.streaming.runner import stream_input


def stream_ingest_forecasts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest payloads as they arrive and upsert the latest forecasts into the hourly table."""
    warehouse = _create_warehouse(spark, warehouse_dir)
    _run_stream_to_completion(
        forecasts.start_ingest, warehouse, data_dir, "forecast_payloads"
    )
    return warehouse.hourly.read()


def stream_daily_verdicts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the daily mart from streaming restatements and return bike and run verdicts."""
    warehouse = _create_warehouse(spark, warehouse_dir)
    _run_stream_to_completion(
        forecasts.start_mart_updates, warehouse, data_dir, "forecast_versions"
    )
    return serving.compute_all_verdicts(warehouse.mart.read())


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Count invalid and missing values in incoming forecasts by location and ingestion date."""
    warehouse = _create_warehouse(spark, warehouse_dir)
    _run_stream_to_completion(
        forecasts.start_quality_monitor, warehouse, data_dir, "forecast_versions"
    )
    return warehouse.table(forecasts.QUALITY_MONITOR).read()


def stream_overdue_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Alert on runs that did not finish within two minutes of starting."""
    warehouse = _create_warehouse(spark, warehouse_dir)
    _run_stream_to_completion(
        runs.start_overdue_watch, warehouse, data_dir, "run_events"
    )
    return alerts.overdue(warehouse.table(runs.UNCLOSED_RUNS).read(), as_of)


def stream_failure_incidents(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each source's failed runs into incidents so that an outage raises one alert."""
    warehouse = _create_warehouse(spark, warehouse_dir)
    _run_stream_to_completion(
        runs.start_incident_watch, warehouse, data_dir, "run_events"
    )
    return warehouse.table(runs.INCIDENTS).read()


def stream_air_quality_hourly(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update hourly air quality per location, including late-arriving readings and corrections."""
    warehouse = _create_warehouse(spark, warehouse_dir)
    _run_stream_to_completion(
        air.start_hourly_air, warehouse, data_dir, "air_quality_readings"
    )
    return warehouse.table(air.AIR_HOURLY).read()


def stream_transit_stop_delays(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest predicted delay for each trip and stop."""
    warehouse = _create_warehouse(spark, warehouse_dir)
    _run_stream_to_completion(
        transit.start_stop_board, warehouse, data_dir, "transit_updates"
    )
    return warehouse.table(transit.STOP_BOARD).read()


def stream_route_delay_windows(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate route delays over 30-minute sliding windows, dropping events that are too late."""
    warehouse = _create_warehouse(spark, warehouse_dir)
    _run_stream_to_completion(
        transit.start_route_windows, warehouse, data_dir, "transit_updates"
    )
    return warehouse.table(transit.ROUTE_WINDOWS).read()


def _create_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    return Warehouse(
        spark, warehouse_dir, buckets=None if warehouse_dir else defaults.STREAM_BUCKETS
    )


def _run_stream_to_completion(
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
    warehouse: Warehouse,
    data_dir: str,
    table_name: str,
) -> None:
    stream = stream_input(
        warehouse, data_dir, table_name, min_batches=defaults.STREAM_BATCHES
    )
    start_query(warehouse, stream).awaitTermination()

"""Streaming jobs for forecasts: payload ingestion, mart updates and data quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daymart import schemas
from daymart.jobs.build import update_mart
from daymart.jobs.ingest import ingest
from daymart.models.alerts import compute_ingest_quality
from daymart.sources.tables import TableSpec
from daymart.sources.warehouse import Warehouse
from daymart.streaming.runner import start

SEEN_ROWS = TableSpec(
    "seen_forecast_rows",
    schemas.HOURLY_SCHEMA,
    keys=[*schemas.HOUR_KEY, "source_run_id"],
    day="ingest_date",
    day_of="ingested_at",
    bucket_by=["location_name"],
    sorted_by_key=True,
)
QUALITY_MONITOR = TableSpec(
    "quality_monitor",
    """
    location_name string, ingest_date date, rows_seen bigint, bad_rows bigint,
    null_rain_rows bigint, null_wind_rows bigint, last_ingested_at timestamp_ntz, status string
    """,
    keys=["location_name", "ingest_date"],
    day="ingest_date",
    day_of="ingest_date",
    bucket_by=["location_name"],
)


def start_ingest(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest payloads as they arrive. A late payload never overwrites a newer forecast."""

    def process_batch(batch_df: DataFrame) -> None:
        ingest(warehouse, batch_df, keep_newer=True)

    return start(warehouse, "ingest", payloads, process_batch, every)


def start_mart_updates(
    warehouse: Warehouse, versions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each hour into the hourly table and refresh the mart.

    Affected days are fully recomputed, so superseded values do not remain in the aggregates.
    """

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.hourly.merge_newest(batch_df)
        update_mart(warehouse)

    return start(warehouse, "mart_updates", versions, process_batch, every)


def start_quality_monitor(
    warehouse: Warehouse, versions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``QUALITY_MONITOR``, deduplicating rows across micro-batches."""
    seen_table = warehouse.table(SEEN_ROWS)
    monitor_table = warehouse.table(QUALITY_MONITOR)

    def process_batch(batch_df: DataFrame) -> None:
        partitions = seen_table.append_new(batch_df).parts
        monitor_table.replace(
            compute_ingest_quality(seen_table.read(partitions)), partitions
        )

    return start(warehouse, "quality_monitor", versions, process_batch, every)

"""Incrementally load air quality readings, handling late data, corrections and invalid rows."""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, xxhash64

from daymart import schemas
from daymart.functions.clock import date_of, on_days, in_time_range
from daymart.jobs.bookkeeping import close_runs, running, with_outcome
from daymart.models.air import is_valid_reading
from daymart.models.ledger import SUCCESS
from daymart.session import checkpoint
from daymart.settings import AIR_SOURCE
from daymart.sources.tables import BatchStats, TableSpec
from daymart.sources.warehouse import AIR_READINGS, Warehouse

QUARANTINE = replace(
    AIR_READINGS,
    name="air_quality_quarantine",
    keys=[*schemas.READING_KEY, "ingested_at"],
)
# Tracks every reading version from fully written increments, partitioned by ingest date.
LOADED = TableSpec(
    "air_quality_loaded",
    "station_id bigint, pollutant string, measured_at timestamp_ntz, ingested_at timestamp_ntz",
    keys=QUARANTINE.keys,
    day="ingest_date",
    day_of="ingested_at",
)


def load_new_readings(
    warehouse: Warehouse, readings: DataFrame, until: datetime | None = None
) -> BatchStats:
    """Load readings not yet loaded, optionally limited to those ingested before ``until``.

    New rows are found with an anti-join rather than a high-water mark, so late data and clock skew
    cannot cause data loss. The warehouse stores a checksum per ingest date, and rows are compared
    only for dates whose checksum has changed. Progress is recorded only after the increment is
    written, so an interrupted load is retried on the next run.
    """
    checksum_state = warehouse.note("air_quality_loaded_days")
    loaded_table = warehouse.table(LOADED)
    source_df = readings.filter(in_time_range("ingested_at", None, until))
    stored_checksums = checksum_state.read() or {}
    checksums = _checksums_by_day(source_df)
    changed_days = sorted(
        day
        for day, checksum in checksums.items()
        if stored_checksums.get(day) != checksum
    )
    days = list(map(date.fromisoformat, changed_days))
    increment = checkpoint(
        source_df.filter(on_days("ingested_at", days))
        .join(loaded_table.read(days).hint("merge"), LOADED.keys, "left_anti")
        .select(*readings.columns)
    )
    merge_stats = BatchStats()
    if increment_checksums := _checksums_by_day(increment):
        increment_hash = hashlib.sha256(
            json.dumps(increment_checksums, sort_keys=True).encode()
        ).hexdigest()[:32]
        merge_stats = load_increment(
            warehouse, increment, f"{AIR_SOURCE}-{increment_hash}"
        )
        loaded_table.append(increment)
    checksum_state.write(stored_checksums | checksums)
    return merge_stats


def load_increment(
    warehouse: Warehouse, increment: DataFrame, run_id: str
) -> BatchStats:
    """Archive the raw increment, quarantine invalid rows and upsert the valid ones.

    The latest version of each reading is kept, so loads are idempotent and order-independent.
    """
    run_df = warehouse.spark.createDataFrame(
        pa.table({"run_id": [run_id], "source": [AIR_SOURCE]})
    )
    with running(warehouse, run_df):
        archived_df = warehouse.keep(f"air_quality_archive/{run_id}", increment)
        warehouse.table(QUARANTINE).append_new(archived_df.filter(~is_valid_reading()))
        merge_stats = warehouse.air_readings.merge_newest(
            archived_df.filter(is_valid_reading())
        )
    close_runs(warehouse, with_outcome(run_df, SUCCESS, merge_stats.rows))
    return merge_stats


def _checksums_by_day(readings: DataFrame) -> dict[str, str]:
    """Compute an order-independent checksum of the row keys for each ingest date."""
    hash_sum = F.sum(xxhash64(*LOADED.keys).cast("decimal(20,0)"))
    grouped_by_day = readings.groupBy(date_of("ingested_at").cast("string"))
    return dict(grouped_by_day.agg(concat_ws(":", count("*"), hash_sum)).collect())

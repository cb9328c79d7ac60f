"""Sync the daily mart with the hourly table through a full or incremental refresh."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymart.models.daily import daily_conditions, aggregate_daily, stage
from daymart.models.quality import STAGING_MODEL
from daymart.sources.tables import BatchStats
from daymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """Row counts of the staging and mart models."""

    staged_rows: int
    mart_rows: int


def build_models(warehouse: Warehouse, hourly: DataFrame | None = None) -> BuildResult:
    """Create the staging view and rebuild the mart from ``hourly`` (default: the stored table)."""
    staged = stage(warehouse.hourly.read() if hourly is None else hourly)
    staged.createOrReplaceTempView(STAGING_MODEL)
    if hourly is None:
        mart_rows = rebuild_mart(warehouse).rows
    else:
        warehouse.stale_mart_days.add(None)
        mart_rows = warehouse.mart.replace(aggregate_daily(staged)).rows
    staged_rows = warehouse.mart.read().agg(F.sum("hours_observed")).first()[0] or 0
    log.info("%s has %d row(s), the mart %d", STAGING_MODEL, staged_rows, mart_rows)
    return BuildResult(staged_rows, mart_rows)


def update_mart(warehouse: Warehouse) -> BatchStats:
    """Recompute the mart partitions whose hourly data changed, or all of them on the first run.

    Partitions are marked stale before the hourly rows are written, and the markers are cleared only
    here. If a job is interrupted in between, the next update picks them up.
    """
    warehouse.hourly.recover()
    stale_partitions = (
        warehouse.stale_mart_days.read() if warehouse.mart.days() else None
    )
    write_stats = warehouse.mart.replace(
        daily_conditions(warehouse.hourly.read(stale_partitions)), stale_partitions
    )
    warehouse.stale_mart_days.clear()
    log.info(
        "recomputed %d mart row(s) on %d day(s)",
        write_stats.rows,
        len(write_stats.days),
    )
    return write_stats


def rebuild_mart(warehouse: Warehouse) -> BatchStats:
    """Recompute the whole mart, whether or not anything has changed."""
    warehouse.stale_mart_days.add(None)
    return update_mart(warehouse)


def merge_and_refresh(warehouse: Warehouse, batch: DataFrame) -> BatchStats:
    """Upsert restated hourly rows, refresh the mart, and return the merge statistics."""
    merge_stats = warehouse.hourly.upsert(batch)
    update_mart(warehouse)
    return merge_stats

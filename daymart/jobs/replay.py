"""Rebuild hourly data from the archive: full replay, date range backfill, or parser dry run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from daymart.functions.clock import date_of
from daymart.jobs.build import update_mart
from daymart.models.payloads import (
    explode_hourly_rows,
    prefilter_by_date_range,
    parse_runs,
    parse_runs_mended,
    rejected_runs,
)
from daymart.operators.merge import drop_outdated, latest_per_key
from daymart.schemas import HOUR_KEY, VERSION_ORDER
from daymart.session import checkpoint
from daymart.sources.tables import BatchStats
from daymart.sources.warehouse import WEATHER_HOURLY, Warehouse

Parser = Callable[[DataFrame], DataFrame]

TRIAL_HOURLY = replace(WEATHER_HOURLY, name="raw_weather_hourly_trial")


@dataclass(frozen=True)
class ReplayResult:
    """Write statistics for the hourly table, and the published list of rejected runs."""

    written: BatchStats
    rejected: DataFrame


def replay(warehouse: Warehouse, parser: Parser = parse_runs) -> ReplayResult:
    """Overwrite the hourly table with rows rebuilt solely from the archive.

    Rows keep their archived ingest time and run ID, so file order does not matter.
    """
    runs = checkpoint(parser(warehouse.archive.read()).drop("body"))
    rejected = warehouse.publish("replay_rejects", rejected_runs(runs))
    return ReplayResult(warehouse.hourly.replace(_latest_hourly_rows(runs)), rejected)


def backfill(warehouse: Warehouse, start_date: date, end_date: date) -> BatchStats:
    """Backfill the hourly table and the mart from the archive for an inclusive date range.

    Stored rows that are newer than the archived ones are kept, and other dates are not touched.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before its start on {start_date}"
        )
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    archived = _latest_hourly_rows(
        parse_runs(
            prefilter_by_date_range(warehouse.archive.read(), start_date, end_date)
        )
    )
    in_range = archived.filter(date_of("valid_at").between(start_date, end_date))
    updates = drop_outdated(
        in_range, warehouse.hourly.read(days), HOUR_KEY, "ingested_at"
    )
    merge_stats = warehouse.hourly.upsert(checkpoint(updates))
    update_mart(warehouse)
    return merge_stats


def try_parser(warehouse: Warehouse, parser: Parser = parse_runs_mended) -> DataFrame:
    """Replay the archive with an alternative parser into a separate trial table.

    Returns the stored hours whose temperature or wind speed would change. To apply the changes,
    call ``replay`` with the same parser.
    """
    trial_table = warehouse.table(TRIAL_HOURLY)
    trial_table.replace(_latest_hourly_rows(parser(warehouse.archive.read())))

    measures = ("temperature_c", "wind_speed_kmh")
    old = warehouse.hourly.read().alias("old")
    new = trial_table.read().alias("new")
    old_values, new_values = [
        struct(*[f"{side}.{measure}" for measure in measures])
        for side in ("old", "new")
    ]
    comparison_columns = [
        col(f"{side}.{measure}").alias(f"{side}_{measure}")
        for measure in measures
        for side in ("old", "new")
    ]
    changed = old.join(new, list(HOUR_KEY)).filter(~old_values.eqNullSafe(new_values))
    return changed.select(*HOUR_KEY, "new.source_run_id", *comparison_columns)


def _latest_hourly_rows(runs: DataFrame) -> DataFrame:
    return latest_per_key(explode_hourly_rows(runs), HOUR_KEY, VERSION_ORDER)

"""Ingest forecast payloads: open the runs, archive, validate, merge, and close the runs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array_contains, coalesce, col, count, lit, when

from daymart.functions.clock import utc_now
from daymart.jobs.bookkeeping import close_runs, running, read_ledger
from daymart.models.ledger import SUCCESS
from daymart.models.payloads import (
    filter_delivered,
    explode_hourly_rows,
    parse_runs,
    get_run_outcomes,
)
from daymart.operators.joins import skew_aware_join
from daymart.session import checkpoint
from daymart.sources.tables import BatchStats
from daymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunsFailedError(RuntimeError):
    """Runs failed in a strict ingest. Successful runs are still loaded, and all are in the ledger."""


@dataclass(frozen=True)
class IngestResult:
    """The parsed ``runs``, failure count and merge statistics of an ingest."""

    runs: DataFrame
    failed_runs: int
    merged: BatchStats
    opened_on: date


def archive_payloads(warehouse: Warehouse, payloads: DataFrame) -> BatchStats:
    """Archive each delivered raw body once, with the location and timestamp needed for replay."""
    return warehouse.archive.append_new(filter_delivered(payloads))


def ingest(
    warehouse: Warehouse,
    payloads: DataFrame,
    source: str | None = None,
    *,
    keep_newer: bool = False,
    strict: bool = False,
) -> IngestResult:
    """Load recorded payloads or the output of ``fetch_payloads`` into the hourly table.

    A failed run stays in the archive, changes no hourly rows and does not block other runs.

    Args:
        warehouse: The target warehouse.
        payloads: One row per run. Duplicates are allowed.
        source: Load only the runs from this source.
        keep_newer: Keep stored rows that are newer than the incoming ones. Otherwise, the last
            write wins.
        strict: Raise ``RunsFailedError`` at the end if any run failed.
    """
    if source is not None:
        payloads = payloads.filter(col("source") == source)
    merge = warehouse.hourly.merge_newest if keep_newer else warehouse.hourly.upsert

    # This is the only shuffle of the payload bodies. All downstream steps reuse the checkpoint.
    archive = warehouse.archive
    opened_on = utc_now().date()
    observation = Observation()
    batch = checkpoint(archive.mark_new(payloads, archive.inspect(payloads).parts))
    with running(warehouse, batch):
        archive.append(filter_delivered(batch.filter("is_new")), shuffle=False)
        parsed = parse_runs(batch).drop("body", "is_new")
        runs = checkpoint(parsed.observe(observation, count("error").alias("failed")))
        merge_stats = merge(explode_hourly_rows(runs))
    close_runs(warehouse, get_run_outcomes(runs))

    failed_count = observation.get["failed"]
    log.info(
        "merged %d hourly row(s) on %d day(s)", merge_stats.rows, len(merge_stats.days)
    )
    if failed_count:
        message = f"{failed_count} run(s) failed; the ledger has the reasons"
        if strict:
            raise RunsFailedError(message)
        log.warning(message)
    return IngestResult(runs, failed_count, merge_stats, opened_on)


def ingest_report(warehouse: Warehouse, result: IngestResult) -> DataFrame:
    """Return each ingested run's ledger state and the number of its rows that are still current."""
    successful_runs = result.runs.filter(col("error").isNull())
    ingested_hours = successful_runs.select(
        "run_id", "location_name", col("valid_at").alias("hours_given")
    )
    stored = warehouse.hourly.read(result.merged.days).withColumnRenamed(
        "source_run_id", "run_id"
    )
    current_counts = (
        skew_aware_join(stored, ingested_hours, ["run_id", "location_name"], "inner")
        .filter(array_contains("hours_given", col("valid_at")))
        .groupBy("run_id")
        .agg(count("*").cast("int").alias("rows_current"))
    )
    return (
        result.runs.select("run_id", "location_name")
        .join(read_ledger(warehouse, since=result.opened_on), "run_id")
        .join(current_counts, "run_id", "left")
        .fillna(0, "rows_current")
        .select(
            "run_id",
            "location_name",
            "status",
            "rows_written",
            "rows_current",
            "message",
        )
    )


def resume(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Ingest the payloads whose runs have not succeeded yet: failed, hung or never started.

    Returns each run with its ``earlier_status`` and this attempt's ``outcome`` and ``rows_written``.
    """
    previous_statuses = checkpoint(
        payloads.select("run_id")
        .distinct()
        .join(read_ledger(warehouse), "run_id", "left")
        .select("run_id", coalesce("status", lit("unseen")).alias("earlier_status"))
    )
    is_skipped = col("earlier_status") == SUCCESS
    ingest(
        warehouse,
        skew_aware_join(
            payloads, previous_statuses.filter(~is_skipped), ["run_id"], "left_semi"
        ),
    )
    return previous_statuses.join(read_ledger(warehouse), "run_id").select(
        "run_id",
        "earlier_status",
        when(is_skipped, "skipped").otherwise(col("status")).alias("outcome"),
        when(is_skipped, 0).otherwise(col("rows_written")).alias("rows_written"),
    )

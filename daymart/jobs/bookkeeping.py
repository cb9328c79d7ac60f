"""Read and write the run ledger, an append-only event log."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, substring

from daymart.functions.clock import MICROSECOND, timestamp_ntz_lit, utc_now
from daymart.models.ledger import FAILED, RUNNING, get_current_run_states
from daymart.settings import MAX_MESSAGE_LENGTH
from daymart.sources.warehouse import Warehouse


def read_ledger(warehouse: Warehouse, since: date = date.min) -> DataFrame:
    """Return the current state of every run opened on or after ``since``."""
    return get_current_run_states(_read_events_since(warehouse, since))


def open_runs(warehouse: Warehouse, runs: DataFrame) -> None:
    """Open or reopen a run for each ``run_id`` and ``source``."""
    _append_events(warehouse, with_outcome(runs, RUNNING))


def close_runs(warehouse: Warehouse, outcomes: DataFrame) -> None:
    """Close each run with its ``status``, ``rows_written`` and ``message``."""
    _append_events(
        warehouse,
        outcomes.withColumn("message", substring("message", 1, MAX_MESSAGE_LENGTH)),
    )


def with_outcome(
    runs: DataFrame,
    status: str,
    rows_written: int | None = None,
    message: str | None = None,
) -> DataFrame:
    """Assign the same outcome to every run. A row count that overflows an int becomes null."""
    return runs.select(
        "run_id",
        "source",
        lit(status).alias("status"),
        lit(rows_written).try_cast("int").alias("rows_written"),
        lit(message).cast("string").alias("message"),
    )


@contextmanager
def running(warehouse: Warehouse, runs: DataFrame) -> Iterator[None]:
    """Open the runs on entry, and close them all as failed if the block raises."""
    open_runs(warehouse, runs)
    try:
        yield
    except Exception as error:
        close_runs(
            warehouse, with_outcome(runs, FAILED, 0, f"{type(error).__name__}: {error}")
        )
        raise


def _append_events(warehouse: Warehouse, events: DataFrame) -> None:
    # Keep timestamps increasing within a run, even if clock skew put earlier events in the future.
    now = utc_now()
    min_event_times = (
        _read_events_since(warehouse, now.date())
        .filter(col("event_at") >= timestamp_ntz_lit(now))
        .groupBy("run_id")
        .agg((F.max("event_at") + MICROSECOND).alias("not_before"))
    )
    joined = events.join(min_event_times, "run_id", "left")
    event_at = greatest(timestamp_ntz_lit(now), "not_before")
    warehouse.run_events.append(joined.withColumn("event_at", event_at))


def _read_events_since(warehouse: Warehouse, start_date: date) -> DataFrame:
    table = warehouse.run_events
    return table.read([day for day in table.days() if day >= start_date])

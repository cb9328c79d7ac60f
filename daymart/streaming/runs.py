"""Streaming jobs that detect overdue runs and failure incidents from run events."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from daymart.functions.clock import DAY, date_of, timestamp_ntz_lit
from daymart.models.alerts import INCIDENT_SESSION_GAP, failure_incidents, unclosed_runs
from daymart.models.ledger import FAILED
from daymart.sources.parts import Partition, expand_partitions
from daymart.sources.tables import DatePartitionedTable, TableSpec
from daymart.sources.warehouse import RUN_EVENTS, Warehouse
from daymart.streaming.runner import start

SEEN_EVENTS = replace(RUN_EVENTS, name="seen_run_events", bucket_by=["run_id"])
SEEN_FAILURES = replace(RUN_EVENTS, name="seen_failures", bucket_by=["source"])
UNCLOSED_RUNS = TableSpec(
    "unclosed_runs",
    "run_id string, started_at timestamp_ntz, source string, deadline timestamp_ntz",
    keys=["run_id", "started_at"],
    day="start_date",
    day_of="started_at",
    bucket_by=["run_id"],
)
INCIDENTS = TableSpec(
    "failure_incidents",
    """
    source string, first_failure_at timestamp_ntz, last_failure_at timestamp_ntz,
    failures bigint, runs_affected bigint
    """,
    keys=["source", "first_failure_at"],
    day="start_date",
    day_of="first_failure_at",
    bucket_by=["source"],
)


def start_overdue_watch(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``UNCLOSED_RUNS``. An on-time terminal event clears its run even if delivered late.

    A row becomes an alert once its deadline has passed at read time; no further event is needed.
    """
    seen_table = warehouse.table(SEEN_EVENTS)
    unclosed_table = warehouse.table(UNCLOSED_RUNS)

    def process_batch(batch_df: DataFrame) -> None:
        # Include adjacent days: a run that starts just before midnight may finish just after it.
        partitions = expand_partitions(seen_table.append_new(batch_df).parts, -DAY)
        unclosed_table.replace(
            unclosed_runs(seen_table.read(expand_partitions(partitions, DAY))),
            partitions,
        )

    return start(warehouse, "overdue_watch", events, process_batch, every)


def start_incident_watch(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``INCIDENTS``. A late-arriving failure can extend an incident or merge two."""
    seen_table = warehouse.table(SEEN_FAILURES)
    incidents_table = warehouse.table(INCIDENTS)

    def process_batch(batch_df: DataFrame) -> None:
        batch_partitions = seen_table.append_new(batch_df).parts
        if not batch_partitions:
            return
        start_day = _get_first_affected_day(incidents_table, min(batch_partitions).day)
        partitions = {
            Partition(day, bucket)
            for day in seen_table.days()
            if day >= start_day
            for _, bucket in batch_partitions
        }
        # Look back one day to identify failures that continue an older incident, which is unchanged.
        incidents_table.replace(
            failure_incidents(seen_table.read(expand_partitions(partitions, -DAY))),
            partitions,
        )

    failures_df = events.filter(col("status") == FAILED)
    return start(warehouse, "incident_watch", failures_df, process_batch, every)


def _get_first_affected_day(incidents_table: DatePartitionedTable, day: date) -> date:
    """Return the earliest start date of any incident a failure on or after ``day`` could join."""
    cutoff = timestamp_ntz_lit(datetime.combine(day, time.min) - INCIDENT_SESSION_GAP)
    candidates_df = incidents_table.read().filter(col("last_failure_at") >= cutoff)
    earliest = candidates_df.agg(F.min(date_of("first_failure_at"))).first()[0]
    return min(day, earliest or day)

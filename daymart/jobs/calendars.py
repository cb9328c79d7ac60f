"""Ingest calendar exports and expand the stored calendars into individual entries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    posexplode,
    when,
)

from daymart import schemas
from daymart.jobs.bookkeeping import close_runs, running
from daymart.models.calendars import expand_events
from daymart.models.ledger import FAILED, SUCCESS
from daymart.session import checkpoint
from daymart.settings import CALENDAR_SOURCE
from daymart.sources.calendar_export import EVENT_SCHEMA, parse_exports
from daymart.sources.tables import TableSpec
from daymart.sources.warehouse import Warehouse

EXPORT_ARCHIVE = TableSpec(
    "calendar_archive",
    schemas.INPUT_SCHEMAS["calendar_exports"],
    keys=["export_id"],
    day="export_date",
    day_of="exported_at",
)
# One row per user, so a newer export replaces the whole calendar, even if it has no events.
CALENDARS = TableSpec(
    "calendars",
    f"user_id bigint, exported_at timestamp_ntz, export_id bigint, events array<{EVENT_SCHEMA}>",
    keys=["user_id"],
    order=["exported_at", "export_id"],
    bucket_by=["user_id"],
)


@dataclass(frozen=True)
class ExpansionResult:
    """Published calendar entries, and rejected events with their rejection reasons."""

    entries: DataFrame
    rejected: DataFrame


def load_exports(warehouse: Warehouse, exports: DataFrame) -> int:
    """Archive the exports and upsert each user's latest parseable export as their calendar.

    Each export is recorded as a run in the ledger. Out-of-order and duplicate exports are allowed.
    Returns the number of exports that failed to parse.
    """
    archive = warehouse.table(EXPORT_ARCHIVE)
    events = col("events")
    observation = Observation()
    run_columns = {
        "run_id": format_string(f"{CALENDAR_SOURCE}-%d", "export_id"),
        "source": lit(CALENDAR_SOURCE),
    }
    batch = checkpoint(
        archive.mark_new(exports, archive.inspect(exports).parts)
    ).withColumns(run_columns)
    with running(warehouse, batch):
        archive.append(batch.filter("is_new"))
        parse_failure_count = count_if(events.isNull()).alias("unreadable")
        parsed = checkpoint(
            parse_exports(batch).observe(observation, parse_failure_count)
        )
        warehouse.table(CALENDARS).merge_newest(parsed.filter(events.isNotNull()))
    outcome_columns = {
        "status": when(events.isNull(), FAILED).otherwise(SUCCESS),
        "rows_written": coalesce(array_size(events), lit(0)),
        "message": when(events.isNull(), "the body is not one whole calendar"),
    }
    close_runs(warehouse, parsed.withColumns(outcome_columns))
    return observation.get["unreadable"]


def read_calendar_events(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored event, with its 1-based ``position`` in the calendar."""
    calendars = warehouse.table(CALENDARS).read()
    events = calendars.select("*", posexplode("events").alias("index", "event"))
    return events.select(
        "user_id", (col("index") + 1).alias("position"), "export_id", "event.*"
    )


def expand_calendars(
    warehouse: Warehouse,
    profiles: DataFrame,
    locations: DataFrame,
    start_date: date,
    end_date: date,
) -> ExpansionResult:
    """Expand the stored calendars over a date range. Invalid events do not block valid ones."""
    rejection_reason = coalesce("problem", when(col("and_later"), "unsupported_range"))
    events = read_calendar_events(warehouse).withColumn("problem", rejection_reason)
    rejected = events.filter(col("problem").isNotNull()).select(
        "user_id", "uid", "problem"
    )
    entries = expand_events(events, profiles, locations, start_date, end_date)
    return ExpansionResult(
        warehouse.publish("calendar_entries", entries),
        warehouse.publish("rejected_calendar_events", rejected),
    )

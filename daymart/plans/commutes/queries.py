"""Commute queries: calendar exports, the live timetable, and transit journeys to appointments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daymart.jobs import calendars
from daymart.models import appointments, journeys, transit
from daymart.plans import defaults
from daymart.plans.common import build_mart_from_input
from daymart.sources.inputs import read_input, read_inputs
from daymart.sources.warehouse import Warehouse


def ingest_calendar_exports(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive the exports and return the events from each user's latest parsable calendar."""
    warehouse = Warehouse(spark, warehouse_dir)
    calendars.load_exports(warehouse, read_input(spark, data_dir, "calendar_exports"))
    return calendars.read_calendar_events(warehouse).select(
        "user_id",
        "position",
        "export_id",
        "uid",
        "title",
        "status",
        "sequence",
        "problem",
    )


def expand_calendar_export(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first: date = defaults.CALENDAR_START_DATE,
    last: date = defaults.CALENDAR_END_DATE,
) -> DataFrame:
    """Expand exported calendars into occurrences, applying recurrence exceptions and time zones.

    Rejected events are included with a null start and the rejection reason in ``problem``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    calendars.load_exports(warehouse, read_input(spark, data_dir, "calendar_exports"))
    user_tables = read_inputs(spark, data_dir, "user_profiles", "locations")
    result = calendars.expand_calendars(warehouse, *user_tables, first, last)
    return result.entries.unionByName(result.rejected, allowMissingColumns=True)


def live_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply real-time updates to the timetable to get expected times per trip and station."""
    timetable, updates = read_inputs(
        spark, data_dir, "transit_timetable", "transit_updates"
    )
    return transit.live_timetable(timetable, updates)


def transit_aware_leave_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest departure to reach the first appointment on days unsuitable for biking."""
    tables = read_inputs(
        spark, data_dir, "calendar_entries", "user_profiles", "locations"
    )
    stations = read_inputs(spark, data_dir, "home_stations", "appointment_stations")
    first_appointments = appointments.get_first_appointments(
        *tables, build_mart_from_input(spark, data_dir)
    )
    return journeys.compute_transit_departure_times(
        first_appointments, *stations, live_timetable(spark, data_dir)
    )

"""Find each user's first appointment of the day and its departure time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from daymart.functions.clock import MINUTE, date_of, to_local
from daymart.functions.rules import bike_verdict
from daymart.models.places import with_timezone
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import earliest_per_key, latest_per_key
from daymart.settings import DEFAULT_LIMITS, Limits

DEFAULT_TRAVEL_MINUTES = 40


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest version of each calendar entry."""
    return latest_per_key(entries, ["entry_id"], ["updated_at"])


def get_timed_appointments(
    entries: DataFrame, profiles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return timed, uncancelled entries with the user's location, time zone and ``local_date``."""
    is_timed_and_active = ~col("all_day") & ~col("status").eqNullSafe("cancelled")
    users = with_timezone(profiles.select("user_id", "location_name"), locations)
    return skew_aware_join(
        get_latest_entries(entries).filter(is_timed_and_active),
        users,
        ["user_id"],
        "inner",
    ).withColumn("local_date", date_of(to_local("starts_at")))


def get_first_appointments(
    entries: DataFrame,
    profiles: DataFrame,
    locations: DataFrame,
    mart: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the earliest timed, uncancelled entry per user and ``local_date``.

    Each row includes the user's location and time zone, and the day's ``bike_answer`` if available.
    """
    appointments = get_timed_appointments(entries, profiles, locations)
    first_appointments = earliest_per_key(
        appointments, ["user_id", "local_date"], ["starts_at", "entry_id"]
    )
    bike_verdicts = mart.select(
        "location_name",
        col("valid_date").alias("local_date"),
        bike_verdict(limits).answer.alias("bike_answer"),
    )
    return skew_aware_join(
        first_appointments, bike_verdicts, ["location_name", "local_date"]
    )


def default_departure_time(default_minutes: int = DEFAULT_TRAVEL_MINUTES) -> Column:
    """Subtract travel time from an entry's start. Uses UTC, so DST transitions have no effect."""
    travel_minutes = col("travel_minutes")
    return (
        col("starts_at")
        - when(travel_minutes >= 0, travel_minutes).otherwise(default_minutes) * MINUTE
    )


def compute_departure_times(
    appointments: DataFrame, default_minutes: int = DEFAULT_TRAVEL_MINUTES
) -> DataFrame:
    """Compute the user's local departure time for each row of ``get_first_appointments``."""
    return appointments.select(
        "user_id",
        "local_date",
        "entry_id",
        "title",
        to_local("starts_at").alias("starts_at_local"),
        to_local(default_departure_time(default_minutes)).alias("leave_by_local"),
        "bike_answer",
    )

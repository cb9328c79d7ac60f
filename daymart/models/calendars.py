"""Expand calendar events, with their recurrences and exceptions, into individual entries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    datediff,
    explode,
    lit,
    transform,
    when,
    xxhash64,
)

from daymart.functions.clock import DAY, date_of, to_local, to_utc
from daymart.functions.recurrence import expand_rule_dates
from daymart.models.places import with_timezone
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import latest_per_key, upsert
from daymart.session import checkpoint

_OCCURRENCE_KEY = ("user_id", "uid", "planned_at")
_DETAIL_COLUMNS = (
    "title",
    "all_day",
    "status",
    "travel_minutes",
    "updated_at",
    "timezone",
)

# Maximum date difference between an event's time zone and the user's time zone.
_TIMEZONE_MARGIN = 2 * DAY


def expand_events(
    events: DataFrame,
    profiles: DataFrame,
    locations: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return entries starting from ``start_date`` through ``end_date`` in the user's local time.

    A series keeps its wall-clock time across DST transitions. Dates and naive times use the time
    zone of the user's location, or UTC if that is unknown. A rescheduled occurrence keeps its
    ``entry_id``; ``planned_at`` holds its originally scheduled start.
    """
    user_timezones = with_timezone(profiles, locations).select("user_id", "timezone")
    valid_events = (
        skew_aware_join(
            events.filter(col("problem").isNull()), user_timezones, ["user_id"]
        )
        .fillna("UTC", "timezone")
        .withColumns(
            {
                "planned_at": _event_time_to_utc(col("replaces")),
                "all_day": col("start.is_date"),
            }
        )
    )
    latest_events = checkpoint(
        latest_per_key(valid_events, _OCCURRENCE_KEY, ["sequence", "updated_at"])
    )
    is_series = col("planned_at").isNull()
    overrides = latest_events.filter(~is_series).withColumn(
        "starts_at", _event_time_to_utc(col("start"))
    )
    occurrences = (
        latest_events.filter(is_series)
        .withColumn("planned_at", explode(_planned_starts(start_date, end_date)))
        .withColumn("starts_at", col("planned_at"))
    )
    columns = [*_OCCURRENCE_KEY, "starts_at", *_DETAIL_COLUMNS]
    return (
        upsert(
            occurrences.select(*columns), overrides.select(*columns), _OCCURRENCE_KEY
        )
        .filter(date_of(to_local("starts_at")).between(start_date, end_date))
        .select(
            xxhash64(*_OCCURRENCE_KEY).alias("entry_id"),
            "user_id",
            "title",
            "starts_at",
            "all_day",
            "status",
            "travel_minutes",
            "updated_at",
            "uid",
            "planned_at",
        )
    )


def _planned_starts(start_date: date, end_date: date) -> Column:
    """Return an event's UTC start times from its rule, plus additions and minus exclusions."""
    local_start = col("start.wall")
    rule = col("rule")
    until = col("until")
    timezone = coalesce("start.zone", "timezone")
    rule_dates = expand_rule_dates(
        rule,
        date_of(local_start),
        lit(start_date - _TIMEZONE_MARGIN),
        lit(end_date + _TIMEZONE_MARGIN),
    )

    def get_utc_start(day: Column) -> Column:
        return to_utc(local_start + datediff(day, date_of(local_start)) * DAY, timezone)

    def resolve_to_utc(event_time: Column) -> Column:
        # A date-only value refers to that day's occurrence, regardless of its start time.
        utc_time = to_utc(event_time["wall"], coalesce(event_time["zone"], timezone))
        return when(
            event_time["is_date"], get_utc_start(date_of(event_time["wall"]))
        ).otherwise(utc_time)

    rule_starts = F.filter(
        transform(rule_dates, get_utc_start),
        lambda start: until.isNull() | (start <= resolve_to_utc(until)),
    )
    starts = when(rule.isNull(), array(to_utc(local_start, timezone))).otherwise(
        rule_starts
    )
    added = transform("added", resolve_to_utc)
    excluded = transform("excluded", resolve_to_utc)
    return array_except(concat(starts, added), excluded)


def _event_time_to_utc(event_time: Column) -> Column:
    return to_utc(event_time["wall"], coalesce(event_time["zone"], "timezone"))

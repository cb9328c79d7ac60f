"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

Use these helpers instead of ``lit(datetime)``, ``date_trunc`` and ``timestamp_diff``, which all
depend on the session time zone and shift results around its DST transitions.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _to_column(column: str | Column) -> Column:
    return col(column) if isinstance(column, str) else column


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(datetime.now(UTC))


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def date_of(ts: str | Column) -> Column:
    """Return the date part of a timestamp, without time zone conversion."""
    return _to_column(ts).cast("date")


def to_local(utc_ts: str | Column, tz: str | Column = "timezone") -> Column:
    """Convert a UTC timestamp to local time in the time zone given by the ``tz`` column."""
    return convert_timezone(lit("UTC"), _to_column(tz), utc_ts)


def local_today(as_of: datetime, tz: str | Column = "timezone") -> Column:
    """Return the local date at ``as_of`` in the time zone given by the ``tz`` column."""
    return date_of(to_local(timestamp_ntz_lit(as_of), tz))


def to_utc(local_ts: str | Column, tz: str | Column = "timezone") -> Column:
    """Convert a local timestamp to UTC.

    Ambiguous times resolve to the earlier instant; times in a DST gap shift forward.
    """
    return convert_timezone(_to_column(tz), lit("UTC"), local_ts)


def ntz_to_timestamp(utc_ts: str | Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type that watermarks require."""
    return timestamp_micros(
        whole_units_between(timestamp_ntz_lit(EPOCH), utc_ts, MICROSECOND)
    )


def timestamp_to_ntz(ts: str | Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``; the inverse of ``ntz_to_timestamp``."""
    return timestamp_ntz_lit(EPOCH) + unix_micros(ts) * MICROSECOND


def whole_units_between(
    start: str | Column, end: str | Column, unit: timedelta
) -> Column:
    """Return the number of whole units between two timestamps."""
    return call_function("div", _to_column(end) - _to_column(start), lit(unit))


def units_between(start: str | Column, end: str | Column, unit: timedelta) -> Column:
    """Return the fractional number of units between two timestamps."""
    return whole_units_between(start, end, MICROSECOND) / (unit / MICROSECOND)


def floor_timestamp(ts: str | Column, width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of the given width."""
    micros = whole_units_between(timestamp_ntz_lit(EPOCH), ts, MICROSECOND)
    return _to_column(ts) - lit(MICROSECOND) * pmod(micros, lit(width // MICROSECOND))


def in_time_range(
    ts: str | Column, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in ``[start, end)``. None leaves that side unbounded."""
    start_filter = (
        lit(True) if start is None else _to_column(ts) >= timestamp_ntz_lit(start)
    )
    return (
        start_filter
        if end is None
        else start_filter & (_to_column(ts) < timestamp_ntz_lit(end))
    )


def on_days(ts: str | Column, days: Collection[date]) -> Column:
    """Check whether a timestamp falls on any of ``days``, with a range filter for file skipping."""
    if not days:
        return lit(False)
    start = datetime.combine(min(days), time.min)
    end = datetime.combine(max(days), time.max)
    in_range = _to_column(ts).between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))
    return in_range & date_of(ts).isin([day.isoformat() for day in days])


def candidate_local_dates(as_of: datetime, days_ahead: int = 0) -> list[date]:
    """Return dates covering every time zone at ``as_of``, plus the next ``days_ahead`` days."""
    return [
        to_naive_utc(as_of).date() + offset * DAY
        for offset in range(-1, days_ahead + 2)
    ]

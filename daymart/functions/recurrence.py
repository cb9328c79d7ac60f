"""Expand iCalendar recurrence rules (RFC 5545) into array columns of occurrence dates.

A rule is a struct with one string field per part, such as FREQ 'WEEKLY' and BYDAY 'MO,TH'.
Expansion generates the dates in each period, filters them by the BYxxx parts, then applies BYSETPOS.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_distinct,
    array_prepend,
    array_remove,
    array_size,
    arrays_overlap,
    call_function,
    ceil,
    coalesce,
    concat,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    dayofyear,
    flatten,
    floor,
    forall,
    get,
    greatest,
    last_day,
    least,
    lit,
    month,
    regexp_replace,
    regexp_substr,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    trunc,
    when,
    year,
)

WEEKDAYS = ["MO", "TU", "WE", "TH", "FR", "SA", "SU"]

_WEEKDAY = f"({'|'.join(WEEKDAYS)})"
_POSITIVE = r"0*[1-9]\d*"
_ONE_TO_12 = "(0?[1-9]|1[0-2])"
_ONE_TO_31 = r"(0?[1-9]|[12]\d|3[01])"
_ONE_TO_53 = r"(0?[1-9]|[1-4]\d|5[0-3])"
_ONE_TO_366 = r"(0?0?[1-9]|0?[1-9]\d|[12]\d\d|3[0-5]\d|36[0-6])"

# Cap on INTERVAL: more periods than any calendar has, but small enough to avoid date overflow.
_UNBOUNDED_LIMIT = 4_000_000


def _list_pattern(item_pattern: str) -> str:
    return f"{item_pattern}(,{item_pattern})*"


# Supported rule parts and their value patterns. Sub-daily frequencies are not supported.
RULE_PARTS = {
    "FREQ": "DAILY|WEEKLY|MONTHLY|YEARLY",
    "INTERVAL": _POSITIVE,
    "COUNT": _POSITIVE,
    "UNTIL": r"\d{8}(T\d{6}Z?)?",
    "WKST": _WEEKDAY,
    "BYDAY": _list_pattern(f"([+-]?{_ONE_TO_53})?{_WEEKDAY}"),
    "BYMONTH": _list_pattern(_ONE_TO_12),
    "BYMONTHDAY": _list_pattern(f"[+-]?{_ONE_TO_31}"),
    "BYYEARDAY": _list_pattern(f"[+-]?{_ONE_TO_366}"),
    "BYSETPOS": _list_pattern(f"[+-]?{_ONE_TO_366}"),
}
# A rule is invalid if it matches both patterns in any of these pairs.
_INCOMPATIBLE_PARTS = [
    ("COUNT=", "UNTIL="),
    ("FREQ=(DAILY|WEEKLY)", r"BYDAY=[^;]*\d"),
    ("FREQ=WEEKLY", "BYMONTHDAY="),
    ("FREQ=(?!YEARLY)", "BYYEARDAY="),
    ("BYSETPOS=", "^(?!.*BY(?!SETPOS))"),
]


def parse_rule(text: Column) -> Column:
    """Parse a rule into a struct; null if it is missing, invalid or not fully supported."""
    upper = F.upper(text)
    parts = array_remove(split(upper, ";"), "")
    part_pattern = "|".join(
        f"{name}=({pattern})" for name, pattern in RULE_PARTS.items()
    )
    names = transform(parts, lambda part: substring_index(part, "=", 1))
    is_valid = (
        forall(parts, lambda part: part.rlike(f"^({part_pattern})$"))
        & array_contains(names, "FREQ")
        & (array_distinct(names) == names)
        & ~upper.rlike(
            "|".join(
                f"^(?=.*{left})(?=.*{right})" for left, right in _INCOMPATIBLE_PARTS
            )
        )
    )
    normalized = regexp_replace(upper, r"\+0*|(?<=[=,-])(?<!UNTIL=)0+", "")
    values = [
        regexp_substr(normalized, lit(f"(?<={name}=)[^;]+")).alias(name)
        for name in RULE_PARTS
    ]
    return when(is_valid, struct(*values))


def expand_rule_dates(
    rule: Column, start: Column, range_start: Column, range_end: Column
) -> Column:
    """Return the occurrence dates from ``range_start`` to ``range_end``, inclusive.

    ``start`` is always the first occurrence of the series. The caller must apply UNTIL, since it
    depends on the time of day.
    """
    raw_interval = coalesce(rule["INTERVAL"].cast("double"), lit(1))
    interval = least(raw_interval, lit(_UNBOUNDED_LIMIT)).cast("int")
    count = rule["COUNT"].cast("double")

    def get_interval_index(day: Column) -> Column:
        intervals_since_start = floor(_periods_until(rule, start, day) / interval)
        return greatest(intervals_since_start, lit(0)).cast("int")

    def get_candidate_dates(index: Column) -> Column:
        begin, end = [
            _period_start(rule, start, index * interval + offset) for offset in (0, 1)
        ]
        return F.filter(
            sequence(begin, date_sub(end, 1)),
            lambda day: _matches_by_parts(rule, start, day),
        )

    def apply_bysetpos(days: Column) -> Column:
        return F.filter(
            days,
            lambda _, index: _part_contains_any(
                rule["BYSETPOS"], index + 1, index - array_size(days)
            ),
        )

    # Only rules with COUNT need to be expanded from the start of the series.
    interval_indices = sequence(
        when(count.isNull(), get_interval_index(range_start)).otherwise(0),
        get_interval_index(range_end),
    )
    matching_dates = flatten(
        transform(transform(interval_indices, get_candidate_dates), apply_bysetpos)
    )
    uncapped_dates = array_prepend(
        F.filter(matching_dates, lambda day: day > start), start
    )
    occurrences = F.filter(
        uncapped_dates, lambda _, index: count.isNull() | (index < count)
    )
    return F.filter(occurrences, lambda day: day.between(range_start, range_end))


def _period_start(rule: Column, start: Column, offset: Column) -> Column:
    """Return the first day of the period ``offset`` periods after the one containing ``start``."""
    frequency = rule["FREQ"]
    return (
        when(frequency == "DAILY", date_add(start, offset))
        .when(frequency == "WEEKLY", date_add(_week_start(rule, start), 7 * offset))
        .when(frequency == "MONTHLY", add_months(trunc(start, "month"), offset))
        .otherwise(add_months(trunc(start, "year"), 12 * offset))
    )


def _periods_until(rule: Column, start: Column, day: Column) -> Column:
    frequency = rule["FREQ"]
    years = year(day) - year(start)
    return (
        when(frequency == "DAILY", datediff(day, start))
        .when(frequency == "WEEKLY", floor(datediff(day, _week_start(rule, start)) / 7))
        .when(frequency == "MONTHLY", 12 * years + month(day) - month(start))
        .otherwise(years)
    )


def _week_start(rule: Column, day: Column) -> Column:
    return call_function(
        "next_day", date_sub(day, 7), coalesce(rule["WKST"], lit("MO"))
    )


def _matches_by_parts(rule: Column, start: Column, day: Column) -> Column:
    """Check whether a date matches the BYxxx parts. If none specifies days, use ``start``'s day."""
    frequency = rule["FREQ"]
    day_of_month = dayofmonth(day)
    day_of_year = dayofyear(day)
    days_left_in_month = datediff(last_day(day), day) + 1
    days_left_in_year = datediff(add_months(trunc(day, "year"), 12), day)

    weekday = get(lit(WEEKDAYS), F.weekday(day))
    is_year_scoped = (frequency == "YEARLY") & rule["BYMONTH"].isNull()
    nth = ceil(when(is_year_scoped, day_of_year).otherwise(day_of_month) / 7)
    nth_last = -ceil(
        when(is_year_scoped, days_left_in_year).otherwise(days_left_in_month) / 7
    )
    ordinal_weekdays = [
        concat(ordinal.cast("string"), weekday) for ordinal in (nth, nth_last)
    ]

    has_day_filter = coalesce(
        rule["BYDAY"], rule["BYMONTHDAY"], rule["BYYEARDAY"]
    ).isNotNull()
    matches_defaults = (
        when(has_day_filter | (frequency == "DAILY"), True)
        .when(frequency == "WEEKLY", F.weekday(day) == F.weekday(start))
        .when(is_year_scoped & (month(day) != month(start)), False)
        .otherwise(day_of_month == dayofmonth(start))
    )
    return (
        matches_defaults
        & _part_contains_any(rule["BYMONTH"], month(day))
        & _part_contains_any(rule["BYMONTHDAY"], day_of_month, -days_left_in_month)
        & _part_contains_any(rule["BYYEARDAY"], day_of_year, -days_left_in_year)
        & _part_contains_any(rule["BYDAY"], weekday, *ordinal_weekdays)
    )


def _part_contains_any(part: Column, *candidates: Column) -> Column:
    """Check whether a comma-separated part contains any candidate. A null part always matches."""
    candidate_array = array(*[candidate.cast("string") for candidate in candidates])
    return part.isNull() | arrays_overlap(split(part, ","), candidate_array)

"""Exact decimal arithmetic on measures, rounding half away from zero (HALF_UP).

Verdicts compare values rounded to one decimal place against thresholds. A floating-point mean of
27.55 could round to 27.5 or 27.6 depending on row order, making the verdict nondeterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    format_string,
    rint,
    try_divide,
    try_sum,
    when,
)

_DECIMAL_TYPE = "decimal(38,20)"
_DECIMAL_LIMIT = 1e18
_FAST_PATH_LIMIT = 1e4


def to_decimal(value: Column) -> Column:
    """Cast a double to the decimal matching its string representation, or null on overflow."""
    return value.try_cast(_DECIMAL_TYPE)


def mean_to_tenth(value: Column) -> Column:
    """Aggregate to the exact mean, rounded to one decimal place and independent of partitioning.

    The fast path sums typical readings as integer hundredths, several times faster than summing
    decimals. Values with more digits use a decimal sum, and only decimal overflow falls back to a
    floating-point mean.
    """
    hundredths = rint(value * 100)
    use_fast_path = (hundredths / 100 == value) & (F.abs(value) < _FAST_PATH_LIMIT)
    fast_sum = F.sum(when(use_fast_path, hundredths.cast("long")).otherwise(0))
    slow_sum = try_sum(when(~use_fast_path, to_decimal(value)))
    slow_max_abs = F.max(when(~use_fast_path, F.abs(value)))
    safe_slow_sum = when(slow_max_abs.isNull(), 0).when(
        slow_max_abs < _DECIMAL_LIMIT, slow_sum
    )
    mean = try_divide(
        fast_sum.cast("decimal(19,0)") / 100 + safe_slow_sum, count(value)
    )
    return coalesce(F.round(mean, 1).cast("double"), F.round(avg(value), 1))


def fahrenheit_to_celsius(value: Column) -> Column:
    """Convert Fahrenheit to Celsius, rounded to one decimal place."""
    return coalesce(
        *[
            F.round((degrees - 32) * 5 / 9, 1).cast("double")
            for degrees in (to_decimal(value), value)
        ]
    )


def format_one_decimal(value: Column) -> Column:
    """Format a number in fixed-point notation with one decimal place, or as 'None' if null."""
    return when(value.isNull(), "None").otherwise(format_string("%.1f", value))

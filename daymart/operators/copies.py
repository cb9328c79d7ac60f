"""Detect and remove duplicates in hourly data while shuffling only one row per day.

Grouping by hour would shuffle the whole table, so these operators group by the day's ``first``
hour. Timestamps with different sub-hour offsets are grouped separately, so no group exceeds 24 hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count_if,
    inline,
    posexplode,
    struct,
)

from daymart.functions.clock import HOUR


def count_rows_per_hour(
    rows: DataFrame, keys: Sequence[str], timestamp_col: str, /, **aggregates: Column
) -> DataFrame:
    """Return one row per key and day, with an array of hourly row counts in ``copies``.

    Keyword arguments add aggregates over all rows of the day.
    """
    hourly_counts = array(*[count_if(col("_hour") == hour) for hour in range(24)])
    return (
        rows.withColumn("_hour", F.hour(timestamp_col))
        .groupBy(*keys, _first_hour(timestamp_col))
        .agg(
            hourly_counts.alias("copies"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )


def count_hours_with_min_rows(at_least: int) -> Column:
    """Count the hours with ``at_least`` or more rows in a ``count_rows_per_hour`` result row."""
    return array_size(F.filter("copies", lambda row_count: row_count >= at_least))


def find_duplicate_hours(
    rows: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return each duplicated combination of key and hour, with its row count in ``copies``."""
    return (
        count_rows_per_hour(rows, keys, timestamp_col)
        .select(*keys, "first", posexplode("copies").alias("_hour", "copies"))
        .filter(col("copies") > 1)
        .select(
            *keys, (col("first") + col("_hour") * HOUR).alias(timestamp_col), "copies"
        )
    )


def deduplicate_hours(
    rows: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Drop duplicates, assuming rows with the same ``keys`` and ``timestamp_col`` are identical.

    Each day's output rows are contiguous, so a downstream rollup also shuffles one row per day.
    """
    row_struct = struct(*[name for name in rows.columns if name not in keys])
    daily_groups = rows.groupBy(*keys, _first_hour(timestamp_col)).agg(
        collect_set(row_struct).alias("_hours")
    )
    return daily_groups.select(*keys, inline("_hours")).select(*rows.columns)


def _first_hour(timestamp_col: str) -> Column:
    return (col(timestamp_col) - F.hour(timestamp_col) * HOUR).alias("first")

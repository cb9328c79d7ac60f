"""Key-based merge operators: deduplicate versioned rows and upsert batches into a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, struct

from daymart.operators import spread
from daymart.operators.joins import skew_aware_join


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the latest full row for each key, as ranked by the ``order`` columns.

    Keyword arguments add aggregates over all rows of the key. Partial aggregation runs before
    the shuffle, so a hot key shuffles only one row per task.
    """
    return _select_one_per_key(rows, keys, order, F.max, aggregates)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the earliest full row for each key by ``order``. See ``latest_per_key``."""
    return _select_one_per_key(rows, keys, order, F.min, aggregates)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in the column ``rank``.

    Spark applies the limit in each task before the shuffle, which avoids a full sort of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= n)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``: replace all rows for matching keys and insert new keys."""
    return skew_aware_join(target, batch.select(*keys), keys, "left_anti").unionByName(
        batch
    )


def prefer_latest_flagged(
    rows: DataFrame, keys: Sequence[str], flag_col: str, order: Sequence[str]
) -> DataFrame:
    """Return each key's latest flagged row by ``order``, or all its rows if none is flagged.

    Runs in one sorted pass, with no shuffle if the input is already partitioned by ``keys``.
    """
    sort_cols = [
        name
        for name in dict.fromkeys([flag_col, *order, *rows.columns])
        if name not in keys
    ]
    rank_window = Window.partitionBy(*keys).orderBy(*map(desc, sort_cols))
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    should_keep = (F.row_number().over(running_window) == 1) | ~bool_or(flag_col).over(
        running_window
    )
    return rows.withColumn("_kept", should_keep).filter("_kept").drop("_kept")


def deduplicate_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
) -> DataFrame:
    """Deduplicate keys too large for one task to their latest row. ``row_count`` is the input size."""
    regular_rows, hot_rows = spread.split_hot_keys(rows, keys, row_count)
    return (
        rows
        if hot_rows is None
        else regular_rows.unionByName(latest_per_key(hot_rows, keys, order))
    )


def drop_outdated(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Drop batch rows whose key already exists in ``target`` with a higher ``version_col``."""
    latest_versions = target.groupBy(*keys).agg(F.max(version_col).alias("_stored"))
    is_up_to_date = col("_stored").isNull() | (col(version_col) >= col("_stored"))
    return (
        skew_aware_join(batch, latest_versions, keys)
        .filter(is_up_to_date)
        .drop("_stored")
    )


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    grouped = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *value_cols)).alias("_picked"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return grouped.select(*keys, "_picked.*", *aggregates).select(
        *rows.columns, *aggregates
    )

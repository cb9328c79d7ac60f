"""Repartitioning helpers that bound the number of rows per task regardless of table size.

Narrow rows compress to a few bytes, so a typical file split or shuffle partition holds far more
rows than a task can sort in memory. These helpers size partitions by row count instead and run
before any sort. Downstream aggregations and windows on the same keys need no additional shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

ROWS_PER_TASK = 1_000_000

# Rows sampled per ROWS_PER_TASK input rows to detect keys that would fill a task on their own.
_SAMPLES_PER_PARTITION = 100
# Up to this many partitions, Spark writes shuffle output without buffering it in memory. To stay
# within that limit, a partition may grow to _MAX_OVERFILL_FACTOR times its target row count.
_SHUFFLE_BYPASS_THRESHOLD = 200
_MAX_OVERFILL_FACTOR = 4


def estimate_num_partitions(df: DataFrame, row_count: int) -> int:
    """Estimate the number of partitions for ``row_count`` rows, with at least one per core."""
    target = math.ceil(row_count / ROWS_PER_TASK)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        min(target, _SHUFFLE_BYPASS_THRESHOLD),
        math.ceil(target / _MAX_OVERFILL_FACTOR),
        cores,
    )


def repartition_by_hash(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by key. Tables given the same ``row_count`` are co-partitioned for joins."""
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(estimate_num_partitions(df, row_count), *keys)


def repartition_by_range(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition by key, keeping adjacent keys together so that they still compress well."""
    if row_count <= ROWS_PER_TASK:
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(estimate_num_partitions(df, row_count), *keys)


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> Column | None:
    """Return a predicate for keys estimated to be too large for one task, or None if none are."""
    if row_count <= ROWS_PER_TASK:
        return None
    key_hash = xxhash64(*keys)
    fraction = min(_SAMPLES_PER_PARTITION / ROWS_PER_TASK, 1.0)
    sample_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    )
    hot_key_hashes = [
        row.key
        for row in sample_counts.filter(
            col("count") > fraction * ROWS_PER_TASK
        ).collect()
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows and hot-key rows; the latter is None if there are no hot keys.

    Key sizes are estimates, but all rows of a key always end up in the same output.
    """
    is_hot_key = detect_hot_keys(df, keys, row_count)
    return (
        (df, None)
        if is_hot_key is None
        else (df.filter(~is_hot_key), df.filter(is_hot_key))
    )

"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    when,
)

from daymart.operators.joins import skew_aware_join

_BINS_PER_LOG_UNIT = 1024


def nearest_rank(percent: int | Column, count: Column) -> Column:
    """Compute ``ceil(percent * count / 100)`` in integer arithmetic, clamped to ``[1, count]``."""
    rank = call_function("div", count.cast("long") * percent + 99, lit(100))
    return greatest(lit(1), least(rank, count))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key, with one column per name in ``percentiles``.

    Builds a histogram with log-scale bins about 0.1% wide to locate each target rank, then sorts
    only the distinct values in the matching bins. Nulls are ignored.
    """
    value, weight = col(value_col), col("_weight")
    log_bin = floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_weight"))
        .withColumn("_bin", log_bin)
    )

    def contains_percentile(percent: int) -> Column:
        rank = nearest_rank(percent, col("_total"))
        return (rank > col("_before")) & (rank <= col("_before") + weight)

    key_window = Window.partitionBy(*keys)
    target_bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_total", F.sum(weight).over(key_window))
        .withColumn("_before", F.sum(weight).over(key_window.orderBy("_bin")) - weight)
        .filter(
            array_contains(array(*map(contains_percentile, percentiles.values())), True)
        )
        .drop("_weight")
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    return (
        skew_aware_join(value_counts, target_bins, [*keys, "_bin"], "inner")
        .withColumn("_before", col("_before") + F.sum(weight).over(bin_window) - weight)
        .groupBy(*keys)
        .agg(
            *[
                F.max(when(contains_percentile(p), value)).alias(name)
                for name, p in percentiles.items()
            ]
        )
    )

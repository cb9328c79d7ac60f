"""Per-key time series operators that avoid sorting a hot key in a single task.

Each splits a timeline into slices, processes them in parallel, and merges across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from daymart.functions.clock import DAY, floor_timestamp
from daymart.operators import spread
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import latest_per_key
from daymart.session import checkpoint


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Group each key's events into sessions in which consecutive events are at most ``gap`` apart.

    Returns one row per key and non-empty ``slot``, defined as ``floor_timestamp(time_col, gap)``,
    with its session's ``first_at`` and ``last_at`` and the next session's start, ``next_at``.
    Events in the same slot always share a session, so only the slots need sorting.
    """
    window = Window.partitionBy(*keys).orderBy("slot")
    reverse_window = Window.partitionBy(*keys).orderBy(desc("slot"))
    first_at = col("_first")
    last_at = col("_last")
    prev_at = lag(last_at).over(window)
    next_at = lead(first_at).over(window)
    session_start = when(prev_at.isNull() | (first_at > prev_at + gap), first_at)
    end_struct = struct(last_at.alias("last_at"), next_at.alias("next_at"))
    session_end = when(next_at.isNull() | (next_at > last_at + gap), end_struct)
    return (
        events.groupBy(*keys, floor_timestamp(time_col, gap).alias("slot"))
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumns({"_start": session_start, "_end": session_end})
        .withColumn("first_at", F.max("_start").over(window))
        .withColumn("_end", F.min("_end").over(reverse_window))
        .select(*keys, "slot", "first_at", "_end.*")
    )


def with_next_row(
    rows: DataFrame, keys: Sequence[str], time_col: str, width: timedelta = DAY
) -> DataFrame:
    """Deduplicate rows and add a ``next`` struct holding the key's next row, or null for the last.

    Intended for regularly spaced data, such as hourly rows, so that each slice of ``width`` has a
    bounded row count. The window sorts only one row per slice.
    """
    row_struct = struct(
        time_col, *[name for name in rows.columns if name not in (*keys, time_col)]
    )
    slices = rows.groupBy(*keys, floor_timestamp(time_col, width).alias("_slice")).agg(
        sort_array(collect_set(row_struct)).alias("_points")
    )
    next_slice_first = lead(get("_points", 0)).over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    next_row = coalesce(get("_points", col("_position") + 1), "_beyond")
    return (
        slices.withColumn("_beyond", next_slice_first)
        .select("*", posexplode("_points").alias("_position", "_point"))
        .select(*keys, "_point.*", next_row.alias("next"))
    )


def aggregate_sliding_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step: timedelta,
    window_size: int,
    /,
    **aggregations: Column,
) -> DataFrame:
    """Aggregate each key's sliding windows of ``window_size`` rows spaced exactly ``step`` apart.

    In the output, ``time_col`` is the window start. Input rows must be unique on ``keys`` and
    ``time_col``.
    """
    window_starts = array(
        *[col(time_col) - step * offset for offset in range(window_size)]
    )
    return (
        rows.withColumn("_start", explode(window_starts))
        .groupBy(*keys, "_start")
        .agg(
            count("*").alias("_rows"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .filter(col("_rows") == window_size)
        .select(*keys, col("_start").alias(time_col), *aggregations)
    )


def with_lookback_max(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Add the maximum candidate ``value`` for each row's key within its ``lookback`` window.

    Both bounds are inclusive, and ``value`` is null if no candidate matches. To avoid a range
    join, time is bucketed into blocks of length ``lookback``. A candidate covers the rest of its
    own block and the start of the next, so a running maximum in each direction is sufficient.
    """
    time, value = col(time_col), col("value")
    validity_bounds = array(
        struct(time.alias(time_col), value.alias("_from"), lit(None).alias("_until")),
        struct(
            (time + lookback).alias(time_col),
            lit(None).alias("_from"),
            value.alias("_until"),
        ),
    )
    events = (
        rows.select(*keys, time_col, lit(True).alias("_asked"))
        .unionByName(
            candidates.select(*keys, inline(validity_bounds)), allowMissingColumns=True
        )
        .groupBy(*keys, time_col)
        .agg(*[F.max(name).alias(name) for name in ("_asked", "_from", "_until")])
        .withColumn("_block", floor_timestamp(time_col, lookback))
    )
    window = Window.partitionBy(*keys, "_block")
    max_value = greatest(
        F.max("_from").over(window.orderBy(time)),
        F.max("_until").over(window.orderBy(time.desc())),
    )
    matches = events.withColumn("value", max_value).filter(
        col("_asked") & value.isNotNull()
    )
    return skew_aware_join(
        rows, matches.select(*keys, time_col, "value"), [*keys, time_col]
    )


def count_changes(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Count ``rows`` per key and compute ``first_*``, ``last_*`` and ``changes_*`` for each column.

    Uses two-stage aggregation: partial aggregates are computed per slice, then merged per key.
    """

    def merge_partials(
        partials: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
        partials = partials.withColumn("_position", row_number().over(window))
        aggregations = [F.sum("rows").alias("rows")]
        for name in columns:
            has_changed = (
                ~lag(f"last_{name}").over(window).eqNullSafe(col(f"first_{name}"))
            )
            partials = partials.withColumn(
                f"_edge_{name}", has_changed & (col("_position") > 1)
            )
            aggregations += [
                min_by(f"first_{name}", "_position").alias(f"first_{name}"),
                max_by(f"last_{name}", "_position").alias(f"last_{name}"),
                (F.sum(f"changes_{name}") + count_if(f"_edge_{name}")).alias(
                    f"changes_{name}"
                ),
            ]
        return partials.groupBy(*group_cols).agg(*aggregations)

    row_partials = _assign_slices(
        rows.select(*keys, *order_by, *columns, lit(1).alias("rows")), keys, order_by
    )
    for name in columns:
        row_partials = row_partials.withColumns(
            {
                f"first_{name}": col(name),
                f"last_{name}": col(name),
                f"changes_{name}": lit(0),
            }
        )
    return merge_partials(
        merge_partials(row_partials, [*keys, "_slice"], order_by), keys, ["_slice"]
    )


def build_state_periods(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state_cols`` into periods.

    The first ``order_by`` column is a timestamp; rows that share one are deduplicated, keeping
    the last in sort order. Each period is returned as its first row, with its sequence ``number``
    within the key, row count (``rows``) and end time (``until``, null for the last period).

    Keys that fit in one task need one shuffle and one sort. Hot keys are processed in slices of
    roughly equal size, which are then merged.
    """
    time_col, row_count = order_by[0], rows.count()
    regular_rows, hot_key_rows = spread.split_hot_keys(rows, keys, row_count)
    deduplicated = _deduplicate_by_timestamp(
        spread.repartition_by_range(regular_rows, keys, row_count), keys, order_by
    )
    periods = _find_slice_periods(deduplicated, keys, time_col, state_cols)
    if hot_key_rows is None:
        return periods
    sliced = _assign_slices(
        latest_per_key(hot_key_rows, [*keys, time_col], order_by[1:]), keys, [time_col]
    )
    slice_periods = checkpoint(
        _find_slice_periods(sliced, [*keys, "_slice"], time_col, state_cols)
    )
    return periods.unionByName(
        _merge_slice_periods(slice_periods, keys, time_col, state_cols).select(
            *periods.columns
        )
    )


def _deduplicate_by_timestamp(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row in sort order per key and ``order_by[0]``, leaving each timeline sorted."""
    tiebreakers = [name for name in rows.columns if name not in (*keys, *order_by)]
    timestamp = struct(order_by[0])
    next_timestamp = lead(timestamp).over(
        Window.partitionBy(*keys).orderBy(*order_by, *tiebreakers)
    )
    return (
        rows.withColumn("_last", ~next_timestamp.eqNullSafe(timestamp))
        .filter("_last")
        .drop("_last")
    )


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition into roughly equal slices, with a ``_slice`` ID non-decreasing per key."""
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )


def _find_slice_periods(
    rows: DataFrame, keys: Sequence[str], time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy(time_col)
    state = struct(*state_cols)
    position = col("_position")
    flagged = rows.withColumns(
        {
            "_position": row_number().over(ordered_window),
            "_end": count("*").over(key_window) + 1,
            "_changed": ~lag(state).over(ordered_window).eqNullSafe(state),
        }
    )
    return flagged.filter("_changed").select(
        *rows.columns,
        row_number().over(ordered_window).cast("long").alias("number"),
        (coalesce(lead(position).over(ordered_window), "_end") - position).alias(
            "rows"
        ),
        lead(time_col).over(ordered_window).alias("until"),
    )


def _merge_slice_periods(
    slice_periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
) -> DataFrame:
    """Merge per-slice periods into periods over each key's full timeline.

    Only the first and last period of a slice can extend into an adjacent slice, so only those are
    sorted. Interior periods are just renumbered using their slice's offset.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    state = struct(*state_cols)
    number = col("number")
    is_boundary = (number == 1) | col("until").isNull()
    is_continuation = lag(state).over(window).eqNullSafe(state)
    boundary_periods = (
        slice_periods.filter(is_boundary)
        .withColumn(
            "_step", when(number > 1, number - 1).when(is_continuation, 0).otherwise(1)
        )
        .withColumn("until", coalesce("until", lead(time_col).over(window)))
        .withColumn("_overall", F.sum("_step").over(window))
    )
    first_row_cols = [
        name
        for name in slice_periods.columns
        if name not in (*keys, "number", "rows", "until")
    ]
    merged = boundary_periods.groupBy(*keys, col("_overall").alias("number")).agg(
        *[min_by(name, time_col).alias(name) for name in first_row_cols],
        F.sum("rows").alias("rows"),
        max_by("until", time_col).alias("until"),
    )
    offsets = boundary_periods.filter(number == 1).select(*keys, "_slice", "_overall")
    interior_periods = skew_aware_join(
        slice_periods.filter(~is_boundary), offsets, [*keys, "_slice"], "inner"
    )
    renumbered = interior_periods.withColumn(
        "number", number + col("_overall") - 1
    ).drop("_overall")
    return renumbered.unionByName(merged)

"""Streaming jobs for the transit feed: latest delay per stop and windowed delays per route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daymart.functions.clock import DAY
from daymart.models.transit import (
    STOP_KEY,
    get_latest_predictions,
    route_windows,
    extract_timely_delays,
)
from daymart.session import checkpoint
from daymart.sources.parts import expand_partitions
from daymart.sources.tables import TableSpec
from daymart.sources.warehouse import Warehouse
from daymart.streaming.runner import start

STOP_BOARD = TableSpec(
    "stop_delays",
    """
    trip_id bigint, stop_sequence int, location_name string, route_name string, stop_code string,
    delay_seconds int, feed_at timestamp_ntz, update_id bigint
    """,
    keys=STOP_KEY,
    order=["feed_at", "update_id"],
    bucket_by=["trip_id"],
)
SEEN_DELAYS = TableSpec(
    "seen_transit_delays",
    """
    update_id bigint, location_name string, route_name string, feed_at timestamp_ntz,
    delay_seconds int, reported timestamp_ltz
    """,
    keys=["update_id"],
    day="feed_date",
    day_of="feed_at",
    bucket_by=["location_name", "route_name"],
)
ROUTE_WINDOWS = TableSpec(
    "route_delay_windows",
    """
    location_name string, route_name string, window_start timestamp_ntz,
    updates bigint, avg_delay_seconds double, max_delay_seconds int
    """,
    keys=["location_name", "route_name", "window_start"],
    day="window_date",
    day_of="window_start",
    bucket_by=["location_name", "route_name"],
)


def start_stop_board(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest predicted delay for each trip and stop into ``STOP_BOARD``.

    The table is the job's only state: each micro-batch is deduplicated and merged into its buckets.
    """
    stop_delays_table = warehouse.table(STOP_BOARD)

    def process_batch(batch_df: DataFrame) -> None:
        stop_delays_table.merge_newest(checkpoint(get_latest_predictions(batch_df)))

    return start(warehouse, "stop_board", updates, process_batch, every)


def start_route_windows(
    warehouse: Warehouse,
    updates: DataFrame,
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Maintain sliding-window delay aggregates per route in ``ROUTE_WINDOWS``.

    Updates received too long after they were reported are dropped as stale. All others count
    regardless of delivery order, so they are persisted in a table. If lateness is known never to
    exceed ``forget_after`` (e.g. '2 days'), the state store and a watermark give the same result
    more cheaply. Do not switch between the two modes on the same warehouse.
    """
    seen_table = warehouse.table(SEEN_DELAYS)
    windows_table = warehouse.table(ROUTE_WINDOWS)
    delays_df = extract_timely_delays(updates)

    def recompute_partitions(batch_df: DataFrame) -> None:
        # Include adjacent days: a window that starts just before midnight covers updates after it.
        partitions = expand_partitions(seen_table.append_new(batch_df).parts, -DAY)
        windows_table.replace(
            route_windows(seen_table.read(expand_partitions(partitions, DAY))),
            partitions,
        )

    def upsert_windows(batch_df: DataFrame) -> None:
        windows_table.upsert(checkpoint(batch_df))

    if forget_after is None:
        return start(warehouse, "route_windows", delays_df, recompute_partitions, every)
    watermarked_df = delays_df.withWatermark("reported", forget_after)
    changes_df = route_windows(watermarked_df.dropDuplicates(["update_id", "reported"]))
    return start(warehouse, "route_windows", changes_df, upsert_windows, every)

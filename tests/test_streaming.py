"""Tests for streaming queries: incremental file arrival, late data, and mid-batch failures."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daymart import cli
from daymart.plans.catalog import discover_queries
from daymart.plans.streams import queries as streams
from daymart.sources.tables import DatePartitionedTable
from daymart.sources.warehouse import Warehouse
from daymart.streaming import transit
from daymart.streaming.runner import start, stream_input
from tests.awkward_tables import write_edge_case_tables
from tests.building import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOW,
    TODAY,
    Stopped,
    make_arrow_table,
    body,
    hour,
    payload,
    stored_files,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows

MINUTE = timedelta(minutes=1)
STREAMING_QUERIES = [name for name in discover_queries() if name.startswith("stream_")]


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows to an input table as a new Parquet file."""
    file_ids = count()

    def write_file(table: str, rows: list[tuple]) -> None:
        table_dir = tmp_path / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), table_dir / f"{next(file_ids)}.parquet"
        )

    return write_file


@pytest.fixture
def catch_up(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), buckets=4)
    return lambda query: query(spark, str(tmp_path), warehouse_dir=warehouse.root)


def test_every_stream_recovers_from_crash_after_write(spark, tmp_path, monkeypatch):
    write_edge_case_tables(tmp_path, seed=1)
    original_write = DatePartitionedTable._write
    write_counters = {name: count(1) for name in STREAMING_QUERIES}

    def crash_after_third_write(table, *args, **kwargs):
        result = original_write(table, *args, **kwargs)
        if next(write_counters[table.path.split("/")[-2]]) == 3:
            raise Stopped
        return result

    def assert_recovers_on_restart(name: str) -> None:
        query = discover_queries()[name]
        root = Warehouse(spark, str(tmp_path / name), buckets=2).root
        with pytest.raises(StreamingQueryException, match="Stopped"):
            query(spark, str(tmp_path), warehouse_dir=root)
        assert_matches_sql(
            query(spark, str(tmp_path), warehouse_dir=root), name, tmp_path
        )

    monkeypatch.setattr(DatePartitionedTable, "_write", crash_after_third_write)
    with ThreadPoolExecutor(len(STREAMING_QUERIES)) as pool:
        list(pool.map(assert_recovers_on_restart, STREAMING_QUERIES))


def test_newer_forecast_can_lower_daily_max_or_remove_day(land, catch_up):
    commute_time = MIDNIGHT + 8 * HOUR
    yesterday = MIDNIGHT - DAY
    land("forecast_versions", [hour(commute_time, rain=90), hour(yesterday)])
    verdicts_df = catch_up(streams.stream_daily_verdicts)
    assert collect_sorted_rows(verdicts_df, "valid_date", "bike_answer") == [
        (TODAY - DAY, True),
        (TODAY, False),
    ]

    newer_run = {"ingested_at": NOW, "run": "newer"}
    land(
        "forecast_versions",
        [hour(commute_time, **newer_run), hour(yesterday, 999.0, **newer_run)],
    )
    land(
        "forecast_versions",
        [hour(commute_time, rain=95, ingested_at=NOW - DAY, run="late")],
    )
    verdicts_df = catch_up(streams.stream_daily_verdicts)
    assert collect_sorted_rows(verdicts_df, "valid_date", "bike_answer") == [
        (TODAY, True)
    ]


def test_late_completion_event_after_midnight_clears_overdue_alert(land, catch_up):
    land(
        "run_events",
        [
            (run_id, "weather", MIDNIGHT - MINUTE, "running", None, None)
            for run_id in "ab"
        ],
    )
    assert collect_sorted_rows(catch_up(streams.stream_overdue_runs), "run_id") == [
        ("a",),
        ("b",),
    ]
    land("run_events", [("a", "weather", MIDNIGHT + MINUTE, "success", 48, None)])
    assert collect_sorted_rows(catch_up(streams.stream_overdue_runs), "run_id") == [
        ("b",)
    ]


def test_late_failure_merges_two_incidents_across_midnight(land, catch_up):
    def make_failure_event(minutes: int) -> tuple:
        return (
            f"run {minutes > 0}",
            "weather",
            MIDNIGHT + minutes * MINUTE,
            "failed",
            0,
            None,
        )

    land("run_events", list(map(make_failure_event, [-1450, -1430, -10, 50])))
    assert catch_up(streams.stream_failure_incidents).count() == 3
    land("run_events", [make_failure_event(20), make_failure_event(50)])
    assert collect_sorted_rows(catch_up(streams.stream_failure_incidents)) == [
        ("weather", MIDNIGHT - 1450 * MINUTE, MIDNIGHT - 1430 * MINUTE, 2, 1),
        ("weather", MIDNIGHT - 10 * MINUTE, MIDNIGHT + 50 * MINUTE, 3, 2),
    ]


def test_route_window_across_midnight_deduplicates_updates(land, catch_up):
    before_midnight, after_midnight = [
        (n, "Ash", None, n, MIDNIGHT + n * MINUTE, MIDNIGHT, [(1, "S1", 60 * n)])
        for n in (-1, 3)
    ]
    land("transit_updates", [before_midnight])
    catch_up(streams.stream_route_delay_windows)
    land("transit_updates", [after_midnight, after_midnight])
    windows = collect_sorted_rows(catch_up(streams.stream_route_delay_windows))
    assert [((row[2] - MIDNIGHT) / MINUTE, *row[3:]) for row in windows] == [
        (-30, 1, -60.0, -60),
        (-20, 2, 60.0, 180),
        (-10, 2, 60.0, 180),
        (0, 1, 180.0, 180),
    ]


def test_route_windows_evict_old_state_without_losing_results(
    land, tmp_path, warehouse
):
    def ingest_and_count_state_rows(update_id: int, ts) -> int:
        land(
            "transit_updates",
            [(update_id, "Ash", "1", update_id, ts, ts, [(1, "S1", 60)])] * 2,
        )
        updates_df = stream_input(warehouse, str(tmp_path), "transit_updates")
        query = transit.start_route_windows(
            warehouse, updates_df, forget_after="1 hour"
        )
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert ingest_and_count_state_rows(
        1, MIDNIGHT - DAY
    ) == ingest_and_count_state_rows(2, MIDNIGHT)
    windows_df = warehouse.table(transit.ROUTE_WINDOWS).read()
    assert (
        collect_sorted_rows(windows_df, "updates", "avg_delay_seconds")
        == [(1, 60.0)] * 6
    )


def test_correction_can_move_reading_to_another_location(land, catch_up):
    land("air_quality_readings", [(1, "pm25", MIDNIGHT, "Ash", 40, NOW)])
    catch_up(streams.stream_air_quality_hourly)
    land("air_quality_readings", [(1, "pm25", MIDNIGHT, "Birch", 50, NOW + HOUR)])
    land("air_quality_readings", [(1, "pm25", MIDNIGHT, "Cedar", 60, NOW - HOUR)])
    hourly_df = catch_up(streams.stream_air_quality_hourly)
    assert collect_sorted_rows(hourly_df, "location_name", "aqi_max") == [("Birch", 50)]


def test_single_row_batch_changes_one_bucket_and_keeps_no_state(spark, land, tmp_path):
    def land_rows(ids: range, ts) -> None:
        row_factories = {
            "forecast_payloads": lambda n: payload(
                f"{n} {ts}", body(hours=2), place=f"{n}"
            ),
            "forecast_versions": lambda n: hour(
                place=f"{n}", ingested_at=ts, run=f"{ts}"
            ),
            "run_events": lambda n: (f"{n}", f"{n}", ts, "failed", 0, None),
            "air_quality_readings": lambda n: (n, "pm25", MIDNIGHT, f"{n}", 40, ts),
            "transit_updates": lambda n: (
                n + 99 * ts.hour,
                f"{n}",
                "1",
                n,
                ts,
                ts,
                [(1, "S", 9)],
            ),
        }
        for table, make_row in row_factories.items():
            land(table, list(map(make_row, ids)))

    def run_and_get_checksums(name: str) -> dict[str, str]:
        table, start_stream = cli.STREAMS[name]
        warehouse = Warehouse(spark, str(tmp_path / name), buckets=4)
        query = start_stream(warehouse, stream_input(warehouse, str(tmp_path), table))
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        checksums = stored_files(warehouse.root)
        return {
            path: checksum for path, checksum in checksums.items() if "bucket=" in path
        }

    def count_buckets_by_table(paths) -> Counter:
        table_buckets = {(path.split("/")[0], path.split("/")[-2]) for path in paths}
        return Counter(table for table, _ in table_buckets)

    with ThreadPoolExecutor(len(cli.STREAMS)) as pool:
        land_rows(range(20), NOW)
        before = list(pool.map(run_and_get_checksums, cli.STREAMS))
        land_rows(range(1), NOW + HOUR)
        for old, new in zip(
            before, pool.map(run_and_get_checksums, cli.STREAMS), strict=True
        ):
            assert set(count_buckets_by_table(old).values()) == {4}
            assert set(
                count_buckets_by_table(dict(old.items() ^ new.items())).values()
            ) == {1}


def test_batch_size_is_limited_by_bytes_not_initial_file_count(
    land, tmp_path, warehouse
):
    def collect_batch_sizes(name: str, **options: int) -> list[int]:
        sizes = []
        stream_df = stream_input(
            warehouse, str(tmp_path), "forecast_versions", **options
        )
        start(
            warehouse, name, stream_df, lambda df: sizes.append(df.count())
        ).awaitTermination()
        return sizes

    for _ in range(6):
        land("forecast_versions", [hour()])
    assert collect_batch_sizes("roomy") == [6]
    assert collect_batch_sizes("tight", batch_bytes=1) == [1] * 6
    assert collect_batch_sizes("replayed", min_batches=3) == [2] * 3

"""Scalability tests: few shuffles, no pre-shuffle sort of input splits, and bounded task sizes."""

from __future__ import annotations

import random
import re
from itertools import takewhile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from daymart.models import journeys
from daymart.plans.catalog import discover_queries
from daymart.sources.tables import DatePartitionedTable
from daymart.sources.warehouse import Warehouse
from tests.building import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOW,
    make_arrow_table,
    make_hourly_rows,
    make_df,
    hour,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.test_journeys import STOP_TIMES_SCHEMA, SEARCHES_SCHEMA, minute

SMALL_TASK = 100
LOCATIONS = [f"Place {number}" for number in range(40)]


def find_ancestor_operators(plan: str, leaf_pattern: str) -> list[list[str]]:
    """Return the ancestor operators, nearest first, of each plan line matching ``leaf_pattern``."""
    paths, stack = [], []
    for line in plan.splitlines():
        if match := re.search(r"[A-Z]\w+", line):
            stack = [
                (depth, ancestor) for depth, ancestor in stack if depth < match.start()
            ]
            if re.search(leaf_pattern, line):
                paths.append([ancestor for _, ancestor in reversed(stack)])
            stack.append((match.start(), match[0]))
    assert paths, plan
    return paths


def assert_single_shuffle_before_sort_or_agg(plan: str, leaf_pattern: str) -> None:
    for path in find_ancestor_operators(plan, leaf_pattern):
        assert path.count("Exchange") == 1, path
        assert not re.search(
            "Sort|Aggregate", " ".join(path[: path.index("Exchange")])
        ), path


def get_max_rows_per_file(warehouse: Warehouse) -> int:
    stored_df = warehouse.hourly.read(with_position=True)
    return max(row["count"] for row in stored_df.groupBy("file_name").count().collect())


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def last_writes(monkeypatch, plan) -> dict[str, str]:
    """Capture the physical plan of the most recent write to each table."""
    plans = {}
    original_write = DatePartitionedTable._write

    def explain_and_write(table, df, *args, **options):
        plans[table.spec.name] = plan(df)
        return original_write(table, df, *args, **options)

    monkeypatch.setattr(DatePartitionedTable, "_write", explain_and_write)
    return plans


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr("daymart.operators.spread.ROWS_PER_TASK", SMALL_TASK)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write synthetic inputs with duplicates, ties and nulls, and return their directory.

    One forecast hour and one reading key are skewed, each with more than ``SMALL_TASK`` rows.
    """
    rng = random.Random(7)
    input_dir = tmp_path_factory.mktemp("tables")

    def make_version(location: str, hour_offset: int, run: int) -> tuple:
        values = rng.choice([1.0, 1.0, 2.5, 99.0, None]), rng.choice([10, 10, 10, None])
        metadata = {
            "ingested_at": NOW - run // 2 * 7 * HOUR,
            "run": f"{location} {run}",
        }
        return hour(MIDNIGHT + hour_offset * HOUR, *values, place=location, **metadata)

    def make_reading(station: int, age_hours: int) -> tuple:
        location = rng.choice(LOCATIONS[:3])
        aqi = rng.choice([20, 150, None])
        return (station, "pm25", MIDNIGHT, location, aqi, NOW - age_hours * HOUR)

    versions = [
        make_version(loc, h, run)
        for loc in LOCATIONS
        for h in range(8, 14)
        for run in (0, 1, 4, 12)
    ]
    versions += [make_version(LOCATIONS[0], 30, run) for run in range(20, 620)]
    readings = [
        make_reading(station, age) for station in range(1, 90) for age in range(2)
    ]
    readings += [make_reading(0, age) for age in range(900)]
    stop_times = [
        (t, n, "Ash", "U1", n, minute(9 * t + n))
        for t in range(30)
        for n in range(1, 5)
    ]
    rows_by_table = {
        "locations": [(loc, 1.0, 2.0, "Europe/Berlin", "Z") for loc in LOCATIONS[:-1]],
        "raw_weather_hourly": [
            row for loc in LOCATIONS for row in make_hourly_rows(hours=72, place=loc)
        ],
        "forecast_versions": rng.sample(versions, len(versions)) + versions[::7],
        "air_quality_readings": rng.sample(readings, len(readings)) + readings[::7],
        "transit_timetable": stop_times + stop_times[::3],
        "transit_updates": [
            (t, "Ash", "U1", t, NOW, NOW, [(t % 6, "S", -90)]) for t in range(20)
        ],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(name, rows), input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.fixture
def checked(spark, tables):
    """Return a function that runs a named query and checks it against its reference SQL."""

    def run_and_verify(name: str, **options: str) -> DataFrame:
        result_df = discover_queries()[name](spark, tables, **options)
        assert_matches_sql(result_df.select("*"), name, tables)
        return result_df

    return run_and_verify


def test_journey_search_iterations_do_not_shuffle_timetable(
    spark, monkeypatch, plan, nothing_is_small
):
    plans = []
    original_materialize = journeys.materialize

    def explain_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(plan(df))
        return original_materialize(df)

    monkeypatch.setattr(journeys, "materialize", explain_and_materialize)
    stop_times = [
        (t, n, "U1", t + n, minute(20 * t + 10 * n)) for t in range(2) for n in range(2)
    ]
    searches_df = make_df(spark, SEARCHES_SCHEMA, [(1, MIDNIGHT + DAY, {0: 5}, {2: 5})])
    tables_before = spark.catalog.listTables()
    result_df = journeys.find_latest_journeys(
        searches_df, make_df(spark, STOP_TIMES_SCHEMA, stop_times)
    )
    assert collect_sorted_rows(result_df, "leave_at", "arrives_at") == [
        (minute(-5), minute(35))
    ]
    for path in find_ancestor_operators(plans[-1], r"FileScan parquet [^]]*stations"):
        assert "Exchange" not in takewhile(lambda name: "Join" not in name, path)
    assert spark.catalog.listTables() == tables_before


def test_revision_history_uses_one_shuffle_and_one_sort(checked, monkeypatch, plan):
    monkeypatch.setattr(Warehouse, "publish", lambda warehouse, name, df: df)
    plan_text = plan(checked("forecast_revision_history"))
    assert (
        plan_text.count("Exchange"),
        plan_text.count("Sort "),
        plan_text.count("FileScan"),
    ) == (1, 1, 1)


def test_only_timelines_exceeding_task_size_are_split(
    checked, monkeypatch, small_tasks, nothing_is_small
):
    checkpoints = []

    def capture_checkpoint(df: DataFrame) -> DataFrame:
        checkpoints.append(df.localCheckpoint())
        return checkpoints[-1]

    monkeypatch.setattr("daymart.operators.timelines.checkpoint", capture_checkpoint)
    checked("forecast_revision_history")
    slices = set(
        collect_sorted_rows(checkpoints[0], "location_name", "valid_at", "_slice")
    )
    assert {row[:2] for row in slices} == {(LOCATIONS[0], MIDNIGHT + 30 * HOUR)}
    assert len(slices) > 5


def test_warehouse_audit_load_limits_rows_per_task(checked, warehouse, small_tasks):
    checked("audit_stored_warehouse", warehouse_dir=warehouse.root)
    assert get_max_rows_per_file(warehouse) <= 2 * SMALL_TASK


def test_upsert_does_not_sort_before_shuffle(checked, last_writes):
    checked("upsert_hourly_forecasts")
    assert_single_shuffle_before_sort_or_agg(
        last_writes["raw_weather_hourly"], "FileScan"
    )


def test_table_seeding_limits_rows_per_task(
    spark, tables, checked, warehouse, small_tasks
):
    warehouse.hourly.seed(spark.read.parquet(f"{tables}/raw_weather_hourly.parquet"))
    assert get_max_rows_per_file(warehouse) <= 2 * SMALL_TASK
    checked("upsert_hourly_forecasts", warehouse_dir=warehouse.root)


def test_mart_refresh_does_not_sort_batch_before_shuffle(checked, last_writes):
    checked("incremental_mart_refresh")
    assert_single_shuffle_before_sort_or_agg(
        last_writes["raw_weather_hourly"], "FileScan"
    )


def test_forecast_drift_joins_final_version_and_timezone_in_one_shuffle(
    checked, plan, nothing_is_small
):
    plan_text = plan(checked("forecast_drift_by_lead"))
    [path] = find_ancestor_operators(
        plan_text, r"FileScan parquet \[[^]]*source_run_id"
    )
    assert path[: path.index("HashAggregate")].count("Exchange") == 1


def test_forecast_drift_counts_pairs_for_skewed_day(checked, plan, small_tasks):
    assert "Union" in plan(checked("forecast_drift_by_lead"))


def test_quality_monitor_detects_new_rows_in_one_shuffle(checked, last_writes):
    checked("stream_quality_monitor")
    assert_single_shuffle_before_sort_or_agg(last_writes["seen_forecast_rows"], "Scan")


def test_bias_correction_shuffles_versions_once(checked, plan, nothing_is_small):
    plan_text = plan(checked("forecast_bias_correction"))
    [path] = find_ancestor_operators(
        plan_text, r"FileScan parquet \[[^]]*source_run_id"
    )
    assert path[: path.index("HashAggregate")].count("Exchange") == 1


@pytest.mark.parametrize("runs", [15, 60])
def test_bias_correction_shuffles_skewed_day_once(
    spark, tmp_path, plan, small_tasks, nothing_is_small, runs
):
    rng = random.Random(runs)

    def make_version(location: str, hour_offset: int, run: int) -> tuple:
        metadata = {"ingested_at": NOW - run // 2 * HOUR, "run": f"{location} {run}"}
        return hour(
            MIDNIGHT + hour_offset * HOUR,
            rng.uniform(-9, 65),
            place=location,
            **metadata,
        )

    # Synthetic forecasts. A small task fits four hours of the skewed location with 15 runs,
    # or one hour with 60 runs.
    versions = [
        make_version(LOCATIONS[0], h, run) for run in range(runs) for h in range(25)
    ]
    versions += [
        make_version(LOCATIONS[1], h, run) for run in range(3) for h in range(48)
    ]
    rows_by_table = {
        "locations": [(loc, 1.0, 2.0, "Asia/Kathmandu", "Z") for loc in LOCATIONS[:2]],
        "forecast_versions": versions + versions[::7],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    fits_df = discover_queries()["forecast_bias_correction"](spark, str(tmp_path))
    [path] = find_ancestor_operators(
        plan(fits_df), r"FileScan parquet \[[^]]*source_run_id"
    )
    assert path[: path.index("HashAggregate")].count("Exchange") == 1
    assert path.index("Exchange") < path.index("Sort")
    assert_matches_sql(fits_df, "forecast_bias_correction", tmp_path)


def test_each_air_quality_merge_uses_one_shuffle(checked, last_writes):
    checked("stream_air_quality_hourly")
    for table in ("air_quality", "air_quality_by_place"):
        assert_single_shuffle_before_sort_or_agg(last_writes[table], "Scan")
    assert last_writes["air_quality_hourly"].count("Exchange") == 2


def test_reading_is_deduplicated_when_corrections_exceed_task_size(
    checked, small_tasks
):
    checked("stream_air_quality_hourly")


def test_live_timetable_shuffles_stop_times_once(checked, plan):
    plan_text = plan(checked("live_timetable"))
    assert_single_shuffle_before_sort_or_agg(
        plan_text, r"FileScan parquet \[[^]]*scheduled_at"
    )

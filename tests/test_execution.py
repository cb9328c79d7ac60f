"""Test Spark physical plans for pushdown, shuffles and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when, xxhash64

from daymart.functions.clock import timestamp_ntz_lit
from daymart.models import ledger, payloads
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import top_n_per_key
from daymart.plans.catalog import discover_queries
from daymart.plans.common import build_mart_from_input
from daymart.sources.inputs import read_input
from daymart.sources.tables import DatePartitionedTable
from daymart.sources.warehouse import Warehouse
from tests.building import MIDNIGHT, make_hourly_rows, hour, hourly

ITERATIVE_QUERIES = {"climate_clusters", "nearest_open_location", "bad_weather_regions"}


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_mart_and_ledger_each_use_one_scan_and_one_shuffle(spark, sample, plan):
    events_df = read_input(spark, sample, "run_events")
    for df in (
        build_mart_from_input(spark, sample),
        ledger.get_current_run_states(events_df),
    ):
        plan_text = plan(df)
        assert (
            plan_text.count("FileScan"),
            plan_text.count("Exchange"),
            plan_text.count("Join"),
        ) == (1, 1, 0)
        assert "partial_" in plan_text


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan):
    plan_text = plan(discover_queries()["run_verdicts"](spark, sample))
    assert "GreaterThanOrEqual(temperature_c,-60.0)" in plan_text
    assert "wind_speed_kmh" not in plan_text and "source_run_id" not in plan_text


@pytest.fixture
def written_plans(monkeypatch, plan) -> dict[str, str]:
    """Capture the physical plan of each published result and table write, keyed by name."""
    plans = {}
    original_publish = Warehouse.publish
    original_write = DatePartitionedTable._write

    def explain_publish(warehouse, name, rows, *args):
        plans[name] = plan(rows)
        return original_publish(warehouse, name, rows, *args)

    def explain_write(table, rows, *args, **kwargs):
        plans[table.spec.name] = plan(rows)
        return original_write(table, rows, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "publish", explain_publish)
    monkeypatch.setattr(DatePartitionedTable, "_write", explain_write)
    return plans


def test_quality_checks_share_one_hourly_table_scan(spark, sample, plan, written_plans):
    queries = discover_queries()
    queries["quality_report"](spark, sample)
    query_names = ("warehouse_quality_report", "quality_gate")
    plans = [plan(queries[name](spark, sample)) for name in query_names]
    for plan_text in (*plans, written_plans["quality_report"]):
        assert len(re.findall(r"FileScan[^\n]*valid_at", plan_text)) == 1


def test_serving_queries_scan_only_dates_around_as_of_time(
    spark, sample, plan, written_plans
):
    queries = discover_queries()
    queries["morning_brief"](spark, sample)
    query_names = ("day_lookup", "personal_morning_answers")
    plans = [plan(queries[name](spark, sample)) for name in query_names]
    for plan_text in (*plans, written_plans["morning_brief"]):
        assert (
            plan_text.count(
                "GreaterThanOrEqual(valid_at,2025-10-27T00:00), LessThanOrEqual("
            )
            == 1
        )
    assert "GreaterThanOrEqual(measured_at" in plans[1]
    queries["daily_refresh"](spark, sample)
    assert re.search(
        r"FileIndex\(3 paths\)[^\n]*daily_conditions", written_plans["verdicts"]
    )


def test_ingest_shuffles_existing_rows_once_and_archives_without_extra_shuffle(
    spark, sample, written_plans
):
    discover_queries()["ingest_forecasts"](spark, sample)
    merge_plan = written_plans["raw_weather_hourly"]
    plan_above_scan = merge_plan.partition("FileScan")[0]
    assert (plan_above_scan.count("Exchange"), merge_plan.count("Join")) == (1, 0)
    assert "Exchange" not in written_plans["payload_archive"]


def test_payload_body_is_parsed_with_typed_schema_once(spark, sample, plan):
    runs_df = payloads.parse_runs(read_input(spark, sample, "forecast_payloads"))
    plan_text = plan(payloads.explode_hourly_rows(runs_df))
    assert (
        plan_text.count(
            "from_json(StructField(hourly,StructType(StructField(time,ArrayType"
        )
        == 1
    )
    assert "Exchange" not in plan_text


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, sample, plan):
    versions_df = read_input(spark, sample, "forecast_versions")
    plan_text = plan(
        top_n_per_key(versions_df, ["location_name"], ["valid_at"], 3, rank="n")
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan_text, re.DOTALL)


def test_skew_aware_join_splits_hot_key_between_aggregations_on_join_key(
    spark, plan, nothing_is_small
):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("value")
    )
    max_per_key_df = skewed_df.groupBy("key").agg(F.max("value").alias("greatest"))
    below_max_count = count_if(col("value") < col("greatest")).alias("below")
    counts_df = (
        skew_aware_join(skewed_df, max_per_key_df, ["key"])
        .groupBy("key")
        .agg(below_max_count)
        .where("below > 0")
    )
    assert counts_df.collect() == [(0, 19_999)]
    assert "skew=true" in plan(counts_df)


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, sample, warehouse, nothing_is_small
):
    events_df = read_input(spark, sample, "run_events").repartition(8)
    write_result = warehouse.run_events.append(
        events_df.withColumn("event_at", timestamp_ntz_lit(MIDNIGHT))
    )
    assert len(write_result.days) == 1 < len(warehouse.run_events.read().inputFiles())


def test_hourly_files_are_clustered_by_location_except_hot_keys(
    spark, warehouse, nothing_is_small
):
    regular_rows = [
        row
        for location_id in range(400)
        for row in make_hourly_rows(place=str(location_id))
    ]
    hot_key_rows = [hour(place="hot")] * (len(regular_rows) // 2)
    warehouse.hourly.seed(hourly(spark, regular_rows + hot_key_rows).repartition(8))
    stored_df = warehouse.hourly.read(with_position=True)
    file_counts = dict(
        stored_df.groupBy("location_name").agg(count_distinct("file_name")).collect()
    )
    assert file_counts.pop("hot") >= 6
    assert max(file_counts.values()) <= 2


def test_read_only_queries_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    spark, sample, plan, nothing_is_small
):
    for name, query in discover_queries().items():
        writes_output = any(
            parameter.endswith("_dir") for parameter in query.__kwdefaults__ or {}
        )
        if not writes_output and name not in ITERATIVE_QUERIES:
            plan_text = plan(query(spark, sample))
            assert not re.search(
                "Cartesian|NestedLoop|Broadcast|Python|Pandas|Arrow", plan_text
            ), name
            assert "SinglePartition" not in plan_text or "Window" not in plan_text, name

"""Tests for replay, backfill, repair and incremental loads, including recovery from interruption."""

from __future__ import annotations

from datetime import datetime

import pytest

from daymart.jobs import air_quality, build, repair, replay
from daymart.jobs.bookkeeping import read_ledger
from daymart.jobs.ingest import archive_payloads
from daymart.models.daily import daily_conditions
from daymart.sources.notes import JsonStateFile
from tests.building import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOW,
    TODAY,
    Stopped,
    body,
    make_hourly_rows,
    make_df,
    hour,
    hourly,
    payload,
    payloads,
    stop,
    stored_files,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_replay_rebuilds_table_from_archive_only(spark, warehouse):
    newer = payload("a", body(hours=1, temperature=None), ingested_at=NOW)
    older = payload("b", body(hours=2))
    archive_payloads(warehouse, payloads(spark, newer, older, payload("c", "")))
    warehouse.hourly.seed(hourly(spark, [hour(MIDNIGHT - DAY, run="not archived")]))
    files_before = stored_files(warehouse.archive.path)

    result = replay.replay(warehouse)
    expected = [
        hour(MIDNIGHT, None, ingested_at=NOW, run="a"),
        hour(MIDNIGHT + HOUR, run="b"),
    ]
    assert_same_rows(warehouse.hourly.read(), expected)
    assert collect_sorted_rows(result.rejected, "run_id", "reason") == [
        ("c", "the body is not one JSON object")
    ]
    assert stored_files(warehouse.archive.path) == files_before


def test_backfill_preserves_newer_rows_and_other_partitions(spark, warehouse):
    newer = hour(MIDNIGHT, 1.0, ingested_at=NOW)
    same_ingest_time = hour(MIDNIGHT + HOUR, 2.0)
    next_day = hour(MIDNIGHT + DAY, 3.0)
    warehouse.hourly.seed(
        hourly(spark, [newer, same_ingest_time, same_ingest_time, next_day])
    )
    build.rebuild_mart(warehouse)
    archive_payloads(warehouse, payloads(spark, payload("archived", body())))
    tables = (warehouse.hourly, warehouse.mart)
    other_partitions = [f"{table.path}/valid_date={TODAY + DAY}" for table in tables]
    files_before = list(map(stored_files, other_partitions))

    for _ in range(2):
        assert replay.backfill(warehouse, TODAY, TODAY).rows == 23
    columns = ("valid_date", "hours_observed", "temp_min_c", "temp_avg_c")
    mart_rows = collect_sorted_rows(warehouse.mart.read(), *columns)
    assert mart_rows == [(TODAY, 24, 1.0, 14.4), (TODAY + DAY, 1, 3.0, 3.0)]
    assert list(map(stored_files, other_partitions)) == files_before


def test_build_publishes_staging_view_and_returns_row_counts(spark, warehouse):
    assert build.build_models(warehouse) == build.BuildResult(
        staged_rows=0, mart_rows=0
    )
    warehouse.hourly.seed(
        hourly(spark, [*make_hourly_rows(hours=48), hour(temperature=999.0)])
    )
    assert build.build_models(warehouse) == build.BuildResult(
        staged_rows=48, mart_rows=2
    )
    assert spark.table("stg_weather_hourly").count() == 48
    assert not build.update_mart(warehouse).days


def test_mart_recovers_from_interruption_and_drops_days_without_valid_rows(
    spark, warehouse, monkeypatch
):
    build.merge_and_refresh(warehouse, hourly(spark, [hour(), hour(MIDNIGHT - DAY)]))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(build, "update_mart", stop)
        build.merge_and_refresh(
            warehouse, hourly(spark, [hour(MIDNIGHT, 999.0, run="sentinel")])
        )

    build.merge_and_refresh(warehouse, hourly(spark, [hour(MIDNIGHT + DAY)]))
    assert collect_sorted_rows(warehouse.mart.read(), "valid_date") == [
        (TODAY - DAY,),
        (TODAY + DAY,),
    ]
    assert collect_sorted_rows(warehouse.mart.read()) == collect_sorted_rows(
        daily_conditions(warehouse.hourly.read())
    )


def test_merge_handles_calendar_boundary_timestamps(spark, warehouse):
    timestamps = [datetime(1, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31, 23)]
    build.merge_and_refresh(warehouse, hourly(spark, list(map(hour, timestamps))))
    assert collect_sorted_rows(warehouse.mart.read(), "valid_date") == [
        (ts.date(),) for ts in timestamps
    ]


def test_interrupted_repair_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    invalid_latest = hour(rain=255, ingested_at=NOW, run="faulty")
    invalid_only_version = hour(MIDNIGHT - DAY, None)
    older = hour(ingested_at=NOW - DAY, run="older")
    duplicates = [hour()] * 3
    warehouse.hourly.seed(
        hourly(spark, [*duplicates, older, invalid_latest, invalid_only_version])
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(warehouse.hourly, "replace", stop)
        repair.repair_hourly(warehouse)

    repair.repair_hourly(warehouse)
    assert not repair.repair_hourly(warehouse).days
    assert_same_rows(warehouse.hourly.read(), [hour()])
    assert collect_sorted_rows(
        warehouse.table(repair.QUARANTINE).read(), "reason", "source_run_id"
    ) == [
        ("rain_range", "faulty"),
        ("temperature_null", "run"),
        *[
            ("the hour is kept from run run", run_id)
            for run_id in ("older", "run", "run")
        ],
    ]


def test_air_quality_load_resumes_after_interruption(spark, warehouse, monkeypatch):
    def make_reading(aqi, delay_hours):
        return (1, "pm25", MIDNIGHT, "Ash", aqi, MIDNIGHT + delay_hours * HOUR)

    original = make_reading(40, 1)
    correction = make_reading(55, 2)
    invalid = make_reading(999, 3)
    source_df = make_df(
        spark, "air_quality_readings", [original, original, correction, invalid]
    )
    air_quality.load_new_readings(warehouse, source_df, until=MIDNIGHT + 2 * HOUR)
    assert_same_rows(warehouse.air_readings.read(), [original])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(air_quality, "close_runs", stop)
        air_quality.load_new_readings(warehouse, source_df)

    assert air_quality.load_new_readings(warehouse, source_df).rows == 1
    assert air_quality.load_new_readings(warehouse, source_df).rows == 0
    assert_same_rows(warehouse.air_readings.read(), [correction])
    assert_same_rows(warehouse.table(air_quality.QUARANTINE).read(), [invalid])
    assert spark.read.parquet(f"{warehouse.root}/air_quality_archive/*").count() == 4
    assert collect_sorted_rows(read_ledger(warehouse), "status") == [("success",)] * 2


def test_future_timestamp_does_not_cause_later_arrivals_to_be_skipped(
    spark, warehouse, monkeypatch
):
    def load(rows: list[tuple]) -> None:
        air_quality.load_new_readings(
            warehouse, make_df(spark, "air_quality_readings", rows)
        )

    original = (1, "pm25", MIDNIGHT, "Ash", 10, NOW)
    future_dated = (2, "pm25", MIDNIGHT, "Ash", 20, NOW + 30 * DAY)
    correction = (1, "pm25", MIDNIGHT, "Ash", 200, NOW + HOUR)
    new_station = (3, "pm25", MIDNIGHT, "Ash", 30, NOW - DAY)
    source_rows = [original, future_dated, correction, new_station]
    load(source_rows[:2])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(JsonStateFile, "write", stop)
        load(source_rows)

    load(source_rows)
    assert_same_rows(warehouse.air_readings.read(), source_rows[1:])
    assert_same_rows(
        spark.read.parquet(f"{warehouse.root}/air_quality_archive/*"), source_rows
    )

"""Test the ingest, resume and daily refresh jobs, from raw payloads to warehouse tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from daymart.jobs import ingest as ingest_job
from daymart.jobs import refresh as refresh_job
from daymart.jobs.audit import audit_double_load, compare_loads
from daymart.jobs.bookkeeping import read_ledger
from daymart.jobs.ingest import RunsFailedError, archive_payloads, ingest, resume
from daymart.models.daily import daily_conditions
from tests.building import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOW,
    TODAY,
    Stopped,
    body,
    hour,
    hourly,
    payload,
    payloads,
    places,
    stop,
    stored_files,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

VALID_PAYLOAD = payload("good", body())
# Simulate a response that was truncated in transit.
MALFORMED_PAYLOAD = payload("broken", body()[:40], place="Birch")


def test_failed_run_is_archived_and_recorded_without_blocking_other_runs(
    spark, warehouse
):
    other_source_payload = payload("pollen", body(), source="pollen")
    with pytest.raises(RunsFailedError, match="1 run"):
        ingest(
            warehouse,
            payloads(spark, VALID_PAYLOAD, MALFORMED_PAYLOAD, other_source_payload),
            "weather",
            strict=True,
        )
    assert collect_sorted_rows(
        read_ledger(warehouse), "run_id", "status", "rows_written"
    ) == [
        ("broken", "failed", 0),
        ("good", "success", 48),
    ]
    assert_same_rows(warehouse.archive.read(), [VALID_PAYLOAD, MALFORMED_PAYLOAD])
    assert warehouse.hourly.read().count() == 48


def test_archive_is_append_only_and_preserves_raw_bodies(spark, warehouse):
    edge_case_payload = payload(
        "odd", " {\r\n\t° 予\x00 ", ingested_at=NOW - DAY, source="a/b {c}"
    )
    archive_payloads(
        warehouse,
        payloads(
            spark,
            edge_case_payload,
            edge_case_payload,
            payload("refused", "{}", status=429),
        ),
    )
    files_before = stored_files(warehouse.archive.path)
    assert (
        archive_payloads(
            warehouse, payloads(spark, edge_case_payload, VALID_PAYLOAD)
        ).rows
        == 1
    )
    assert archive_payloads(warehouse, payloads(spark, edge_case_payload)).rows == 0
    assert files_before.items() < stored_files(warehouse.archive.path).items()
    assert Path(
        warehouse.archive.path, "source=weather", f"ingest_date={TODAY}"
    ).is_dir()
    assert_same_rows(warehouse.archive.read(), [edge_case_payload, VALID_PAYLOAD])


def test_resume_retries_interrupted_runs_and_skips_successful_runs(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ingest_job, "close_runs", stop)
        ingest(warehouse, payloads(spark, VALID_PAYLOAD))
    batch_df = payloads(spark, VALID_PAYLOAD, MALFORMED_PAYLOAD)
    assert collect_sorted_rows(resume(warehouse, batch_df)) == [
        ("broken", "unseen", "failed", 0),
        ("good", "running", "success", 48),
    ]
    files_before = stored_files(warehouse.hourly.path)
    assert collect_sorted_rows(resume(warehouse, batch_df)) == [
        ("broken", "failed", "failed", 0),
        ("good", "success", "skipped", 0),
    ]
    assert stored_files(warehouse.hourly.path) == files_before
    assert warehouse.archive.read().count() == 2


def test_refresh_recovers_from_interruption_at_each_step(spark, warehouse, monkeypatch):
    locations_df = places(spark, Ash="UTC", Birch="UTC")
    batch_df = payloads(spark, VALID_PAYLOAD, MALFORMED_PAYLOAD)
    steps = {
        "parse_runs": ingest_job,
        "update_mart": refresh_job,
        "check_quality": refresh_job,
    }
    for step, module in steps.items():
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(module, step, stop)
            refresh_job.refresh(warehouse, locations_df, batch_df, NOW)
        assert warehouse.archive.read().count() == 2
        assert not Path(warehouse.root, "published", "verdicts").exists()

    result = refresh_job.refresh(warehouse, locations_df, batch_df, NOW)
    assert (result.ingest.failed_runs, result.quality.refused_locations) == (1, 1)
    assert (warehouse.hourly.read().count(), warehouse.mart.read().count()) == (48, 2)
    assert collect_sorted_rows(result.verdicts) == [
        (
            "Ash",
            TODAY,
            "ok",
            "none",
            True,
            "10% rain, wind 5.0 km/h",
            True,
            "15.0°C, 10% rain",
        ),
        ("Birch", TODAY, "refused", "freshness, today_present", None, None, None, None),
    ]
    assert collect_sorted_rows(read_ledger(warehouse), "status") == [
        ("failed",),
        ("success",),
    ]


def test_incremental_refresh_recomputes_only_affected_dates(spark, warehouse):
    locations_df = places(spark, Ash="UTC")
    refresh_job.refresh(warehouse, locations_df, payloads(spark, VALID_PAYLOAD), NOW)
    colder_payload = payload(
        "next", body(MIDNIGHT + DAY, temperature=1.0), ingested_at=NOW + DAY
    )
    result = refresh_job.refresh(
        warehouse, locations_df, payloads(spark, colder_payload), NOW + DAY
    )
    assert result.recomputed.days == [TODAY + DAY, TODAY + 2 * DAY]
    assert collect_sorted_rows(warehouse.mart.read()) == collect_sorted_rows(
        daily_conditions(warehouse.hourly.read())
    )
    assert collect_sorted_rows(result.verdicts, "run_reasons") == [("only 1.0°C",)]


def test_audit_detects_missing_duplicate_and_changed_rows(spark):
    location_names = ["changed", "doubled", "intact", "lost"]
    first_load = [
        hour(MIDNIGHT + n * HOUR, rain=None, place=name)
        for name in location_names
        for n in (0, 1)
    ]
    second_load = [hour(place="changed"), *first_load[1:-1], first_load[2]]
    before_df = hourly(spark, first_load)
    after_df = hourly(spark, second_load)
    assert collect_sorted_rows(
        compare_loads(
            before_df, before_df, before_df, after_df, daily_conditions(after_df)
        )
    ) == [
        ("changed", 2, 2, 2, 0, 1, 1, False),
        ("doubled", 2, 2, 3, 1, 0, 1, False),
        ("intact", 2, 2, 2, 0, 0, 1, True),
        ("lost", 2, 2, 1, 0, 1, 1, False),
    ]


def test_audit_rejects_non_empty_warehouse(spark, warehouse):
    warehouse.hourly.seed(hourly(spark, [hour()]))
    with pytest.raises(ValueError, match="never loaded"):
        audit_double_load(warehouse, payloads(spark, VALID_PAYLOAD))

"""Boundary tests for the data quality checks, quality gate and declarative column tests."""

from __future__ import annotations

from datetime import timedelta

import pytest

from daymart.models import quality
from daymart.operators.column_tests import (
    AcceptedRange,
    NotNull,
    UniqueCombination,
    run_tests,
)
from daymart.settings import Bounds
from tests.building import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOW,
    make_hourly_rows,
    make_df,
    hour,
    hourly,
    places,
)
from tests.comparing import collect_sorted_rows

MICROSECOND = timedelta(microseconds=1)
LONG_AGO = MIDNIGHT - 300 * DAY

# Location name -> (input rows, checks expected to fail its quality gate).
CASES = {
    "sound": (make_hourly_rows(rain=None, wind=None), "none"),
    "8h old": (make_hourly_rows(ingested_at=NOW - 8 * HOUR), "none"),
    "over 8h old": (make_hourly_rows(ingested_at=NOW - 8 * HOUR - MICROSECOND), "none"),
    "under 24h old": (make_hourly_rows(ingested_at=NOW - DAY + MICROSECOND), "none"),
    "24h old": (make_hourly_rows(ingested_at=NOW - DAY), "freshness"),
    "over 24h old": (
        make_hourly_rows(ingested_at=NOW - DAY - MICROSECOND),
        "freshness",
    ),
    "from the future": (make_hourly_rows(ingested_at=NOW + MICROSECOND), "none"),
    "yesterday only": (make_hourly_rows(MIDNIGHT - DAY), "today_present"),
    "still yesterday there": (make_hourly_rows(MIDNIGHT - DAY), "none"),
    "20 hours": (make_hourly_rows(hours=20), "none"),
    "off the hour": (
        make_hourly_rows(hours=10) + make_hourly_rows(MIDNIGHT + MICROSECOND, 10),
        "none",
    ),
    "19 hours": (make_hourly_rows(hours=19), "none"),
    "many partial days": ([hour(MIDNIGHT - n * DAY) for n in range(5)], "none"),
    "old fault": ([*make_hourly_rows(), hour(LONG_AGO, None)], "value_ranges"),
    "storm": (make_hourly_rows(wind=900.0, rain=100), "none"),
    "three copies": ([*make_hourly_rows(), hour(), hour()], "grain_unique"),
    "corrupt": (make_hourly_rows(temperature=999.0), "today_present, value_ranges"),
    "no data": ([], "freshness, today_present"),
}


@pytest.fixture(scope="module")
def tables(spark):
    timezones = dict.fromkeys(CASES, "UTC") | {
        "still yesterday there": "Pacific/Honolulu"
    }
    rows = [
        (name, *row[1:]) for name, (case_rows, _) in CASES.items() for row in case_rows
    ]
    return places(spark, **timezones), hourly(spark, rows)


@pytest.fixture(scope="module")
def report(tables):
    locations_df, hourly_df = tables
    return quality.build_location_report(locations_df, hourly_df, NOW).cache()


def test_quality_gate_is_evaluated_independently_per_location(report):
    gates_df = quality.gate(report)
    assert collect_sorted_rows(
        gates_df, "location_name", "gate_open", "failed_checks", "checks_run"
    ) == sorted(
        (name, failed_checks == "none", failed_checks, 5)
        for name, (_, failed_checks) in CASES.items()
    )


def test_report_includes_status_and_detail_for_each_check(report):
    results = {
        (r.location_name, r.check_name): (r.status, r.detail) for r in report.collect()
    }
    assert results["24h old", "freshness"] == (
        "FAIL",
        "last ingest 24.0h ago (limit 24h)",
    )
    assert results["from the future", "freshness"] == (
        "PASS",
        "last ingest 0.0h ago (limit 24h)",
    )
    assert results["no data", "freshness"] == ("FAIL", "no data at all")
    assert results["still yesterday there", "today_present"] == (
        "PASS",
        "1 row(s) for 2025-10-27",
    )
    assert results["20 hours", "day_completeness"] == ("PASS", "all days complete")
    assert results["off the hour", "day_completeness"] == ("PASS", "all days complete")
    assert results["19 hours", "day_completeness"] == (
        "WARN",
        "1 partial day(s): 2025-10-28=19",
    )
    assert results["many partial days", "day_completeness"][1] == (
        "5 partial day(s): 2025-10-24=1, 2025-10-25=1, 2025-10-26=1"
    )
    assert results["corrupt", "value_ranges"] == ("FAIL", "24 out-of-range row(s)")
    assert results["three copies", "grain_unique"] == ("FAIL", "1 duplicate key(s)")


def test_freshness_status_changes_only_when_threshold_is_exceeded(tables):
    statuses = dict(
        collect_sorted_rows(
            quality.check_source_freshness(*tables, NOW), "location_name", "status"
        )
    )
    names = ["8h old", "over 8h old", "24h old", "over 24h old", "no data"]
    assert [statuses[name] for name in names] == [
        "pass",
        "warn",
        "warn",
        "error",
        "error",
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (make_hourly_rows(hours=19), (True, "none", 5, 1)),
        ([], (False, "freshness, today_present", 5, 0)),
    ],
)
def test_warehouse_quality_gate_returns_single_result(spark, rows, expected):
    hourly_df = hourly(spark, rows)
    report_df = quality.build_warehouse_report(hourly_df, NOW)
    assert collect_sorted_rows(quality.gate(report_df, by=[])) == [expected]


def test_column_tests_work_on_any_table(spark):
    df = make_df(
        spark, "id int, size int", [(1, 0), (1, 10), (1, 11), (2, None), (None, -1)]
    )
    tests = [
        NotNull("id"),
        AcceptedRange("size", Bounds(0, 10)),
        UniqueCombination(["id"]),
    ]
    assert collect_sorted_rows(run_tests(df, tests)) == [
        ("accepted_range", "size", 5, 2, False),
        ("not_null", "id", 5, 1, False),
        ("unique_combination", "id", 5, 1, False),
    ]

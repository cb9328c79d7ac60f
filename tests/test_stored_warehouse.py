"""Tests for auditing and serving from a populated warehouse. Both must be read-only."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from daymart.jobs import build, serve
from daymart.jobs.inspection import inspect_warehouse
from daymart.sources.warehouse import Warehouse
from tests.building import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOW,
    TODAY,
    make_hourly_rows,
    make_df,
    hour,
    hourly,
    places,
)
from tests.comparing import collect_sorted_rows


def get_modification_times(warehouse: Warehouse) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(warehouse.root).rglob("*")}


@pytest.fixture
def locations(spark, warehouse):
    rows = [
        row
        for name in ("Ash", "Birch")
        for row in make_hourly_rows(hours=48, place=name)
    ]
    build.merge_and_refresh(warehouse, hourly(spark, rows))
    return places(spark, Ash="UTC", Birch="UTC")


def test_valid_warehouse_passes_inspection_unless_row_count_differs(
    warehouse, locations
):
    assert inspect_warehouse(warehouse, locations, expected_rows=96).passed
    assert not inspect_warehouse(warehouse, locations, expected_rows=48).passed


def test_inspection_reports_invalid_hourly_row_and_duplicate_mart_row(
    spark, warehouse, locations
):
    warehouse.hourly.upsert(hourly(spark, [hour(MIDNIGHT + HOUR, 999.0)]))
    warehouse.mart.append(
        warehouse.mart.read([TODAY]).filter("location_name = 'Birch'")
    )
    mtimes_before = get_modification_times(warehouse)

    report = inspect_warehouse(warehouse, locations)
    assert not report.passed
    assert collect_sorted_rows(report.findings) == [
        ("Ash", 48, 48, 0, 1, 1, 0, 1, False),
        ("Birch", 48, 48, 0, 0, 0, 1, 1, False),
    ]
    assert collect_sorted_rows(report.details["bad_rows"], "problems") == [
        ("temperature_range",)
    ]
    assert collect_sorted_rows(report.details["missing_hours"], "gap_start") == [
        (MIDNIGHT + HOUR,)
    ]
    assert collect_sorted_rows(report.details["test_failures"], "test_name") == [
        ("unique_combination",)
    ]
    assert get_modification_times(warehouse) == mtimes_before


def test_single_and_batch_requests_return_same_responses(spark, warehouse, locations):
    warehouse.hourly.append(hourly(spark, [hour(place="Birch", rain=101)]))
    mtimes_before = get_modification_times(warehouse)
    requests = [
        ("Ash", TODAY + DAY),
        ("Ash", TODAY + 9 * DAY),
        ("Birch", TODAY + DAY),
        ("Oak", TODAY),
    ]
    requests_df = make_df(spark, "location_name string, target_date date", requests * 2)

    responses = collect_sorted_rows(
        serve.answer_requests(warehouse, locations, requests_df, NOW)
    )
    assert [(*response[2:4], response[-4]) for response in responses] == [
        ("ok", "none", True),
        ("missing", "none", None),
        ("refused", "value_ranges, grain_unique", None),
        ("refused", "unlisted", None),
    ]
    for request, response in zip(requests, responses, strict=True):
        assert collect_sorted_rows(
            serve.answer_request(warehouse, locations, *request, NOW)
        ) == [response]
    assert get_modification_times(warehouse) == mtimes_before


@pytest.mark.parametrize(
    ("zone", "as_of", "first_day"),
    [
        ("Pacific/Kiritimati", datetime(2025, 10, 28, 10), TODAY + DAY),
        ("Etc/GMT+12", datetime(2025, 10, 28, 11, 59), TODAY - DAY),
    ],
)
def test_brief_uses_local_dates_at_extreme_utc_offsets(
    spark, warehouse, zone, as_of, first_day
):
    build.merge_and_refresh(
        warehouse, hourly(spark, make_hourly_rows(MIDNIGHT - DAY, 5 * 24))
    )
    brief_df = serve.get_location_brief(
        warehouse, places(spark, Ash=zone), "Ash", as_of
    )
    expected = [(first_day + offset * DAY, "ok") for offset in range(3)]
    assert collect_sorted_rows(brief_df, "target_date", "status") == expected

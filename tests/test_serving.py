"""Tests for verdict rules, their reason messages, and the daily brief."""

from __future__ import annotations

from datetime import date

import pytest

from daymart import schemas
from daymart.functions.rules import bike_verdict, run_verdict
from daymart.models import serving
from daymart.models.daily import daily_conditions
from daymart.settings import Limits
from tests.building import DAY, NOW, TODAY, make_hourly_rows, make_df, hourly, places
from tests.comparing import collect_sorted_rows


def decide(spark, verdict, **metrics) -> tuple[bool, str]:
    mart_df = make_df(spark, schemas.DAILY_CONDITIONS_SCHEMA, [metrics])
    return tuple(serving.evaluate_verdict(mart_df, verdict).first()[2:])


@pytest.mark.parametrize(
    ("rain", "wind", "expected"),
    [
        (10, 12.0, (True, "10% rain, wind 12.0 km/h")),
        (40, 35.0, (True, "40% rain, wind 35.0 km/h")),
        (None, None, (True, "0% rain, wind 0.0 km/h")),
        (41, 12.0, (False, "41% rain at commute time")),
        (None, 35.1, (False, "gusts to 35.1 km/h")),
        (90, 2e7, (False, "90% rain at commute time; gusts to 20000000.0 km/h")),
    ],
)
def test_bike_verdict(spark, rain, wind, expected):
    metrics = {"commute_precip_prob_max": rain, "commute_wind_max_kmh": wind}
    assert decide(spark, bike_verdict(), **metrics) == expected


@pytest.mark.parametrize(
    ("mean", "rain", "expected"),
    [
        (18.0, 100, (True, "18.0°C, 100% rain")),
        (4.0, 20, (True, "4.0°C, 20% rain")),
        (30.0, 20, (True, "30.0°C, 20% rain")),
        (None, None, (True, "None°C, 0% rain")),
        (3.9, 20, (False, "only 3.9°C")),
        (30.1, 20, (False, "30.1°C is brutal")),
    ],
)
def test_run_verdict(spark, mean, rain, expected):
    metrics = {"daylight_temp_avg_c": mean, "daylight_precip_prob_max": rain}
    assert decide(spark, run_verdict(), **metrics) == expected


def test_contradictory_limits_are_both_applied(spark):
    verdict = run_verdict(Limits(min_run_temp_c=25.0, max_run_temp_c=10.0))
    expected_reason = "only 18.0°C; 18.0°C is brutal"
    assert decide(spark, verdict, daylight_temp_avg_c=18.0) == (False, expected_reason)


@pytest.fixture(scope="module")
def brief(spark):
    locations_df = places(spark, Ash="UTC", Closed="UTC", Unchecked="UTC")
    names = ("Ash", "Closed", "Unchecked")
    rows = [row for name in names for row in make_hourly_rows(place=name, wind=40.0)]
    gates = [("Ash", True, "none"), ("Closed", False, "freshness")]
    gate_df = make_df(
        spark, "location_name string, gate_open boolean, failed_checks string", gates
    )
    mart_df = daily_conditions(hourly(spark, rows))
    return lambda dates=None: serving.brief(locations_df, mart_df, gate_df, NOW, dates)


def test_brief_includes_summary_and_both_verdicts(brief):
    assert collect_sorted_rows(brief([TODAY]))[0] == (
        "Ash",
        TODAY,
        "ok",
        "Ash — Tuesday 28 October 2025",
        "15.0–15.0°C, peak rain chance 10%, max wind 40.0 km/h",
        False,
        "NO   bike to work?          gusts to 40.0 km/h",
        True,
        "YES  run outside?           15.0°C, 10% rain",
        "none",
    )


def test_refused_status_overrides_missing_and_both_have_null_verdicts(brief):
    rows = collect_sorted_rows(brief([date(1999, 1, 1), TODAY, TODAY + 90 * DAY]))
    assert [row[2] for row in rows] == ["missing", "ok", "missing"] + ["refused"] * 6
    assert {row[4:-1] for row in rows if row[2] != "ok"} == {(None,) * 5}

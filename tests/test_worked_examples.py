"""Test named queries against hand-computed results covering ties, boundary values and nulls."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from math import sqrt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daymart.plans.catalog import discover_queries
from daymart.schemas import INPUT_SCHEMAS
from tests.building import (
    DAY,
    HOUR,
    MIDNIGHT,
    NOW,
    TODAY,
    make_arrow_table,
    make_hourly_rows,
    hour,
)
from tests.comparing import assert_same_rows

SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)
COMMUTE_TIME = MIDNIGHT + 8 * HOUR

# Maps each query name to a function that returns its input tables and expected rows.
EXAMPLES: dict[str, Callable[[], tuple[dict[str, list], list[tuple]]]] = {}


def example(build: Callable) -> Callable:
    EXAMPLES[build.__name__] = build
    return build


def place(name: str = "Ash", zone: str = "UTC") -> tuple:
    return (name, 1.0, 2.0, zone, None)


def make_user_profile(user_id: int, location: str = "Ash", **limits: object) -> dict:
    return {"user_id": user_id, "location_name": location, **limits}


def run(
    name,
    started_at,
    duration_s=None,
    status="success",
    rows=None,
    message=None,
    source="weather",
):
    """Return a run's start event, plus its completion event if a duration is given."""
    start_event = (name, source, started_at, "running", None, None)
    if duration_s is None:
        return [start_event]
    return [
        start_event,
        (name, source, started_at + duration_s * SECOND, status, rows, message),
    ]


def make_air_reading(
    aqi, ts=COMMUTE_TIME, *, station=1, location="Ash", ingested_at=NOW
) -> tuple:
    return (station, "pm25", ts, location, aqi, ingested_at)


def update(update_id, trip_id, ts, stops, location="Ash", route="1") -> tuple:
    return (update_id, location, route, trip_id, ts, ts, stops)


def commutes(*rain_probs: int | None, **overrides: object) -> list[tuple]:
    """Return one commute-hour row per rain probability, on consecutive days ending today."""
    return [
        hour(COMMUTE_TIME - n * DAY, rain=prob, **overrides)
        for n, prob in enumerate(rain_probs[::-1])
    ]


@example
def day_lookup():
    tables = {
        "locations": [place("West", "Etc/GMT+12"), place("East", "Pacific/Kiritimati")],
        "user_profiles": [
            make_user_profile(1, "West"),
            make_user_profile(2, "East"),
            make_user_profile(3, "west"),
        ],
        "raw_weather_hourly": [
            hour(MIDNIGHT - DAY, 3.0, place="West"),
            hour(MIDNIGHT, 9.0, place="West"),
            hour(MIDNIGHT, 60.1, place="East"),
        ],
    }
    return tables, [
        (1, "West", TODAY - DAY, True, 3.0, 3.0, None, None, None, None, 5.0, 1),
        (2, "East", TODAY, False, *[None] * 8),
        (3, "west", None, False, *[None] * 8),
    ]


@example
def latest_run_per_source():
    events = run("a", NOW, 5, rows=48) + run("b", NOW) + run("z", NOW - MICROSECOND, 5)
    events += (
        run("c", NOW, 0, "failed", source="Weather")
        + run("d", NOW, 9, source="shut")[1:]
    )
    return {"run_events": events}, [
        ("weather", "b", NOW, None, "running", None, None, False),
        ("Weather", "c", NOW, NOW, "failed", None, None, True),
    ]


@example
def earliest_partial_days():
    hour_counts = {6: 20, 5: 19, 4: 1, 2: 7, 1: 2}
    rows = [
        row
        for days_ago, n in hour_counts.items()
        for row in make_hourly_rows(MIDNIGHT - days_ago * DAY, n)
    ]
    rows += [
        hour(MIDNIGHT - 9 * DAY, None),
        *make_hourly_rows(MIDNIGHT - 8 * DAY, 10) * 2,
    ]
    return {"raw_weather_hourly": rows}, [
        ("Ash", 1, TODAY - 5 * DAY, 19, 4),
        ("Ash", 2, TODAY - 4 * DAY, 1, 4),
        ("Ash", 3, TODAY - 2 * DAY, 7, 4),
    ]


@example
def duplicate_hour_keys():
    rows = [hour(rain=None, run=run_id) for run_id in "aab"] + [
        hour(run="z", ingested_at=NOW - DAY)
    ]
    rows += [hour(place="Ash "), hour(MIDNIGHT + MICROSECOND)]
    return {"raw_weather_hourly": rows}, [("Ash", MIDNIGHT, 4, 3, 2, "b")]


@example
def refusal_impact():
    tables = {
        "locations": [place("Sound"), place("Stale"), place("Empty")],
        "user_profiles": [
            make_user_profile(1, "Stale"),
            make_user_profile(2, "Stale"),
            make_user_profile(3, "Sound"),
        ],
        "raw_weather_hourly": [
            hour(place="Sound"),
            hour(place="Stale", ingested_at=NOW - DAY),
        ],
    }
    return tables, [("freshness", 2, 2, 1, 2), ("today_present", 1, 0, 0, 0)]


@example
def personal_morning_answers():
    tables = {
        "locations": [place(), place("Empty")],
        "user_profiles": [
            make_user_profile(1),
            make_user_profile(2, max_bike_aqi=99, min_run_temp_c=15.1),
            make_user_profile(3, "Empty"),
            make_user_profile(4, "Nowhere"),
        ],
        "raw_weather_hourly": commutes(40),
        "air_quality_readings": [
            make_air_reading(100),
            make_air_reading(400, COMMUTE_TIME - MICROSECOND),
        ],
    }
    return tables, [
        (
            1,
            "Ash",
            TODAY,
            "ok",
            True,
            "40% rain, wind 5.0 km/h",
            True,
            "15.0°C, 40% rain",
        ),
        (2, "Ash", TODAY, "ok", False, "air quality index 100", False, "only 15.0°C"),
        (3, "Empty", TODAY, "refused", None, None, None, None),
        (4, "Nowhere", None, "unlisted", None, None, None, None),
    ]


@example
def source_health_daily():
    events = (
        run("a", NOW, 1.5, rows=48)
        + run("b", NOW, 2)
        + run("c", NOW, 8, "failed", rows=7)
    )
    events += (
        run("d", NOW, 9, rows=2) + run("e", NOW) + run("f", MIDNIGHT - MICROSECOND)
    )
    return {"run_events": events * 2}, [
        ("weather", TODAY, 5, 3, 1, 1, 50, 0.75, 2.0, 9.0, 9.0),
        ("weather", TODAY - DAY, 1, 0, 0, 1, 0, None, None, None, None),
    ]


@example
def source_sla_status():
    age_hours = {"on warn": 8, "on error": 24, "past": 24.5, "stray": -1}
    events = sum(
        (
            run(name, NOW - age * HOUR, 0, source=name)
            for name, age in age_hours.items()
        ),
        [],
    )
    for run_id, started_at in (
        ("with it", NOW - DAY),
        ("after it", NOW - DAY + MICROSECOND),
    ):
        events += run(run_id, started_at, 0, "failed", source="on error")
    registry = [
        (name, "batch", 8, 24) for name in ("on warn", "on error", "past", "idle")
    ]
    return {"run_events": events, "source_registry": registry}, [
        ("on warn", "batch", NOW - 8 * HOUR, 8.0, "pass", 0),
        ("on error", "batch", NOW - DAY, 24.0, "warn", 1),
        ("past", "batch", NOW - 24.5 * HOUR, 24.5, "error", 0),
        ("idle", "batch", None, None, "error", 0),
        ("stray", None, NOW + HOUR, -1.0, "unregistered", 0),
    ]


@example
def failure_causes():
    messages = ["HTTP 503 after 2.5s\nmore", "HTTP 4 after 10.25s", None, "http 1"]
    events = sum(
        (run(f"{n}", NOW, n, "failed", 0, text) for n, text in enumerate(messages)), []
    )
    return {"run_events": events + run("fine", NOW, 1)}, [
        ("weather", "HTTP # after #.#s", 2, NOW, NOW + SECOND, 0.5),
        ("weather", "", 1, NOW + 2 * SECOND, NOW + 2 * SECOND, 0.25),
        ("weather", "http #", 1, NOW + 3 * SECOND, NOW + 3 * SECOND, 0.25),
    ]


@example
def ledger_reconciliation():
    versions = [
        hour(run=run_id) for run_id in ("fine", "fine", "stray", "open", "mute", "off")
    ]
    events = run("fine", NOW, 1, rows=1) + run("open", NOW) + run("mute", NOW, 1)
    events += run("off", NOW, 1, rows=2) + run("no rows", NOW, 1, rows=48)
    return {"forecast_versions": versions, "run_events": events}, [
        ("stray", 1, None, None, "not_in_ledger"),
        ("open", 1, "running", None, "not_successful"),
        ("mute", 1, "success", None, "count_mismatch"),
        ("off", 1, "success", 2, "count_mismatch"),
    ]


@example
def stale_periods():
    versions = [
        hour(ingested_at=NOW - age * HOUR, run=f"{age}") for age in (80, 56, 25.5, -1)
    ]
    return {"forecast_versions": versions}, [
        ("Ash", NOW - 32 * HOUR, NOW - 25.5 * HOUR, 6.5),
        ("Ash", NOW - 1.5 * HOUR, None, 1.5),
    ]


@example
def gate_history():
    versions = [
        hour(rain=101, ingested_at=NOW - 2 * DAY, run="a"),
        hour(rain=101, ingested_at=NOW, run="b"),
        hour(rain=None, ingested_at=NOW, run="c"),
        hour(COMMUTE_TIME, None, ingested_at=NOW + MICROSECOND, run="d"),
    ]
    return {"locations": [place()], "forecast_versions": versions}, [
        *[
            ("Ash", NOW - n * DAY, 0, 0, False, "freshness, today_present")
            for n in range(3, 14)
        ],
        ("Ash", NOW - 2 * DAY, 1, 1, False, "today_present, value_ranges"),
        ("Ash", NOW - DAY, 1, 1, False, "freshness, today_present, value_ranges"),
        ("Ash", NOW, 1, 0, True, "none"),
    ]


@example
def forecast_as_of():
    as_of = datetime(2025, 10, 22, 6)
    expected_row = hour(temperature=None, ingested_at=as_of, run="b")
    tied_row = hour(ingested_at=as_of, run="a")
    later_rows = [
        hour(ts, ingested_at=as_of + MICROSECOND, run="c")
        for ts in (MIDNIGHT, COMMUTE_TIME)
    ]
    return {"forecast_versions": [expected_row, tied_row, tied_row, *later_rows]}, [
        (*expected_row, 2)
    ]


@example
def forecast_drift_by_lead():
    def make_version(lead: float, *measures: float | None) -> tuple:
        return hour(
            MIDNIGHT, *measures, ingested_at=MIDNIGHT - (lead + 9) * HOUR, run=f"{lead}"
        )

    versions = [
        make_version(-2, 10.0, 10, 5.0),
        make_version(-1, 50.0, 0, 0.0),
        make_version(-3, 999.0, 0, 0.0),
    ]
    versions += [make_version(0, 13.0, 101, None), make_version(5.5, 6.0, 30, -1.0)]
    versions += [make_version(6, 9.0, None, 7.0)]
    return {
        "locations": [place(zone="Asia/Tokyo")],
        "forecast_versions": versions * 2,
    }, [
        ("Ash", 0, 2, 3.5, sqrt(12.5), 20.0, None),
        ("Ash", 6, 1, 1.0, 1.0, None, 2.0),
    ]


@example
def forecast_bias_correction():
    def make_version(location: str, index: int, lead: int) -> tuple:
        error = 1 + lead / 2 + (-1) ** index
        ingested_at = MIDNIGHT - lead * HOUR
        return hour(
            MIDNIGHT,
            20 - error,
            place=location,
            ingested_at=ingested_at,
            run=f"{index}",
        )

    lead_times = {
        "Ash": [0, 0] * 10 + [6, 6] * 5,
        "Few": list(range(29)),
        "Same": [4] * 30,
    }
    versions = [
        make_version(name, *pair)
        for name in lead_times
        for pair in enumerate(lead_times[name])
    ]
    versions += [hour(MIDNIGHT, 20.0, place=name, run="final") for name in lead_times]
    return {"locations": list(map(place, lead_times)), "forecast_versions": versions}, [
        ("Ash", 30, 1.0, 0.5, sqrt(7), 1.0)
    ]


@example
def best_run_window():
    measures_by_hour = {
        6: (9.0, 0),
        7: (4.0, 20),
        8: (30.0, None),
        9: (30.1, 0),
        11: (9.0, 20),
        12: (9.0, 20),
    }
    measures_by_hour |= {14: (9.0, -1), 15: (9.0, 0), 20: (9.0, 0), 21: (9.0, 0)}
    rows = [
        hour(MIDNIGHT + n * HOUR, *measures) for n, measures in measures_by_hour.items()
    ]
    rows += [hour(MIDNIGHT + 9 * HOUR, rain=0, run="older")]
    return {"raw_weather_hourly": rows}, [("Ash", TODAY, MIDNIGHT + 7 * HOUR, 20, 17.0)]


@example
def threshold_sweep():
    rows = [
        hour(COMMUTE_TIME, rain=30, wind=40.0),
        hour(COMMUTE_TIME - DAY, rain=None, wind=None),
    ]
    return {"raw_weather_hourly": rows}, [
        (
            "Ash",
            max_rain,
            max_wind,
            *((2, 2, 1) if max_rain >= 30 and max_wind >= 40 else (2, 1, 0)),
        )
        for max_rain in (20, 30, 40, 50, 60)
        for max_wind in (25.0, 30.0, 35.0, 40.0, 45.0)
    ]


@example
def bikeable_streaks():
    rows = commutes(40, None, 41, 0, 0, 0, 0)
    del rows[1]
    return {"raw_weather_hourly": rows}, [
        ("Ash", TODAY - 6 * DAY, TODAY - 5 * DAY, True, 2, True),
        ("Ash", TODAY - 4 * DAY, TODAY - 4 * DAY, False, 1, True),
        ("Ash", TODAY - 3 * DAY, TODAY - 2 * DAY, True, 2, False),
        ("Ash", TODAY, TODAY, True, 1, False),
    ]


@example
def weekly_verdict_summary():
    rows = [
        hour(COMMUTE_TIME - 2 * DAY, 3.9, 41, 35.1),
        hour(COMMUTE_TIME - DAY, 30.0, 40, 35.0),
    ]
    rows += [hour(COMMUTE_TIME, 30.1, None, None, place="all"), hour(place="Unlisted")]
    monday = TODAY - DAY
    rollup_scopes = [("timezone", "UTC"), ("all", "all")]
    return {"locations": [place(), place("all")], "raw_weather_hourly": rows}, [
        (monday - 7 * DAY, "location", "Ash", 1, 0, 0, 1, 1, 1, 0),
        *[(monday - 7 * DAY, *scope, 1, 0, 0, 1, 1, 1, 0) for scope in rollup_scopes],
        (monday, "location", "Ash", 1, 1, 1, 0, 0, 0, 0),
        (monday, "location", "all", 1, 1, 0, 0, 0, 0, 1),
        *[(monday, *scope, 2, 2, 1, 0, 0, 0, 1) for scope in rollup_scopes],
    ]


@example
def advice_follow_through():
    tables = {
        "user_profiles": [
            make_user_profile(1),
            make_user_profile(2, max_bike_precip_prob=39),
        ],
        "raw_weather_hourly": commutes(0, 0, 0, 40),
        "ride_log": [
            (1, TODAY, False, False, NOW - MICROSECOND),
            *[
                (1, TODAY - n * DAY, True, regretted, NOW)
                for n, regretted in enumerate([True, False, None])
            ],
            (1, TODAY - 3 * DAY, True, True, NOW - MICROSECOND),
            (1, TODAY - 3 * DAY, None, True, NOW),
            (1, TODAY + DAY, True, True, NOW),
            (2, TODAY, True, None, NOW),
        ],
    }
    return tables, [
        ("Ash", True, True, 3, 1, 2, 1, 0.5),
        ("Ash", False, True, 1, 1, 0, 0, None),
    ]


@example
def transit_delay_by_rain():
    commute_utc = COMMUTE_TIME - 5.75 * HOUR
    tables = {
        "locations": [place(zone="Asia/Kathmandu")],
        "raw_weather_hourly": [
            hour(COMMUTE_TIME, rain=41),
            hour(COMMUTE_TIME - HOUR, rain=40),
        ],
        "transit_updates": [
            update(1, 1, commute_utc, [(1, "A", 9)]),
            update(2, 1, commute_utc, [(1, "A", None), (2, "B", 301), (3, "C", 7)]),
            update(3, 1, commute_utc + HOUR, []),
            update(4, 2, commute_utc, [(1, "A", 300)]),
            update(5, 3, commute_utc - MICROSECOND, [(1, "A", -20)]),
            update(6, 4, commute_utc, [(1, "A", 5)], "Nowhere", None),
        ],
    }
    return tables, [
        ("Ash", "1", "wet", 2, 1, 300.5),
        ("Ash", "1", "dry", 1, 0, -20.0),
        ("Nowhere", "", "unknown", 1, 0, 5.0),
    ]


@example
def learn_rain_limits():
    biked_by_user = {
        1: [True, True, False, False, False, True],
        2: [True, True, True, False, True, True],
    }
    biked_by_user[3] = [True, True, True, True, None, True]
    tables = {
        "user_profiles": [
            make_user_profile(1),
            make_user_profile(2, max_bike_precip_prob=55),
            make_user_profile(3),
        ],
        "raw_weather_hourly": commutes(101, 61, 50, 30, 20, 10),
        "ride_log": [
            (user_id, TODAY - days_ago * DAY, biked, None, NOW)
            for user_id, ride_history in biked_by_user.items()
            for days_ago, biked in enumerate(ride_history)
        ],
    }
    return tables, [(1, 5, 40, 29, 1, 0), (2, 5, 55, 49, 2, 1)]


@example
def air_quality_checks():
    stale_kwargs = {"station": 2, "ingested_at": NOW - 6 * HOUR}
    readings = [
        make_air_reading(500),
        make_air_reading(0, ingested_at=NOW - DAY),
        *[make_air_reading(None, **stale_kwargs)] * 3,
    ]
    tables = {
        "air_quality_readings": readings,
        "source_registry": [("air_quality", "batch", 1, 6)],
    }
    return tables, [
        *[
            (1, check, 0.0, True, "PASS")
            for check in ("freshness", "value_ranges", "grain_unique")
        ],
        (2, "freshness", 6.0, False, "FAIL"),
        (2, "value_ranges", 3.0, False, "FAIL"),
        (2, "grain_unique", 1.0, False, "FAIL"),
    ]


@example
def bike_verdicts_with_air():
    commute_utc = COMMUTE_TIME - 9 * HOUR
    readings = [
        make_air_reading(100, commute_utc),
        make_air_reading(300, commute_utc + 2 * HOUR),
        make_air_reading(101, commute_utc - DAY),
    ]
    readings += [make_air_reading(501, commute_utc - DAY, ingested_at=NOW + HOUR)]
    tables = {
        "locations": [place(zone="Asia/Tokyo")],
        "raw_weather_hourly": commutes(41, 0, 0, 0),
        "air_quality_readings": readings,
    }
    return tables, [
        ("Ash", TODAY, 2, 300, 100, True, True),
        ("Ash", TODAY - DAY, 1, 101, 101, True, False),
        ("Ash", TODAY - 2 * DAY, 0, None, None, True, True),
        ("Ash", TODAY - 3 * DAY, 0, None, None, False, False),
    ]


@example
def stream_air_quality_hourly():
    readings = [
        make_air_reading(100),
        make_air_reading(400, ingested_at=NOW - MICROSECOND),
    ]
    readings += [make_air_reading(-1, ingested_at=NOW + DAY)]
    readings += [
        make_air_reading(51, COMMUTE_TIME + HOUR - MICROSECOND),
        make_air_reading(101, COMMUTE_TIME + HOUR),
        make_air_reading(100),
    ]
    return {"air_quality_readings": readings}, [
        ("Ash", "pm25", COMMUTE_TIME, 2, 1, 75.5, 100, False),
        ("Ash", "pm25", COMMUTE_TIME + HOUR, 1, 1, 101.0, 101, True),
    ]


@example
def stream_quality_monitor():
    boundary_row = hour(
        MIDNIGHT, -60.0, None, None, ingested_at=MIDNIGHT - MICROSECOND, run="a"
    )
    invalid_rows = [hour(temperature=None), hour(COMMUTE_TIME, rain=101, wind=-1.0)]
    return {
        "forecast_versions": [
            boundary_row,
            *invalid_rows,
            hour(COMMUTE_TIME + HOUR),
            boundary_row,
        ]
    }, [
        ("Ash", TODAY - DAY, 1, 0, 1, 1, MIDNIGHT - MICROSECOND, "PASS"),
        ("Ash", TODAY, 3, 2, 0, 0, NOW - HOUR, "FAIL"),
    ]


@example
def stream_transit_stop_delays():
    updates = [
        update(
            2,
            7,
            NOW,
            [(1, "A", 1), (1, None, 20), (2, "B", None), (None, "C", 5)],
            route=None,
        ),
        update(1, 7, NOW, [(1, "A", 30)]),
        update(9, 7, NOW - MICROSECOND, [(1, "A", 40), (2, "B", -50)]),
        update(10, 7, NOW + HOUR, None),
    ]
    return {"transit_updates": updates}, [
        (7, 1, "Ash", None, None, 20, NOW, 2),
        (7, 2, "Ash", "1", "B", -50, NOW - MICROSECOND, 9),
    ]


@example
def live_timetable():
    stop_times = {1: NOW, 2: None, 3: NOW + 60 * SECOND, 5: NOW + 120 * SECOND}
    tables = {
        "transit_timetable": [
            (7, stop, "Ash", None, stop, ts) for stop, ts in stop_times.items()
        ]
        * 2,
        "transit_updates": [
            update(1, 7, NOW, [(2, "B", 300), (5, "E", -30)]),
            update(2, 8, NOW, [(1, "A", 5)]),
        ],
    }
    return tables, [
        (7, 1, "Ash", None, 1, stop_times[1], 0, "none", NOW),
        (7, 3, "Ash", None, 3, stop_times[3], 300, "carried", NOW + 360 * SECOND),
        (7, 5, "Ash", None, 5, stop_times[5], -30, "reported", NOW + 360 * SECOND),
    ]


def compare(spark, name: str, folder: Path) -> None:
    tables, expected = EXAMPLES[name]()
    for table in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    assert_same_rows(discover_queries()[name](spark, str(folder)), expected)


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the examples concurrently, since a single small query leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=6)
    input_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}
    yield {
        name: pool.submit(compare, spark, name, path)
        for name, path in input_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(comparisons, name):
    comparisons[name].result()

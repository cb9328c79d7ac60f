"""Tests for validating payloads and parsing them into hourly rows. Malformed bodies are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from daymart.models import payloads as model
from tests.building import HOUR, MIDNIGHT, NOW, payload, payloads
from tests.comparing import collect_sorted_rows

RAIN_KEY = '"precipitation_probability"'
TIME_FIELD = '"time": ["2025-10-28T00:00", "2025-10-28T01:00"]'


def make_body_with_series(series: str) -> str:
    return f'{{"hourly": {{{TIME_FIELD}, {series}}}}}'


def make_body_with_times(*times: object) -> str:
    return json.dumps({"hourly": {"time": times}})


def make_two_hourly_rows(
    temperatures=(None, None), rains=(None, None), winds=(None, None)
) -> list[tuple]:
    return list(
        zip((MIDNIGHT, MIDNIGHT + HOUR), temperatures, rains, winds, strict=True)
    )


EDGE_CASE_VALUES = {
    "repeated key": '{"a": 1, "a": 2}',
    "long number": "1" * 1500 + ".5",
    "deep nesting": '[{"]": ' * 3000 + "1" + "}]" * 3000,
}
VALID_PAYLOADS = {
    **{
        f"ignored {name}{nan_suffix}": (
            make_body_with_series(f'"meta": {value}, {RAIN_KEY}: [1, 2]{nan_suffix}'),
            make_two_hourly_rows(rains=(1, 2)),
        )
        for name, value in EDGE_CASE_VALUES.items()
        for nan_suffix in ("", ', "note": "NaN"')
    },
    "surplus beyond a double": (
        make_body_with_series(f"{RAIN_KEY}: [1, 2, 1e999]"),
        make_two_hourly_rows(rains=(1, 2)),
    ),
    "infinity as a word": (
        make_body_with_series('"note": "\\" Infinity"'),
        make_two_hourly_rows(),
    ),
    "regular": (
        make_body_with_series(
            '"temperature_2m": [1.5, 2], "precipitation_probability": [3, 4], '
            '"wind_speed_10m": [5.5, 6e0]'
        ),
        make_two_hourly_rows((1.5, 2.0), (3, 4), (5.5, 6.0)),
    ),
    "ragged": (
        make_body_with_series('"temperature_2m": [1.5], "wind_speed_10m": null'),
        make_two_hourly_rows((1.5, None)),
    ),
    "surplus values": (
        make_body_with_series(f"{RAIN_KEY}: [1, 2, 3e10]"),
        make_two_hourly_rows(rains=(1, 2)),
    ),
    "NaN and null": (
        make_body_with_series(f"{RAIN_KEY}: [NaN, null]"),
        make_two_hourly_rows(),
    ),
    "half to even": (
        make_body_with_series(f"{RAIN_KEY}: [2.5, 3.5]"),
        make_two_hourly_rows(rains=(2, 4)),
    ),
    "empty series": (make_body_with_series(f"{RAIN_KEY}: []"), make_two_hourly_rows()),
    "largest rain": (
        make_body_with_series(f"{RAIN_KEY}: [2147483647.4, -2147483648.5]"),
        make_two_hourly_rows(rains=(2**31 - 1, -(2**31))),
    ),
    "sentinels": (
        make_body_with_series('"temperature_2m": [999, -9999]'),
        make_two_hourly_rows((999.0, -9999.0)),
    ),
    "other keys": (
        make_body_with_series(f'"note": "NaN", {RAIN_KEY}: [NaN, 2]'),
        make_two_hourly_rows(rains=(None, 2)),
    ),
    "last series counts": (
        make_body_with_series('"temperature_2m": "warm", "temperature_2m": [7, 0.1]'),
        make_two_hourly_rows((7.0, 0.1)),
    ),
    "last block counts": (
        f'{{"hourly": 5, "hourly": {{{TIME_FIELD}}}}}',
        make_two_hourly_rows(),
    ),
    "last block is null": ('{"hourly": 5, "hourly": null}', []),
    "three ways to write a time": (
        make_body_with_times("2025-10-28", "2025-10-28T01:00", "2025-10-05T02:15:30"),
        [(datetime(2025, 10, 5, 2, 15, 30), None, None, None), *make_two_hourly_rows()],
    ),
    "empty object": ("\n {}\t\r\n", []),
    "no time axis": ('{"hourly": {"temperature_2m": [1]}}', []),
    "keys named like the parser's own": ('{"_misfit": 1, "_seal": {"a": 1}}', []),
}
INVALID_PAYLOADS = {
    "no body": None,
    "empty": "",
    "blank": "  ",
    "null": "null",
    "cut off": make_body_with_series('"temperature_2m": [1, 2]')[:-1],
    "wrapped in a list": "[{}]",
    "text after the object": "{} x",
    "two objects": "{}, {}",
    "one bracket too many": "{}]",
    "one brace too many": "{}}",
    "single quotes": "{'hourly': null}",
    "trailing comma": '{"a": 1,}',
    "broken where nobody reads": '{"hourly": null, "other": [1, }',
    "block is a list": '{"hourly": []}',
    "block is a text": json.dumps({"hourly": json.dumps({"time": []})}),
    "block is an empty text": '{"hourly": ""}',
    "last block is a number": f'{{"hourly": {{{TIME_FIELD}}}, "hourly": 5}}',
    "series is a text": make_body_with_series('"temperature_2m": "[1, 2]"'),
    "last series is a text": make_body_with_series(
        '"temperature_2m": [1], "temperature_2m": "warm"'
    ),
    "axis is a text": '{"hourly": {"time": "2025-10-28"}}',
    "word among numbers": make_body_with_series('"wind_speed_10m": [1, 2, "calm"]'),
    "number in quotes": make_body_with_series('"wind_speed_10m": ["1.5"]'),
    "NaN in quotes": make_body_with_series('"wind_speed_10m": ["NaN"]'),
    "NaN in quotes, escaped": make_body_with_series('"wind_speed_10m": ["\\u004eaN"]'),
    "infinity": make_body_with_series('"wind_speed_10m": [Infinity]'),
    "infinity where nobody reads": '{"latitude": -INF}',
    "surplus infinity in quotes": make_body_with_series(
        '"wind_speed_10m": [1, 2, "Infinity"]'
    ),
    "beyond a double": make_body_with_series('"wind_speed_10m": [1e999]'),
    "broken deep down": make_body_with_series(f'"meta": {"[" * 3000}1 2{"]" * 3000}'),
    "boolean": make_body_with_series('"wind_speed_10m": [true]'),
    "nested": make_body_with_series('"wind_speed_10m": [[1]]'),
    "object with a repeated key": make_body_with_series(
        '"wind_speed_10m": [{"a": 1, "a": 2}]'
    ),
    "rain overflows": make_body_with_series(f"{RAIN_KEY}: [2147483647.5]"),
    "null time": make_body_with_times("2025-10-28T00:00", None),
    "year only": make_body_with_times("2025"),
    "number for a time": make_body_with_times(20251028),
    "no such day": make_body_with_times("2025-02-30T00:00"),
    "hour 24": make_body_with_times("2025-10-28T24:00"),
    "offset": make_body_with_times("2025-10-28T00:00:00+02:00"),
    "zulu": make_body_with_times("2025-10-28T00:00Z"),
    "space for T": make_body_with_times("2025-10-28 00:00"),
    "line feed after a time": make_body_with_times("2025-10-28T00:00\n"),
    "same time spelled twice": make_body_with_times("2025-10-28", "2025-10-28T00:00"),
}


@pytest.fixture(scope="module")
def parsed(spark):
    bodies = {
        name: body for name, (body, _) in VALID_PAYLOADS.items()
    } | INVALID_PAYLOADS
    rows = [payload(name, body) for name, body in bodies.items()]
    rows += [
        payload(f"status {code}", VALID_PAYLOADS["regular"][0], status=code)
        for code in (503, None)
    ]
    runs_df = model.parse_runs(model.deduplicate_runs(payloads(spark, *rows, *rows)))
    outcomes = {row.run_id: row for row in model.get_run_outcomes(runs_df).collect()}
    return outcomes, collect_sorted_rows(model.explode_hourly_rows(runs_df))


@pytest.mark.parametrize("name", VALID_PAYLOADS)
def test_valid_payload_produces_expected_hourly_rows(parsed, name):
    outcomes, hourly_rows = parsed
    expected = [
        ("Ash", *values, NOW - HOUR, name) for values in VALID_PAYLOADS[name][1]
    ]
    assert [row for row in hourly_rows if row[-1] == name] == expected
    assert outcomes[name][-3:] == ("success", len(expected), None)


@pytest.mark.parametrize("name", [*INVALID_PAYLOADS, "status 503", "status None"])
def test_invalid_payload_fails_and_produces_no_rows(parsed, name):
    outcomes, hourly_rows = parsed
    assert (outcomes[name].status, outcomes[name].rows_written) == ("failed", 0)
    assert outcomes[name].message
    assert name not in {row[-1] for row in hourly_rows}


def test_error_message_identifies_invalid_series_or_http_status(parsed):
    outcomes, _ = parsed
    assert "hourly.wind_speed_10m" in outcomes["word among numbers"].message
    assert "503" in outcomes["status 503"].message


def test_corrected_parser_converts_fahrenheit_and_reads_legacy_wind_field(spark):
    series = (
        f'{TIME_FIELD}, "temperature_2m": [32.09, 31.91], "windspeed_10m": [4.5, "7"]'
    )
    legacy_body = (
        f'{{"hourly_units": {{"temperature_2m": "°F"}}, "hourly": {{{series}}}}}'
    )
    current_body = make_body_with_series(
        '"temperature_2m": [50], "wind_speed_10m": [], "windspeed_10m": [4.5]'
    )
    runs_df = payloads(spark, payload("a", legacy_body), payload("b", current_body))
    hourly_df = model.explode_hourly_rows(model.parse_runs_mended(runs_df))
    assert collect_sorted_rows(
        hourly_df, "source_run_id", "valid_at", "temperature_c", "wind_speed_kmh"
    ) == [
        ("a", MIDNIGHT, 0.1, 4.5),
        ("a", MIDNIGHT + HOUR, -0.1, None),
        ("b", MIDNIGHT, 50.0, None),
        ("b", MIDNIGHT + HOUR, None, None),
    ]


def test_date_prefilter_keeps_payloads_with_unicode_escaped_dates(spark):
    bodies = {
        "plain": make_body_with_times("2025-10-28"),
        "escaped": make_body_with_times("2025-10-28").replace("8", "\\u0038"),
        "other day": make_body_with_times("2025-10-27"),
    }
    runs_df = payloads(spark, *[payload(name, body) for name, body in bodies.items()])
    filtered_df = model.prefilter_by_date_range(
        runs_df, date(2025, 10, 28), date(2026, 10, 28)
    )
    assert collect_sorted_rows(filtered_df, "run_id") == [("escaped",), ("plain",)]


def test_schema_drift_counts_duplicate_series_once_using_last_value(spark):
    units = '"hourly_units": {"snow": "cm", "snow": "mm", "fog": 3}'
    body = f'{{{units}, "hourly": {{{TIME_FIELD}, "snow": [], "snow": [1, 2, 3], "fog": "[1, 2]"}}}}'
    assert collect_sorted_rows(
        model.detect_schema_drift(payloads(spark, payload("a", body)))
    ) == [
        (date(2025, 10, 28), "fog", "", 1, 1, 0, False),
        (date(2025, 10, 28), "snow", "mm", 1, 0, 1, False),
    ]


@pytest.mark.parametrize("odd", EDGE_CASE_VALUES.values(), ids=EDGE_CASE_VALUES)
def test_edge_case_value_does_not_affect_sibling_fields(spark, odd):
    body = f"""{{"x": {odd}, "latitude": 2, "longitude": "2", "timezone": {odd},
        "hourly_units": {{"meta": {odd}, "temperature_2m": "°C"}},
        "hourly": {{{TIME_FIELD}, "meta": [{odd}], "temperature_2m": [10.0, 9]}},
        "daily": {{"time": ["2025-10-28", {odd}], "temperature_2m_max": [10.0, {odd}],
            "temperature_2m_min": ["9", {odd}]}}}}"""
    runs_df = payloads(spark, payload("a", body))
    assert collect_sorted_rows(
        model.detect_schema_drift(runs_df), "series", "unit", "short_arrays"
    ) == [
        ("meta", "", 1),
        ("temperature_2m", "°C", 0),
    ]
    mismatches_df = model.find_daily_block_mismatches(model.parse_runs(runs_df))
    assert collect_sorted_rows(mismatches_df, "measure", "reported") == [
        ("temperature_2m_min", None)
    ]

    invalid_time_body = (
        f'{{"hourly_units": [{odd}], "latitude": 3, "hourly": {{"time": [1, {odd}]}}}}'
    )
    documents_df = payloads(
        spark, *map(payload, "abc", [body, invalid_time_body, '{"latitude": -INF}'])
    )
    assert [
        row[-6:]
        for row in collect_sorted_rows(model.extract_document_metadata(documents_df))
    ] == [
        (True, 2.0, None, None, "°C", 2),
        (True, 3.0, None, None, None, 2),
        (False, None, None, None, None, None),
    ]

"""Fuzz payload parsing against a Python reference using randomly corrupted synthetic bodies."""

from __future__ import annotations

import json
import math
import random
import re
from datetime import datetime

import pytest

from daymart.models import payloads as model
from tests.building import payload, payloads
from tests.comparing import assert_same_rows, collect_sorted_rows

NUM_PAYLOADS = 20_000
VALID_BODY = """{"latitude": 1.5, "hourly_units": {"temperature_2m": "°F"}, "hourly": {
"time": ["2025-10-28", "2025-10-28T01:00"], "temperature_2m": [-1.5, null],
"precipitation_probability": [2.5, 30], "wind_speed_10m": [NaN, 4e1]},
"daily": {"time": ["2025-10-28"], "temperature_2m_max": [true]}}"""
MUTATION_TOKENS = [*'{}[]",:\\-+.0179eE \n\t\x00\ufeff😀']
MUTATION_TOKENS += [
    "null",
    "NaN",
    '"NaN"',
    "[]",
    "{}",
    '"hourly":',
    '"time":',
    "Infinity",
    ",1e999",
]


def generate_corrupted_body(rng: random.Random) -> str:
    tokens = re.findall(
        rng.choice([r"(?s).", r'(?s)\[[^]]*\]|"[^"]*"|[\w.]+|.']), VALID_BODY
    )
    for _ in range(rng.choice([1, 1, 2])):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randrange(2)] = rng.choice(
            [[], [rng.choice(MUTATION_TOKENS + tokens)]]
        )
    return "".join(tokens)


def parse_json_object(text: str) -> dict | None:
    try:
        document = json.loads(text, parse_constant={"NaN": math.nan}.__getitem__)
    except (KeyError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def get_expected_hours(document: dict | None) -> list[tuple] | None:
    """Return the expected hourly rows for a document, or None if it should fail to load."""

    def get_typed_field(parent: dict, key: str, expected_type: type):
        value = parent.get(key)
        assert value is None or isinstance(value, expected_type)
        return value or expected_type()

    try:
        assert document is not None
        hourly_block = get_typed_field(document, "hourly", dict)
        time_strings = get_typed_field(hourly_block, "time", list)
        assert all(
            re.fullmatch(r"\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d)?)?", text)
            for text in time_strings
        )
        timestamps = list(map(datetime.fromisoformat, time_strings))
        assert len(set(timestamps)) == len(timestamps)
        columns = []
        for measure in model.HOURLY_BLOCK.measures:
            values = get_typed_field(hourly_block, measure.series, list)
            assert all(v is None or type(v) in (int, float) for v in values)
            convert = round if measure.whole else float
            padded = (values + [None] * len(timestamps))[: len(timestamps)]
            assert not any(v and math.isinf(v) for v in padded)
            columns.append(
                [None if v is None or math.isnan(v) else convert(v) for v in padded]
            )
        assert all(rain is None or abs(rain) < 2**31 for rain in columns[1])
    except (AssertionError, TypeError, ValueError):
        return None
    return list(zip(timestamps, *columns, strict=True))


@pytest.fixture(scope="module")
def runs(spark):
    rng = random.Random(7)
    bodies = {generate_corrupted_body(rng) for _ in range(NUM_PAYLOADS)}
    payloads_df = payloads(
        spark, *[payload(text, text) for text in bodies]
    ).repartition(8)
    return {text: parse_json_object(text) for text in bodies}, payloads_df


def test_accepted_payloads_and_hourly_rows_match_reference(runs):
    documents, payloads_df = runs
    expected = {
        text: get_expected_hours(document) for text, document in documents.items()
    }
    valid_bodies = {text for text, rows in expected.items() if rows is not None}
    assert 500 < len(valid_bodies) < len(expected) - 500

    parsed_df = model.parse_runs(payloads_df)
    assert {
        text
        for (text,) in collect_sorted_rows(parsed_df.filter("error is null"), "run_id")
    } == valid_bodies
    hourly_df = model.explode_hourly_rows(parsed_df).drop(
        "location_name", "ingested_at"
    )
    assert_same_rows(
        hourly_df, [(*row, text) for text in valid_bodies for row in expected[text]]
    )


def test_metadata_drift_and_mismatch_queries_tolerate_corrupted_bodies(runs):
    documents, payloads_df = runs
    readable_run_ids = {
        row.run_id
        for row in model.extract_document_metadata(payloads_df).collect()
        if row.readable
    }
    assert readable_run_ids == {
        text for text, document in documents.items() if document is not None
    }

    hourly_blocks = [
        document.get("hourly") for document in documents.values() if document
    ]
    series_count = sum(
        len(block.keys() - {"time"})
        for block in hourly_blocks
        if isinstance(block, dict)
    )
    assert (
        sum(row.payloads for row in model.detect_schema_drift(payloads_df).collect())
        == series_count
    )
    assert model.find_daily_block_mismatches(
        model.parse_runs_mended(payloads_df)
    ).collect()

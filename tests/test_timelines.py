"""Test timeline operators and exact percentiles against pure Python equivalents on random data."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from daymart.operators import timelines
from daymart.operators.quantiles import exact_percentiles
from tests.building import MIDNIGHT, make_df
from tests.comparing import assert_same_rows

SECOND = timedelta(seconds=1)
SCHEMA = "key string, at timestamp_ntz, run int, value int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate skewed rows with timestamp ties, nulls and duplicates.

    There are two hot keys (one changes value often, the other rarely) and several low-volume keys.
    """
    rng = random.Random(3)
    values_by_key = {"hot": [1, 1, 2, None], "calm": [1] * 60 + [2]}
    keys = rng.choices(["hot", "calm", "a", "b", "c"], [50, 40, 2, 1, 1], k=1200)
    unique_rows = []
    for run_id, key in enumerate(keys):
        ts = MIDNIGHT + rng.randint(-900, 900) * SECOND
        unique_rows.append(
            (key, ts, run_id, rng.choice(values_by_key.get(key, [1, 2])))
        )
    return unique_rows + unique_rows[:100]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    rows_by_key = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: row[:3]):
        rows_by_key[row[0]].append(row)
    return rows_by_key


@pytest.mark.parametrize("slices", [40, 1], ids=["sliced", "whole"])
def test_build_state_periods(spark, rows, slices, nothing_is_small):
    spark.conf.set("spark.sql.shuffle.partitions", slices)
    expected = []
    for timeline in group_by_key(rows).values():
        deduplicated = {row[1]: row for row in timeline}.values()
        periods = [
            list(group) for _, group in groupby(deduplicated, key=lambda row: row[3])
        ]
        end_times = [period[0][1] for period in periods[1:]] + [None]
        for period_number, (period, end_time) in enumerate(
            zip(periods, end_times, strict=True), 1
        ):
            expected.append((*period[0], period_number, len(period), end_time))
    df = make_df(spark, SCHEMA, rows)
    periods_df = timelines.build_state_periods(df, ["key"], ["at", "run"], ["value"])
    assert_same_rows(periods_df, expected)


def test_count_changes(spark, rows, nothing_is_small):
    expected = [
        (
            key,
            len(timeline),
            timeline[0][3],
            timeline[-1][3],
            sum(a[3] != b[3] for a, b in pairwise(timeline)),
        )
        for key, timeline in group_by_key(rows).items()
    ]
    df = make_df(spark, SCHEMA, set(rows))
    assert_same_rows(
        timelines.count_changes(df, ["key"], ["at", "run"], ["value"]), expected
    )


def test_sessionize(spark, rows):
    max_gap, expected = 10 * SECOND, []
    for key, timeline in group_by_key(rows).items():
        timestamps = [row[1] for row in timeline]
        boundaries = [
            (prev, curr) for prev, curr in pairwise(timestamps) if curr - prev > max_gap
        ]
        starts = [timestamps[0], *[next_start for _, next_start in boundaries]]
        ends = [*boundaries, (timestamps[-1], None)]
        expected += [
            (key, start, *end) for start, end in zip(starts, ends, strict=True)
        ]
    sessions_df = timelines.sessionize(
        make_df(spark, SCHEMA, rows), ["key"], "at", max_gap
    )
    assert_same_rows(sessions_df.drop("slot").distinct(), expected)


def test_with_lookback_max(spark, rows):
    lookback = 7 * SECOND
    probes = [row[:2] for row in rows[::2]]
    candidates = [row[:3] for row in rows[1::2]]
    expected = []
    for key, probe_ts in probes:
        window_values = [
            v
            for k, ts, v in candidates
            if k == key and probe_ts - lookback <= ts <= probe_ts
        ]
        expected.append((key, probe_ts, max(window_values, default=None)))
    probes_df = make_df(spark, "key string, at timestamp_ntz", probes)
    candidates_df = make_df(
        spark, "key string, at timestamp_ntz, value int", candidates
    )
    assert_same_rows(
        timelines.with_lookback_max(probes_df, candidates_df, ["key"], "at", lookback),
        expected,
    )


def test_with_next_row(spark, rows):
    expected = [
        (key, *pair)
        for key, timeline in group_by_key(rows).items()
        for pair in pairwise([*sorted({row[1] for row in timeline}), None])
    ]
    events_df = make_df(spark, SCHEMA, rows).select("key", "at")
    result_df = timelines.with_next_row(events_df, ["key"], "at", width=60 * SECOND)
    assert_same_rows(result_df.select("key", "at", "next.at"), expected)


def test_exact_percentiles(spark):
    rng = random.Random(4)
    groups = {
        "close together": [1 + rng.randrange(500) / 1e6 for _ in range(2000)],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-3, 9) for _ in range(997)],
        "twenty": [float(n) for n in range(20)],
        "one": [0.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"least": 0, "p50": 50, "p95": 95, "greatest": 100}
    expected = [
        (
            key,
            *[
                sorted(values)[max(-(-p * len(values) // 100), 1) - 1]
                for p in percentiles.values()
            ],
        )
        for key, values in groups.items()
    ]
    df = make_df(spark, "key string, value double", rows)
    assert_same_rows(exact_percentiles(df, ["key"], "value", percentiles), expected)

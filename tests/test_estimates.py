"""Test that sketch-based estimates match the exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from daymart.plans.health import queries as health
from daymart.plans.insights import queries as insights
from tests.awkward_tables import write_edge_case_tables
from tests.comparing import run_named_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


def assert_near_ranks(
    estimates, quantiles, sorted_values: list[float], error: float
) -> None:
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = error * len(sorted_values) + 1
        assert min_rank <= max_rank, "the estimate is not one of the values"
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_weather_percentiles(spark, folder):
    exact = {
        row[:3]: row[3] for row in run_named_sql("sorted_weather_values", folder)[1]
    }
    estimates = insights.approx_weather_percentiles(spark, folder).collect()
    assert {row[:3]: row.value_count for row in estimates} == {
        k: len(v) for k, v in exact.items()
    }
    for row in estimates:
        assert_near_ranks(row[4:], (0.05, 0.5, 0.95), exact[row[:3]], error=0.002)


def test_arrival_lag(spark, folder):
    exact = {row[:2]: row[2] for row in run_named_sql("sorted_arrival_lags", folder)[1]}
    estimates = health.approx_arrival_lag(spark, folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        lags = exact[row[:2]]
        assert (row.item_count, row.max_seconds) == (len(lags), lags[-1])
        assert_near_ranks(row[3:6], (0.5, 0.95, 0.99), lags, error=0.001)


def test_forecast_coverage(spark, folder):
    exact = {row[0]: row for row in run_named_sql("exact_forecast_coverage", folder)[1]}
    estimates = health.approx_forecast_coverage(spark, folder).collect()
    assert {row[:2] for row in estimates} == {row[:2] for row in exact.values()}
    for row in estimates:
        assert row[2:] == pytest.approx(exact[row.ingest_date][2:], rel=0.02, abs=1)

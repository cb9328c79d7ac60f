"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daymart.plans.catalog import discover_queries
from daymart.schemas import INPUT_SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.building import make_arrow_table
from tests.comparing import assert_matches_sql

# These queries have no single correct result. They are tested against their bounds elsewhere.
APPROXIMATE_QUERIES = {
    "approx_arrival_lag",
    "approx_forecast_coverage",
    "approx_weather_percentiles",
    "climate_clusters",
    "regret_model",
    "verdict_flip_risk",
}
# Not expressible in plain SQL. Tested elsewhere against hand-written cases and brute-force results.
QUERIES_WITHOUT_SQL = APPROXIMATE_QUERIES | {
    "expand_calendar_export",
    "ingest_calendar_exports",
    "transit_aware_leave_by",
}
# Query name -> (reference SQL name, free-text column). The SQL covers only the other columns.
FREE_TEXT_QUERIES = {
    "fetch_forecasts": ("fetch_outcomes", "error"),
    "ingest_forecasts": ("ingest_outcomes", "message"),
}


def compare(spark, name: str, folder: Path) -> None:
    result_df = discover_queries()[name](spark, str(folder))
    if name in FREE_TEXT_QUERIES:
        name, text_column = FREE_TEXT_QUERIES[name]
        for status, text in result_df.select("status", text_column).collect():
            assert text is None if status == "success" else 0 < len(text) <= 500
        result_df = result_df.drop(text_column)
    assert_matches_sql(result_df, name, folder)


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory) -> dict[str, Path]:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    for name in INPUT_SCHEMAS:
        pq.write_table(make_arrow_table(name, []), empty_dir / f"{name}.parquet")
    return {
        "sample": data_root / "sf0.01",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_statement"
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(compare, spark, case[0], folders[case[1]])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() - QUERIES_WITHOUT_SQL)
)
def test_query_matches_its_statement(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_queries_without_sql_return_no_rows_for_empty_input(spark, folders, name):
    assert discover_queries()[name](spark, str(folders["empty"])).collect() == []

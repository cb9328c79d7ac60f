"""Declarative column tests for any table: not null, accepted range and unique combination."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from daymart.settings import Bounds


@dataclass(frozen=True)
class NotNull:
    """Fails for each row in which the column is null."""

    column: str
    name = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange:
    """Fails for each row whose value is outside the bounds. Null values pass."""

    column: str
    bounds: Bounds
    name = "accepted_range"

    def fails(self) -> Column:
        return ~self.bounds.holds(self.column)


@dataclass(frozen=True)
class UniqueCombination:
    """Fails once for each duplicated combination of column values."""

    columns: Sequence[str]
    name = "unique_combination"


ColumnTest = NotNull | AcceptedRange | UniqueCombination


def run_tests(
    df: DataFrame, tests: Sequence[ColumnTest], by: Sequence[str] = ()
) -> DataFrame:
    """Run the tests and return row and failure counts per test and ``by`` group.

    All row-level tests share a single scan of the table.
    """
    if not tests:
        raise ValueError("no test is declared")
    results = [
        _run_uniqueness_test(df, test, by)
        for test in tests
        if isinstance(test, UniqueCombination)
    ]
    row_test_aggs = [
        _build_test_result(test.name, test.column, count("*"), count_if(test.fails()))
        for test in tests
        if not isinstance(test, UniqueCombination)
    ]
    if row_test_aggs:
        results.append(df.groupBy(*by).agg(array(*row_test_aggs).alias("_outcomes")))
    return (
        reduce(DataFrame.unionByName, results)
        .select(*by, inline("_outcomes"))
        .withColumn("passed", col("failures") == 0)
    )


def run_model_tests(
    models: Mapping[str, DataFrame],
    tests_by_model: Mapping[str, Sequence[ColumnTest]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run each model's tests and union the results, with the model name in ``model``."""
    results = [
        run_tests(models[name], tests, by).select(lit(name).alias("model"), "*")
        for name, tests in tests_by_model.items()
    ]
    return reduce(DataFrame.unionByName, results)


def _run_uniqueness_test(
    df: DataFrame, test: UniqueCombination, by: Sequence[str]
) -> DataFrame:
    row_count = col("_copies")
    grouped = df.groupBy(*dict.fromkeys([*by, *test.columns]))
    rows_tested = coalesce(F.sum(row_count), lit(0))
    result = _build_test_result(
        test.name, ",".join(test.columns), rows_tested, count_if(row_count > 1)
    )
    key_counts = grouped.agg(count("*").alias("_copies"))
    return key_counts.groupBy(*by).agg(array(result).alias("_outcomes"))


def _build_test_result(
    test_name: str, column_name: str, rows_tested: Column, failures: Column
) -> Column:
    return struct(
        lit(test_name).alias("test_name"),
        lit(column_name).alias("column_name"),
        rows_tested.alias("rows_tested"),
        failures.alias("failures"),
    )

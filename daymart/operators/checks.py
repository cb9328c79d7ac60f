"""Declarative quality checks, with a per-check report and a gate that aggregates the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)


@dataclass(frozen=True)
class QualityCheck:
    """A check on one row of aggregated metrics. A failure only warns unless ``blocking`` is set."""

    name: str
    observed: Column
    passed: Column
    detail: Column | None = None
    blocking: bool = True


def report(
    metrics: DataFrame, checks: Sequence[QualityCheck], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result per ``metrics`` row and check. A check that evaluates to null fails."""

    def build_result(check: QualityCheck) -> Column:
        passed = coalesce(check.passed, lit(False))
        return struct(
            lit(check.name).alias("check_name"),
            check.observed.cast("double").alias("observed"),
            passed.alias("passed"),
            lit(check.blocking).alias("blocking"),
            when(passed, "PASS")
            .otherwise("FAIL" if check.blocking else "WARN")
            .alias("status"),
            lit(check.detail).cast("string").alias("detail"),
        )

    return metrics.select(*by, inline(array(*map(build_result, checks))))


def gate(
    results: DataFrame, check_order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the quality gate for each ``by`` group. It is open if no blocking check failed.

    ``failed_checks`` lists the failed blocking checks in ``check_order``.
    """
    check_name = col("check_name")
    is_failed = col("status") == "FAIL"
    position = array_position(lit(list(check_order)), check_name)
    failed_names = sort_array(
        collect_list(when(is_failed, struct(position, check_name)))
    )["check_name"]
    is_open = count_if(is_failed) == 0
    return results.groupBy(*by).agg(
        is_open.alias("gate_open"),
        when(is_open, "none")
        .otherwise(array_join(failed_names, ", "))
        .alias("failed_checks"),
        count("*").cast("int").alias("checks_run"),
        count_if(col("status") == "WARN").cast("int").alias("warnings"),
    )

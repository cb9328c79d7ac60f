"""Run a read-only audit of a live warehouse's stored tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, lit

from daymart.functions.clock import date_of
from daymart.functions.rules import out_of_range
from daymart.models import daily, quality
from daymart.models.continuity import find_missing_hour_gaps
from daymart.operators.column_tests import run_model_tests
from daymart.operators.copies import count_rows_per_hour, count_hours_with_min_rows
from daymart.schemas import DAY_KEY
from daymart.session import checkpoint
from daymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Hours covered by one load, used as the expected row count for a location with no data.
FORECAST_HORIZON_HOURS = 48

_LOCATION_COLUMN = "location_name"
_FAILURE_METRICS = (
    "duplicate_keys",
    "bad_rows",
    "missing_hours",
    "test_failures",
    "outdated_days",
)


@dataclass(frozen=True)
class InspectionResult:
    """Per-location metrics, detail rows keyed by metric name, and the overall pass/fail status."""

    findings: DataFrame
    details: dict[str, DataFrame]
    stored_rows: int
    passed: bool


def inspect_warehouse(
    warehouse: Warehouse, locations: DataFrame, expected_rows: int | None = None
) -> InspectionResult:
    """Check for out-of-range, duplicate and missing hours, failed tests, and stale mart days.

    Each location should have 24 rows for every day in its date range. If ``expected_rows`` is
    given, the hourly table's total row count must also match it exactly.
    """
    hourly = warehouse.hourly.read()
    mart = warehouse.mart.read()
    models = {quality.STAGING_MODEL: daily.stage(hourly), quality.MART_MODEL: mart}
    details = {
        "duplicate_keys": quality.duplicate_keys(hourly),
        "bad_rows": quality.out_of_range_rows(hourly),
        "missing_hours": find_missing_hour_gaps(hourly),
        "test_failures": run_model_tests(
            models, quality.MODEL_TESTS, [_LOCATION_COLUMN]
        ).filter("not passed"),
        "outdated_days": _find_mismatched_days(mart, daily.daily_conditions(hourly)),
    }
    findings = checkpoint(_summarize_findings(locations, hourly, details))
    stored_rows, failed_count = findings.agg(
        F.sum("stored_rows"), count_if(~col("passed"))
    ).first()
    stored_rows = stored_rows or 0
    if failed_count:
        log.warning("%d location(s) failed the audit", failed_count)
    if has_count_mismatch := expected_rows not in (None, stored_rows):
        log.warning(
            "the hourly table has %d row(s), not %d", stored_rows, expected_rows
        )
    return InspectionResult(
        findings, details, stored_rows, not (failed_count or has_count_mismatch)
    )


def _summarize_findings(
    locations: DataFrame, hourly: DataFrame, details: dict[str, DataFrame]
) -> DataFrame:
    metric_dfs = [
        locations.select(_LOCATION_COLUMN),
        _hour_counts(hourly),
        details["missing_hours"].select(_LOCATION_COLUMN, "missing_hours"),
        details["test_failures"].select(
            _LOCATION_COLUMN, col("failures").alias("test_failures")
        ),
        details["outdated_days"].select(
            _LOCATION_COLUMN, lit(1).alias("outdated_days")
        ),
    ]
    passes_audit = (col("stored_rows") == col("expected_rows")) & (
        greatest(*_FAILURE_METRICS) == 0
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        )
        .groupBy(_LOCATION_COLUMN)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("stored_rows", "expected_rows", *_FAILURE_METRICS)
            ]
        )
        .fillna(FORECAST_HORIZON_HOURS, "expected_rows")
        .fillna(0)
        .withColumn("passed", passes_audit)
    )


def _hour_counts(hourly: DataFrame) -> DataFrame:
    day = date_of("first")
    aggregations = {"rows": count("*"), "bad_rows": count_if(out_of_range())}
    return (
        count_rows_per_hour(hourly, [_LOCATION_COLUMN], "valid_at", **aggregations)
        .groupBy(_LOCATION_COLUMN)
        .agg(
            F.sum("rows").alias("stored_rows"),
            (24 * (datediff(F.max(day), F.min(day)) + 1)).alias("expected_rows"),
            F.sum(count_hours_with_min_rows(at_least=2)).alias("duplicate_keys"),
            F.sum("bad_rows").alias("bad_rows"),
        )
    )


def _find_mismatched_days(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the locations and days where two marts differ in row values or duplicate counts."""
    return (
        stored.withColumn("side", lit(1))
        .unionByName(rebuilt.withColumn("side", lit(-1)))
        .groupBy(*stored.columns)
        .agg(F.sum("side").alias("surplus"))
        .filter(col("surplus") != 0)
        .select(*DAY_KEY)
        .distinct()
    )

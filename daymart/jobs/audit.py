"""Prove that loading is idempotent, by loading twice and comparing what is stored."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from daymart.jobs.build import rebuild_mart
from daymart.jobs.ingest import ingest
from daymart.models.payloads import explode_hourly_rows
from daymart.schemas import HOUR_KEY, MEASURE_COLUMNS
from daymart.session import checkpoint
from daymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditResult:
    """The stored findings for each location, and whether all of them passed."""

    findings: DataFrame
    passed: bool


def audit_double_load(warehouse: Warehouse, payloads: DataFrame) -> AuditResult:
    """Ingest and build the mart twice, then check for missing, duplicate or changed hourly rows."""
    if warehouse.hourly.days():
        raise ValueError(
            "the audit needs a warehouse whose hourly table was never loaded"
        )
    runs = ingest(warehouse, payloads).runs
    rebuild_mart(warehouse)
    first_load = checkpoint(warehouse.hourly.read().select(*HOUR_KEY, *MEASURE_COLUMNS))
    ingest(warehouse, payloads)
    rebuild_mart(warehouse)

    comparison = compare_loads(
        runs,
        explode_hourly_rows(runs),
        first_load,
        warehouse.hourly.read(),
        warehouse.mart.read(),
    )
    findings = warehouse.publish("idempotency_audit", comparison)
    passed = findings.filter(~col("passed")).isEmpty()
    if not passed:
        log.error("loading twice lost, doubled or changed hours")
    return AuditResult(findings, passed)


def compare_loads(
    locations: DataFrame,
    expected: DataFrame,
    first_load: DataFrame,
    second_load: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """Reconcile the ``expected`` hourly rows with the snapshot after each load, per location."""
    sides = {"expected": expected, "first": first_load, "second": second_load}
    tagged_dfs = [
        df.select(
            *HOUR_KEY, lit(side).alias("side"), struct(*MEASURE_COLUMNS).alias("values")
        )
        for side, df in sides.items()
    ]
    side, values = col("side"), col("values")
    in_first = col("first") > 0
    in_second = col("second") > 0
    hourly_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*HOUR_KEY, when(side != "expected", values))
        .agg(*[count_if(side == name).alias(name) for name in sides])
        .groupBy(*HOUR_KEY)
        .agg(
            bool_or(in_first != in_second).alias("changed"),
            *[F.sum(name).alias(name) for name in sides],
        )
        .groupBy("location_name")
        .agg(
            count_if(col("expected") > 0).alias("expected_rows"),
            F.sum("first").alias("rows_first"),
            F.sum("second").alias("rows_second"),
            count_if(col("second") > 1).alias("duplicate_keys"),
            count_if("changed").alias("changed_keys"),
        )
    )
    mart_counts = mart.groupBy("location_name").agg(count("*").alias("mart_rows"))
    passed = (
        (col("rows_first") == col("expected_rows"))
        & (col("rows_second") == col("expected_rows"))
        & (col("duplicate_keys") == 0)
        & (col("changed_keys") == 0)
    )
    return (
        locations.select("location_name")
        .distinct()
        .join(hourly_counts, "location_name", "left")
        .join(mart_counts, "location_name", "left")
        .fillna(0)
        .withColumn("passed", passed)
    )

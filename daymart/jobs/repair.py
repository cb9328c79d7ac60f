"""Quarantine out-of-range and duplicate hourly rows so they stop failing the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct

from daymart import schemas
from daymart.functions.rules import out_of_range
from daymart.models.quality import format_range_violations
from daymart.operators.joins import skew_aware_join
from daymart.schemas import HOUR_KEY, VERSION_ORDER
from daymart.session import materialize
from daymart.sources.tables import BatchStats, TableSpec
from daymart.sources.warehouse import Warehouse

QUARANTINE = TableSpec(
    "raw_weather_hourly_quarantine",
    f"{schemas.HOURLY_SCHEMA}, file_name string, row_index bigint, disposition string, reason string",
    keys=[*HOUR_KEY, "file_name", "row_index"],
    day="valid_date",
    day_of="valid_at",
    bucket_by=["location_name"],
)


def repair_hourly(warehouse: Warehouse) -> BatchStats:
    """Keep the latest valid row per hourly key, and quarantine all other rows with a reason.

    Rows are written to quarantine before they are removed from the table. Each is identified by its
    source file and row index, which distinguishes duplicates and lets a rerun skip rows already
    quarantined. Only the affected partitions are rewritten.
    """
    table = warehouse.hourly
    table.recover()
    rejected = materialize(_find_rows_to_quarantine(table.read(with_position=True)))
    quarantine_stats = warehouse.table(QUARANTINE).append_new(rejected)
    partition_rows = table.read(quarantine_stats.parts, with_position=True)
    # Force a sort-merge join: row positions compress so well that Spark could broadcast too many.
    retained = partition_rows.join(rejected.hint("merge"), QUARANTINE.keys, "left_anti")
    table.replace(retained, quarantine_stats.parts)
    return quarantine_stats


def _find_rows_to_quarantine(hourly: DataFrame) -> DataFrame:
    """Return out-of-range and duplicate rows with their ``disposition`` and ``reason``."""
    valid_rows = hourly.filter(~out_of_range())
    sort_key = struct(*VERSION_ORDER, "file_name", "row_index")
    duplicate_keys = (
        valid_rows.groupBy(*HOUR_KEY)
        .agg(count("*").alias("rivals"), F.max(sort_key).alias("winner"))
        .filter(col("rivals") > 1)
    )
    duplicate_rows = (
        skew_aware_join(valid_rows, duplicate_keys, HOUR_KEY, "inner")
        .filter(sort_key != col("winner"))
        .select(
            *hourly.columns,
            lit("surplus").alias("disposition"),
            concat(lit("the hour is kept from run "), "winner.source_run_id").alias(
                "reason"
            ),
        )
    )
    invalid_rows = hourly.filter(out_of_range()).withColumns(
        {"disposition": lit("out_of_range"), "reason": format_range_violations()}
    )
    return invalid_rows.unionByName(duplicate_rows)

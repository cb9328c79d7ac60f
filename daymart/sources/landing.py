"""Landing zone for raw JSON documents, laid out as ``<source>/<UTC day>/<run_id>.json``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, regexp_extract

from daymart.functions.clock import date_of
from daymart.sources.text_files import (
    escape_name,
    read_texts,
    unescape_name,
    write_texts,
)

_LANDING_PATH_PATTERN = r"(?s)^(.+)/(\d{4}-\d\d-\d\d)/(.+)\.json$"


def write_landing(payloads_df: DataFrame, landing_dir: str) -> None:
    """Write each payload body unchanged to the landing zone, one file per run."""
    path = format_string(
        "%s/%s/%s.json",
        escape_name(col("source")),
        date_of("ingested_at").cast("string"),
        escape_name(col("run_id")),
    )
    write_texts(
        payloads_df.select(path.alias("path"), col("body").alias("text")), landing_dir
    )


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each file's ``body``; parse ``source``, ``ingest_date`` and ``run_id`` from its path."""

    def extract_path_segment(group_index: int) -> Column:
        return regexp_extract("path", _LANDING_PATH_PATTERN, group_index)

    files_df = read_texts(spark, landing_dir, ".json", depth=2)
    return files_df.filter(col("path").rlike(_LANDING_PATH_PATTERN)).select(
        unescape_name(extract_path_segment(1)).alias("source"),
        extract_path_segment(2).try_cast("date").alias("ingest_date"),
        unescape_name(extract_path_segment(3)).alias("run_id"),
        col("text").alias("body"),
    )


def with_run_metadata(files_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Join landed files to runs to add ``location_name`` and restore any truncated ``run_id``."""
    landed_run_id = unescape_name(escape_name(col("run_id"))).alias("run_id")
    run_lookup_df = runs_df.select(
        landed_run_id, col("run_id").alias("whole_id"), "location_name"
    )
    joined_df = files_df.join(run_lookup_df, "run_id", "left")
    return joined_df.withColumn("run_id", coalesce("whole_id", "run_id")).drop(
        "whole_id"
    )

"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymart.schemas import INPUT_SCHEMAS
from daymart.sources.folders import glob_paths


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def has_input(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether an input table exists."""
    return bool(glob_paths(spark, input_path(data_dir, table_name)))


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]

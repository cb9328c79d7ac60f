"""Corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymart.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using the schema in its files. See ``SCHEMAS`` for typical schemas."""
    return spark.read.parquet(input_path(data_dir, name))

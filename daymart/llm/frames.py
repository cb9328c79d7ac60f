"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    translate,
    when,
    xxhash64,
)

# At this row count, a table with a few numeric columns takes tens of megabytes.
BROADCAST_ROWS = 1_000_000

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Limit Arrow batches sent to Python to ``max_bytes``, unless the session already sets a limit.

    Each task keeps several off-heap copies of a batch, in the executor and its Python worker.
    The setting is not restored, since Spark only reads it at execution time. It does not affect
    results.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, max_bytes)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def text_bytes(text_col: str = "text") -> Column:
    """Return the UTF-8 byte length of a text column, or 0 for null."""
    return coalesce(octet_length(text_col), lit(0)).cast("long")


def partition_count(total: int | None, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed for ``total`` (at least 1)."""
    return max(-(-(total or 0) // partition_size), 1)


def hash_partition_id(n_partitions: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to an id in ``[0, n_partitions)`` that is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(n_partitions))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This triggers a count and expects a materialized DataFrame with fixed-width rows. Larger inputs
    fall back to a shuffle join, with the same result.
    """
    return broadcast(df) if df.count() <= max_rows else df

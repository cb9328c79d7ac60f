"""Select labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from daymart.llm.frames import select_id_and_text, text_bytes
from daymart.session import materialize


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 20% holdout set used for evaluation."""
    bucket = crc32(col(id_col).cast("string").cast("binary")) % 5
    return bucket.eqNullSafe(0)


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ``doc_id``, ``text`` and ``label``, up to ``max_rows`` rows and ``max_bytes`` of text.

    Documents are selected in order of their hashed id, so the sample is independent of
    partitioning. Texts are never truncated. Held-out documents are excluded, as are those whose
    label is null, not 0 or 1, or conflicting. Duplicate rows count once.
    """
    valid_labels = (
        labels.select(
            col("doc_id").cast("long"), col(label_col).cast("double").alias("label")
        )
        .filter(col("label").isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    docs = select_id_and_text(docs).withColumn("n_bytes", text_bytes())
    doc_sizes = docs.groupBy("doc_id").agg(F.max("n_bytes").alias("n_bytes"))
    sort_keys = (xxhash64("doc_id"), col("doc_id"))
    sampled = (
        valid_labels.join(doc_sizes.filter(col("n_bytes") <= max_bytes), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_rows)
        .withColumn("so_far", F.sum("n_bytes").over(Window.orderBy(*sort_keys)))
        .filter(col("so_far") <= max_bytes)
    )
    return materialize(
        docs.join(broadcast(sampled), ["doc_id", "n_bytes"])
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").cast("int").alias("label"))
    )

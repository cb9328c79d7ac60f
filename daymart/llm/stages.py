"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage and the input table directory.
All except the packing stages return documents with the same columns as their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, when, xxhash64

from daymart.llm.decontamination import drop_contaminated
from daymart.llm.frames import limit_arrow_batch_size, select_id_and_text
from daymart.llm.line_dedup import dedup_lines
from daymart.llm.near_dedup import drop_near_duplicates, near_duplicates
from daymart.llm.packing import pack_documents
from daymart.llm.quality import fit_quality, quality_score
from daymart.llm.tables import read_table
from daymart.llm.tokens import default_tokenizer, token_count
from daymart.operators.joins import skew_aware_join

# Set below 0.5 because dropping a good document costs more than keeping a poor one.
MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality model on ``labels`` and drop documents that score below ``MIN_QUALITY``.

    Each row is scored on its text alone, with null treated as empty. If there are no labels, all
    rows are kept.
    """
    limit_arrow_batch_size(spark)
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(quality_score(spark, model, col("text")) >= MIN_QUALITY)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines shared by many documents and recompute ``n_chars`` if present.

    All rows are kept, even if all their lines are removed. Null text stays null.
    """
    cleaned = dedup_lines(docs).select("document.*")
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate cluster.

    Documents with no words or a null id are not clustered and are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop all rows of documents contaminated by a ``benchmark`` item.

    A document is contaminated if it contains half of an item or 13 consecutive words of it, which
    catches partial quotes left by line deduplication. Documents with no words or a null id are
    kept.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each document's tokens, plus an EOS token, into sequences of ``SEQUENCE_TOKENS``.

    Only exact duplicates are clustered, which is enough once near duplicates are dropped. Returns
    the output of ``pack_documents``, in which a null or empty text has no tokens and no bin.
    """
    limit_arrow_batch_size(spark)
    return pack_documents(_with_token_counts(spark, docs), SEQUENCE_TOKENS)


def pack_near_duplicates_apart(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pack raw documents like ``pack_sequences``, treating each near-duplicate group as a cluster.

    Rows with a null id use their text hash as a surrogate key. Texts without words are clustered
    by exact match.
    """
    limit_arrow_batch_size(spark)
    texts = select_id_and_text(docs)
    has_id = col("doc_id").isNotNull()
    join_key = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("member")
    null_id_texts = texts.filter(~has_id).select(join_key, "text").distinct()
    clusters = near_duplicates(texts.filter(has_id).union(null_id_texts)).select(
        col("doc_id").alias("member"), "component_id"
    )
    doc_sizes = _with_token_counts(
        spark, docs, join_key, col("text").rlike(r"\S").alias("has_words")
    )
    cluster_id = when(col("has_words"), F.hex("component_id"))
    clustered = skew_aware_join(doc_sizes, clusters, ["member"]).withColumn(
        "cluster", coalesce(cluster_id, "cluster")
    )
    return pack_documents(clustered, SEQUENCE_TOKENS)


def _with_token_counts(
    spark: SparkSession, docs: DataFrame, *extra_cols: Column
) -> DataFrame:
    n_tokens = token_count(spark, col("text"), default_tokenizer())
    cluster_id = F.hex(xxhash64("text")).alias("cluster")
    doc_sizes = docs.select(
        "doc_id", "source", cluster_id, n_tokens.alias("n_tokens"), *extra_cols
    )
    n_tokens_with_eos = when(col("n_tokens") > 0, col("n_tokens") + 1)
    return doc_sizes.withColumn("n_tokens", n_tokens_with_eos)

"""Queries that run each corpus operator on its full input table with production parameters."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from daymart.llm import stages
from daymart.llm.arrays import from_lists
from daymart.llm.decontamination import flag_contaminated
from daymart.llm.frames import select_id_and_text
from daymart.llm.labelled import held_out
from daymart.llm.line_dedup import dedup_lines
from daymart.llm.near_dedup import near_duplicates
from daymart.llm.neighbours import nearest_neighbours
from daymart.llm.quality import fit_quality, quality_score
from daymart.llm.substring_dedup import dedup_substrings
from daymart.llm.tables import read_table
from daymart.llm.token_store import TokenStore
from daymart.llm.tokens import default_tokenizer
from daymart.llm.toxicity import fit_toxicity
from daymart.llm.url_filter import ALLOW, BLOCK, build_url_index, classify_urls
from daymart.session import new_scratch_dir

# Each rule is a (host, path, verdict) tuple.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
MIN_TOXICITY = 0.5
QUERY_EVERY = 50
END_ID = 2


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read_table(spark, data_dir, "documents")
    return stages.pack_near_duplicates_apart(spark, docs, data_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and ``URL_RULES`` verdict. Unmatched pages are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, build_url_index(rules)).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped common lines and a hash of the remaining text."""
    return dedup_lines(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    ).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2(coalesce("document.text", lit("")), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _predictions(model.score(docs), MIN_TOXICITY)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each id divisible by ``QUERY_EVERY``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, k=5
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the corpus as token ids and read back each document's offset, length and checksum."""
    store = TokenStore(spark, folder or new_scratch_dir(spark, "tokens"))
    store.write(read_table(spark, data_dir, "documents"), default_tokenizer(), END_ID)
    return store.map_documents(
        _compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that quote a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scores = docs.select(
        "doc_id", quality_score(spark, model, col("text")).alias("score")
    )
    return _predictions(scores, stages.MIN_QUALITY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster at a similarity threshold of 0.85 and whether it is kept."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    ).drop("n_rows")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the cleaned text's hash."""
    return dedup_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def _compute_checksums(documents: pa.RecordBatch) -> pa.RecordBatch:
    token_ids, offsets = from_lists(documents["ids"])
    token_ids = token_ids.astype("<u4")
    checksums = [
        zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets.tolist())
    ]
    return documents.drop_columns("ids").append_column(
        "ids_crc32", pa.array(checksums, pa.int64())
    )

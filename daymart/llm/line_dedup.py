"""Deduplicate boilerplate lines across documents, such as navigation, footers and licence notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from daymart.llm.frames import ascii_lower
from daymart.llm.words import WHITESPACE
from daymart.operators.joins import skew_aware_join
from daymart.session import materialize

# The text hash keeps line positions separate for rows with the same id but different text.
_ROW_KEY = ["doc_id", "text_hash"]


def dedup_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove common lines, keeping each only in the document with the largest ``doc_id``.

    Text is split on line feeds, and lines are normalised by trimming ASCII whitespace and
    lowercasing ASCII letters. A line is removed if its normalised form has at least ``min_length``
    code points and occurs in at least ``min_documents`` documents.

    Returns one row per input row: ``document``, a struct of all input columns whose ``text`` has
    the remaining lines; ``n_lines``, the original line count; and ``n_dropped``.

    Lines are shuffled only as hashes and positions. Counts use partial aggregation and the join
    back is skew-aware, so a line may occur in any fraction of the corpus.

    Null or empty text counts as one empty line and is left unchanged. Rows with the same ``doc_id``
    count as one document. Rows with a null id do not count towards document frequency, but still
    have common lines removed.
    """
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("document")
    )
    occurrences = materialize(_explode_long_lines(keyed_docs, min_length))
    common_lines = (
        occurrences.groupBy("line_hash")
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .filter(col("documents") >= min_documents)
    )
    dropped_positions = (
        skew_aware_join(occurrences, common_lines, ["line_hash"], "inner")
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*_ROW_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
    return _reassemble_documents(
        skew_aware_join(keyed_docs, dropped_positions, _ROW_KEY)
    )


def _split_lines() -> Column:
    return split(coalesce("document.text", lit("")), "\n")


def _explode_long_lines(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    line = col("line")
    line_hash = substring(unhex(sha2(ascii_lower(line), 256)), 1, 16)
    return (
        keyed_docs.select(
            *_ROW_KEY, posexplode(_split_lines()).alias("position", "line")
        )
        .withColumn("line", btrim(line, lit(WHITESPACE)))
        .filter(length(line) >= min_length)
        .select(*_ROW_KEY, "position", line_hash.alias("line_hash"))
    )


def _reassemble_documents(keyed_docs: DataFrame) -> DataFrame:
    lines = col("lines")
    dropped_positions = col("dropped")
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    text = when(dropped_positions.isNull(), col("document.text")).otherwise(
        array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        )
    )
    return keyed_docs.withColumn("lines", _split_lines()).select(
        col("document").withField("text", text).alias("document"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped_positions), lit(0)).cast("long").alias("n_dropped"),
    )

"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact verification.

1. A single scan computes each text's band keys, odd sketch and shingle set fingerprint. Texts with
   identical shingle sets are treated as exact duplicates and reduced to one representative.
2. Documents that share a band key are compared using only their sketches. Pairs that may meet the
   threshold are connected into candidate components.
3. The texts of each candidate component are shuffled to a task, which verifies the links against
   the full shingle sets.

Steps 2 and 3 use ``grouped_links``, so buckets and candidate components can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    size,
    struct,
    when,
)

from daymart.llm import arrays
from daymart.llm.components import connected_components
from daymart.llm.frames import broadcast_if_small, select_id_and_text, text_bytes
from daymart.llm.grouped_links import LinkFilter, components_within_groups
from daymart.llm.odd_sketch import OddSketcher, hamming_distance
from daymart.llm.words import Words, shingle_sets
from daymart.operators.joins import skew_aware_join
from daymart.session import materialize, register_package_pickle_by_value

# Fixed overhead added to each member's byte size, which bounds the number of members per tile.
_MEMBER_WEIGHT = 1024

_SET_HASH_COLUMNS = ["set_high", "set_low"]
_SIGNATURE_SCHEMA = (
    "doc_id long, n_bytes long, n_shingles long, set_high long, set_low long, "
    "bands array<long>, sketch array<long>"
)


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_bytes: int = 4 << 20,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words becomes a single shingle. Links have no false positives; see
    ``OddSketcher`` for the false negative rate. ``tile_bytes`` limits how much data a task compares
    at once and does not affect the result.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
    connected component), ``kept`` (whether ``doc_id`` equals ``component_id``) and ``n_rows``.

    Null texts and texts without words are never linked. Rows with the same ``doc_id`` count as one
    document, which is linked if any of its texts is and reports the size of its largest shingle
    set. Rows with a null id are excluded. Other columns are ignored.
    """
    register_package_pickle_by_value()
    sketcher = OddSketcher(threshold)
    docs = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    signatures = materialize(
        docs.withColumn("n_bytes", text_bytes()).mapInArrow(
            partial(_compute_signatures, sketcher, shingle_words), _SIGNATURE_SCHEMA
        )
    )
    non_empty = signatures.filter(col("n_shingles") > 0)
    exact_links = materialize(_copies(non_empty))
    representatives = skew_aware_join(
        non_empty,
        broadcast_if_small(exact_links),
        ["doc_id", *_SET_HASH_COLUMNS],
        "left_anti",
    )

    candidate_components = components_within_groups(
        representatives.select(
            explode("bands").alias("group"),
            "doc_id",
            lit(_MEMBER_WEIGHT).alias("weight"),
        ),
        non_empty.select("doc_id", col("sketch").alias("content")),
        partial(_sketch_test, sketcher),
        tile_bytes,
    )
    candidate_texts = skew_aware_join(
        docs, broadcast_if_small(candidate_components), ["doc_id"], "left_semi"
    )
    verified_links = components_within_groups(
        _build_candidate_groups(representatives, candidate_components, tile_bytes),
        candidate_texts.withColumnRenamed("text", "content"),
        partial(_exact_test, sketcher, shingle_words),
        tile_bytes,
    )
    return _label(
        signatures,
        connected_components(
            exact_links.select("doc_id", "other").union(verified_links)
        ),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest ``doc_id`` in each cluster.

    If several rows share that id, the one whose text sorts last is kept. All rows with a null id
    are kept.
    """
    clusters = near_duplicates(docs, threshold)
    duplicate_ids = materialize(
        clusters.filter(~col("kept") | (col("n_rows") > 1)).select("doc_id", "kept")
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("document"))
    deduplicated = skew_aware_join(
        keyed_docs, broadcast_if_small(duplicate_ids), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        max_text_doc = max_by("document", coalesce("document.text", lit("")))
        repeated_docs = skew_aware_join(
            keyed_docs, repeated_ids, ["doc_id"], "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_docs.groupBy("doc_id").agg(max_text_doc)
        )
    return deduplicated.select("document.*")


def _copies(signatures: DataFrame) -> DataFrame:
    """Link each exact duplicate to ``other``, the smallest id with the same shingle set."""
    duplicate_sets = (
        signatures.groupBy(*_SET_HASH_COLUMNS)
        .agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("last"))
        .filter(col("last") > col("other"))
    )
    return (
        skew_aware_join(signatures, duplicate_sets, _SET_HASH_COLUMNS, "inner")
        .filter(col("doc_id") != col("other"))
        .select("doc_id", *_SET_HASH_COLUMNS, "other")
    )


def _build_candidate_groups(
    signatures: DataFrame, components: DataFrame, tile_bytes: int
) -> DataFrame:
    """Assign candidate documents to the groups used for exact comparison.

    A component normally forms one group, so each text is shuffled once. A component with more tiles
    than there are bands is cheaper to compare per LSH bucket, where similar texts are more
    concentrated.
    """
    members = skew_aware_join(signatures, components, ["doc_id"], "inner").withColumn(
        "weight", col("n_bytes") + _MEMBER_WEIGHT
    )
    tile_counts = members.groupBy("component").agg(
        (F.sum("weight") / tile_bytes).alias("tiles")
    )
    group_keys = when(col("tiles") > size("bands"), col("bands")).otherwise(
        array("component")
    )
    return skew_aware_join(members, tile_counts, ["component"], "inner").select(
        explode(group_keys).alias("group"), "doc_id", "weight"
    )


def _label(signatures: DataFrame, components: DataFrame) -> DataFrame:
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    doc_stats = signatures.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
    )
    component_id = coalesce("smallest", "doc_id")
    return doc_stats.join(
        skew_aware_join(components, min_ids, ["component"]), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
        "n_rows",
    )


def _compute_signatures(
    sketcher: OddSketcher, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        shingles, offsets = shingle_sets(Words.split(batch["text"]).lower(), width)
        minhashes = sketcher.minhash(shingles, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": batch["n_bytes"],
                "n_shingles": np.diff(offsets),
                "set_high": arrays.row_sums(shingles.view(np.int64), offsets),
                "set_low": arrays.row_sums(
                    arrays.splitmix64(shingles).view(np.int64), offsets
                ),
                "bands": arrays.matrix_to_lists(sketcher.band_keys(minhashes)),
                "sketch": arrays.matrix_to_lists(sketcher.fold(minhashes)),
            }
        )


def _sketch_test(sketcher: OddSketcher, rows: pa.Table) -> LinkFilter:
    return partial(
        _filter_by_sketch_distance,
        arrays.lists_to_matrix(rows["content"]),
        sketcher.max_distance,
    )


def _filter_by_sketch_distance(
    sketches: np.ndarray, max_distance: int, row: int, others: np.ndarray
) -> np.ndarray:
    return others[hamming_distance(sketches[row], sketches[others]) <= max_distance]


def _exact_test(sketcher: OddSketcher, width: int, rows: pa.Table) -> LinkFilter:
    shingles, offsets = shingle_sets(Words.split(rows["content"]).lower(), width)
    sketches = sketcher.fold(sketcher.minhash(shingles, offsets))
    prefilter = partial(_filter_by_sketch_distance, sketches, sketcher.max_distance)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    last_seen_row = np.full(len(shingles), -1, np.int32)
    min_jaccard = Fraction(sketcher.threshold).limit_denominator(1_000_000)

    def filter_by_jaccard(row: int, others: np.ndarray) -> np.ndarray:
        others = prefilter(row, others)
        if not len(others):
            return others
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingle_ids[arrays.concat_ranges(offsets[others], sizes[others])]
            ]
            == row
        )
        intersection = arrays.row_sums(
            is_shared, arrays.lengths_to_offsets(sizes[others])
        )
        union = sizes[row] + sizes[others] - intersection
        return others[
            intersection * min_jaccard.denominator >= union * min_jaccard.numerator
        ]

    return filter_by_jaccard

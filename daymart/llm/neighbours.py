"""Approximate nearest neighbour search by cosine similarity, using multi-probe LSH.

For unit vectors, Euclidean distance and cosine similarity give the same ranking. Vectors are
hash-partitioned by id into shards, so large numbers of identical vectors do not cause skew. Each
query block is replicated to every shard, where it probes the hash tables and ranks the candidates
exactly. Only each shard's top matches are shuffled; candidate pairs stay local to the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    explode,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from daymart.llm.arrays import lists_to_matrix
from daymart.llm.frames import hash_partition_id, partition_count
from daymart.llm.multiprobe import HashFamily, HashTables
from daymart.session import register_package_pickle_by_value

SAMPLE_ROWS = 4096

_MAX_VALUES_PER_TASK = 8_000_000
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_TRIAL_QUERIES = 100
_MAX_PROBES = 512
_SLOT_WIDTH_IN_DISTANCES = 2.0
# Well above the rounding error that summation order can cause in a double-precision cosine.
_SCORE_TOLERANCE = 1e-9


def fit_hash_family(
    vectors: DataFrame, k: int = 5, recall: float = 0.98, sample_rows: int = SAMPLE_ROWS
) -> HashFamily:
    """Tune the slot width and probes per table on a sample of at most ``sample_rows`` vectors.

    The probe count is doubled until the search reaches the target ``recall`` on the sample.
    Neighbours in the full table are closer, so recall there is at least as high.
    """
    vectors = _filter_valid_vectors(vectors)
    length_counts = vectors.groupBy(size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    family = HashFamily(
        most_common.length if most_common else 1, _SLOT_WIDTH_IN_DISTANCES, probes=8
    )
    sample = (
        vectors.filter(size("embedding") == family.dimensions)
        .orderBy(xxhash64("vec_id"), "vec_id", "embedding")
        .limit(sample_rows)
        .toArrow()
    )
    # Deduplicate the sample: identical vectors always collide and would inflate recall.
    unit_vectors = (
        np.unique(_normalise_vectors(lists_to_matrix(sample["embedding"]))[0], axis=0)
        if sample
        else []
    )
    if len(unit_vectors) <= k:
        return family

    query_rows = np.unique(
        np.linspace(0, len(unit_vectors) - 1, _TRIAL_QUERIES).astype(int)
    )
    cosines = unit_vectors[query_rows] @ unit_vectors.T
    cosines[np.arange(len(query_rows)), query_rows] = -np.inf
    ground_truth = np.argsort(-cosines, axis=1)[:, :k]
    median_kth_cosine = np.median(
        np.take_along_axis(cosines, ground_truth[:, -1:], axis=1)
    )
    distance = float(np.sqrt(max(2 - 2 * median_kth_cosine, 1e-6)))
    family = replace(family, slot_width=_SLOT_WIDTH_IN_DISTANCES * distance)
    while True:
        candidates = HashTables(family, unit_vectors).candidates(
            unit_vectors[query_rows]
        )
        if np.mean(list(map(np.isin, ground_truth, candidates))) >= min(recall, 1):
            return family
        if family.probes < _MAX_PROBES:
            family = replace(family, probes=2 * family.probes)
        else:
            family = replace(family, slot_width=1.5 * family.slot_width)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    family: HashFamily | None = None,
    shard_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest vectors for each query.

    Both inputs must have ``vec_id`` and ``embedding`` columns.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as
    ``score``. Ties are broken by the smaller ``vec_id``, and a query never matches its own id. If
    probing yields fewer than ``k`` candidates in a shard, the search falls back to a full scan of
    that shard so that enough matches are returned.

    ``family`` defaults to the result of ``fit_hash_family``. The default ``shard_rows`` and
    ``block_rows`` limit each shard (including projections) and each query block to 64 MB.

    Rows with a null id are excluded, as are vectors that are null or zero, contain a null or
    non-finite component, or do not match the family's dimensions (the most common length). A
    duplicate id counts once, with its best score. Other columns are ignored.
    """
    register_package_pickle_by_value()
    family = family or fit_hash_family(vectors, k)
    queries, vectors = (
        _filter_valid_vectors(df).filter(size("embedding") == family.dimensions)
        for df in (queries, vectors)
    )
    n_blocks = partition_count(
        queries.count(), block_rows or _MAX_VALUES_PER_TASK // family.dimensions + 1
    )
    n_vectors = vectors.count()
    n_shards = partition_count(
        n_vectors, shard_rows or _rows_per_shard(vectors, n_vectors, family)
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    replicated_queries = queries.select(
        hash_partition_id(n_blocks, "vec_id").alias("block"),
        explode_range(n_shards).alias("shard"),
        "*",
    )
    replicated_vectors = vectors.select(
        explode_range(n_blocks).alias("block"),
        hash_partition_id(n_shards, "vec_id").alias("shard"),
        "*",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicated_queries.groupBy("block", "shard")
        .cogroup(replicated_vectors.groupBy("block", "shard"))
        .applyInArrow(
            partial(_search_shard, family, k),
            "query_id long, vec_id long, score double",
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _rows_per_shard(vectors: DataFrame, n_vectors: int, family: HashFamily) -> int:
    """Choose a shard size that fits in a task.

    Large shards are preferred because queries are replicated to each one, but the size is reduced
    to use all cores.
    """
    max_rows = (
        _MAX_VALUES_PER_TASK // (family.dimensions + family.tables * family.projections)
        + 1
    )
    rows_per_core = partition_count(
        n_vectors, vectors.sparkSession.sparkContext.defaultParallelism
    )
    return min(max_rows, max(rows_per_core, SAMPLE_ROWS))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), "embedding")
    # Spark orders NaN above infinity, and array_max and array_min ignore null elements.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = get(sort_array("embedding"), 0).isNotNull()
    return df.filter(
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _normalise_vectors(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unit vectors, the rescaled vectors and the rescaled vectors' norms.

    Each vector is rescaled by a power of two, which leaves cosine similarities unchanged.
    """
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    return vectors / norms[:, None], vectors, norms


def _search_shard(
    family: HashFamily, k: int, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    if not queries or not shard:
        return _MATCH_SCHEMA.empty_table()
    ids = shard["vec_id"].to_numpy()
    unit_vectors, vectors, norms = _normalise_vectors(
        lists_to_matrix(shard["embedding"])
    )
    tables = HashTables(family, unit_vectors)
    min_candidates = k + len(ids) - len(np.unique(ids))

    def search_batch(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        unit_queries, *vectors_and_norms = _normalise_vectors(
            lists_to_matrix(batch["embedding"])
        )
        candidates = tables.candidates(unit_queries)
        query_inputs = zip(
            batch["vec_id"].to_numpy(),
            candidates,
            unit_queries,
            *vectors_and_norms,
            strict=True,
        )
        for query_id, rows, unit_query, query_vector, query_norm in query_inputs:
            rows = rows[ids[rows] != query_id]
            if len(rows) < min_candidates:
                rows = np.flatnonzero(ids != query_id)
            rows = _top_k_candidates(
                rows, unit_vectors.take(rows, axis=0) @ unit_query, min_candidates
            )
            # Sum row by row so identical vectors get identical scores regardless of position.
            cosines = (vectors[rows] * query_vector).sum(axis=1) / (
                norms[rows] * query_norm
            )
            top_ids, scores = _best(ids[rows], cosines, k)
            yield np.full(len(scores), query_id), top_ids, scores

    match_batches = [
        pa.record_batch(
            list(map(np.concatenate, zip(*search_batch(batch), strict=True))),
            _MATCH_SCHEMA,
        )
        for batch in queries.to_batches(max_chunksize=1024)
        if len(batch)
    ]
    # All rows for a (query_id, vec_id) pair are in this task, so local deduplication is enough.
    pairs = pa.Table.from_batches(match_batches).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    return pairs.aggregate([("score", "max")]).rename_columns({"score_max": "score"})


def _top_k_candidates(
    rows: np.ndarray, approx_scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the rows that could rank in the top ``k`` after exact scoring."""
    if len(rows) <= k:
        return rows
    return rows[approx_scores >= np.partition(approx_scores, -k)[-k] - _SCORE_TOLERANCE]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest-scoring distinct ids and their scores."""
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]

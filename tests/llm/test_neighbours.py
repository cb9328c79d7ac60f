"""Test nearest-neighbour search against brute force, and the multi-probe LSH probing order."""

from __future__ import annotations

import math

import numpy as np
import pytest

from daymart.llm.multiprobe import HashFamily, HashTables, perturbation_order
from daymart.llm.neighbours import nearest_neighbours
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def compute_recall(
    neighbours: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Validate the cosine scores and their ranking, then return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *[row for row in neighbours if row[0] == query_id], strict=True
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert np.allclose(scores, cosines[list(ids)], rtol=0, atol=1e-12)
        hits += len(set(ids) & set(np.argsort(-cosines)[:5]))
    return hits / (5 * len(query_ids))


def generate_clustered_vectors(count: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(60, 32))[rng.integers(0, 60, count)]
    return centres + spread * rng.normal(size=(count, 32))


@pytest.mark.parametrize("spread", [0.3, 30.0])
def test_recall_is_high_regardless_of_shard_and_block_size(spark, spread):
    vectors = generate_clustered_vectors(3000, spread)
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    queries = df.filter("vec_id % 10 = 0")
    result = collect_sorted_rows(nearest_neighbours(queries, df))
    assert compute_recall(result, vectors, range(0, 3000, 10)) >= 0.9
    sharded_result = collect_sorted_rows(
        nearest_neighbours(queries, df, shard_rows=600, block_rows=100)
    )
    assert compute_recall(sharded_result, vectors, range(0, 3000, 10)) >= 0.9


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    rows = [(n, [0.1, 0.7, -0.3]) for n in range(900)]
    df = embeddings(spark, rows + rows[:3] * 9)
    result = nearest_neighbours(
        df.filter("vec_id in (2, 800)"), df, k=3, shard_rows=120
    )
    assert [row[2] for row in collect_sorted_rows(result)] == [0, 1, 3, 0, 1, 2]


def test_deduplicates_ids_keeping_best_score(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [0.0, 1.0]),
        (1, [3.0, 4.0]),
        (2, [-1.0, 0.0]),
        (2, [0.0, 2.0]),
    ]
    df = embeddings(spark, rows * 2)
    result = nearest_neighbours(df.filter("vec_id = 0"), df, shard_rows=2, block_rows=1)
    assert_same_rows(result, [(0, 1, 2, 1.0), (0, 2, 1, 0.8)])


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [2.0, 0.0]),
        (1, [-1e-300, 0.0]),
        (2, [3e200, 4e200]),
        (None, [1.0, 0.0]),
    ]
    df = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    result = nearest_neighbours(df.filter("vec_id not in (1, 2) or vec_id is null"), df)
    assert_same_rows(result, [(0, 1, 2, 0.6), (0, 2, 1, -1.0)])


def test_empty_tables_return_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    one_row_df = embeddings(spark, [(1, [1.0])])
    for queries, vectors in (
        (empty_df, empty_df),
        (one_row_df, empty_df),
        (empty_df, one_row_df),
        (one_row_df, one_row_df),
    ):
        assert nearest_neighbours(queries, vectors).collect() == []


def test_probes_start_at_query_bucket_and_visit_each_adjacent_bucket_once():
    order = perturbation_order(projections=4, probes=1000)
    assert len({tuple(row) for row in order}) == len(order) == 3**4
    assert [np.flatnonzero(row).tolist() for row in order[:4]] == [[], [0], [1], [0, 1]]
    assert not (order & order[:, ::-1]).any()


def test_more_probes_add_candidates_but_stay_selective_on_clustered_data():
    vectors = generate_clustered_vectors(5000, 0.3)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    single_probe, multi_probe = (
        list(
            HashTables(HashFamily(32, 0.7, probes), unit_vectors).candidates(
                unit_vectors[:50]
            )
        )
        for probes in (1, 64)
    )
    assert all(
        set(subset) <= set(superset)
        for subset, superset in zip(single_probe, multi_probe, strict=True)
    )
    assert sum(map(len, single_probe)) < sum(map(len, multi_probe)) < 0.05 * 50 * 5000

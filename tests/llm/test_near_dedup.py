"""Test near-duplicate detection against brute force, plus odd sketches and connected components."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit

from daymart.llm import arrays
from daymart.llm.components import connected_components
from daymart.llm.grouped_links import components_within_groups
from daymart.llm.near_dedup import drop_near_duplicates, near_duplicates
from daymart.llm.odd_sketch import OddSketcher, hamming_distance
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    ascii_lower,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def find_min_reachable_nodes(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def label_components_by_min_node(components_df) -> dict[int, int]:
    members = components_df.groupBy("component").agg(collect_list("doc_id")).collect()
    return {node: min(nodes) for _, nodes in members for node in nodes}


def brute_force_near_dedup(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text or ""))
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingle_sets.items(), 2)
        if (n_shared := len(a & b))
        and 100 * n_shared >= threshold_pct * (len(a) + len(b) - n_shared)
    ]
    min_ids = find_min_reachable_nodes(shingle_sets, edges)
    return [
        (node, len(shingle_sets[node]), min_id, min_id == node)
        for node, min_id in min_ids.items()
    ]


def make_mixed_corpus() -> list[tuple]:
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\nB", "a b c", "É", "é"]
    for _ in range(25):
        base = generate_text(rng, rng.randint(40, 300))
        n_copies = rng.randint(0, 5)
        texts += [
            base,
            *[
                replace_random_words(rng, base, rng.randint(0, 5))
                for _ in range(n_copies)
            ],
        ]
    cluster_text, chain_text, long_text = (
        generate_text(rng, 150),
        generate_text(rng, 100),
        generate_text(rng, 20_000),
    )
    texts += [
        replace_random_words(rng, cluster_text, rng.randint(0, 3)) for _ in range(120)
    ]
    texts += [chain_text := replace_random_words(rng, chain_text, 1) for _ in range(40)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 200),
        replace_random_words(rng, long_text, 900),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("percent", "tile_bytes"), [(85, 4 << 20), (80, 60_000), (85, 5_000)]
)
def test_groups_match_brute_force_at_any_tile_size(spark, percent, tile_bytes):
    rows = make_mixed_corpus()
    docs = documents(spark, [*rows, *rows[20:40], (None, rows[30][1])])
    result = near_duplicates(docs, percent / 100, tile_bytes=tile_bytes)
    assert_same_rows(result.drop("n_rows"), brute_force_near_dedup(rows, percent))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    result = near_duplicates(documents(spark, rows), 0.85)
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, ""),
        (4, ""),
        (None, "a b"),
        (5, "x"),
        (5, "y"),
    ]
    expected = [(None, "a b"), (1, "a b"), (3, ""), (4, ""), (5, "y")]
    result = drop_near_duplicates(documents(spark, [*rows, (6, "x")]))
    assert_same_rows(result, [(*row, *INTERNAL_COLUMN_NAMES) for row in expected])


def test_empty_table_returns_no_groups(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shared", [850, 950])
def test_odd_sketches_estimate_high_similarities_accurately(shared):
    sketcher = OddSketcher(0.85)
    n_exclusive = (1000 - shared) // 2
    unions = arrays.random_uint64(300_000, seed=9).reshape(300, 1000)
    offsets = np.arange(301) * (shared + n_exclusive)
    left, right = (
        sketcher.minhash(sets.ravel(), offsets)
        for sets in (unions[:, :-n_exclusive], unions[:, n_exclusive:])
    )
    distances = hamming_distance(sketcher.fold(left), sketcher.fold(right))
    estimates = sketcher.similarity(distances)
    assert abs(estimates.mean() - shared / 1000) < 0.005 and estimates.std() < 0.02
    assert distances.max() <= sketcher.max_distance
    assert (sketcher.band_keys(left) == sketcher.band_keys(right)).any(axis=1).all()


def test_rejects_threshold_too_low_for_sample_count():
    with pytest.raises(ValueError, match="threshold"):
        OddSketcher(0.01)


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(-1, n) for n in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)
    ]
    result = connected_components(
        make_df(spark, "doc_id long, other long", edges), links_per_task=100
    )
    assert label_components_by_min_node(result) == find_min_reachable_nodes(
        set().union(*edges), edges
    )


def test_finds_all_edges_in_sparse_group_spanning_many_tiles(spark):
    def make_content_matcher(table):
        contents = table["content"].to_numpy()
        return lambda row, candidates: candidates[contents[candidates] == contents[row]]

    ids = spark.range(200).toDF("doc_id")
    result = components_within_groups(
        ids.withColumns({"group": lit(0), "weight": lit(1)}),
        ids.withColumn("content", col("doc_id") % 100),
        make_content_matcher,
        tile_weight=20,
    )
    assert label_components_by_min_node(result) == {n: n % 100 for n in range(200)}

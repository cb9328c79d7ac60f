"""Test best-fit bin packing against an exhaustive bin search and check its output invariants."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from daymart.llm import queries
from daymart.llm.packing import OpenBins, pack_documents
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_clashing_columns,
    write_tables,
)


def sizes(spark, rows):
    schema = "doc_id long, n_tokens long, source string, cluster long"
    return with_clashing_columns(make_df(spark, schema, rows))


@pytest.mark.parametrize("capacity", [1, 2, 63, 64, 100])
def test_places_each_chunk_in_best_fit_compatible_bin(capacity):
    rng = random.Random(capacity)
    bins = OpenBins(capacity)
    free_space = []
    bitmaps = []
    for _ in range(1500):
        size = min(rng.randint(1, capacity), rng.randint(1, capacity))
        bitmap = rng.choice([0, 1, 1, 1, 2, 4, 8]) | rng.choice([0, 0, 16, 32])
        candidates = [
            n
            for n, free in enumerate(free_space)
            if free >= size and not bitmaps[n] & bitmap
        ]
        bin_id, offset = bins.place(size, bitmap)
        if candidates:
            assert bin_id in candidates and free_space[bin_id] == min(
                free_space[n] for n in candidates
            )
        else:
            assert bin_id == len(free_space)
            free_space.append(capacity)
            bitmaps.append(0)
        assert offset == capacity - free_space[bin_id]
        free_space[bin_id] -= size
        bitmaps[bin_id] |= bitmap


def test_best_fit_skips_conflicting_bins(spark):
    rows = [
        (1, 8, "a", 1),
        (2, 7, "b", 2),
        (3, 5, "c", 3),
        (4, 2, "a", 2),
        (5, 2, None, None),
    ]
    packed = pack_documents(sizes(spark, rows), capacity=10)
    assert collect_sorted_rows(packed, "doc_id", "bin_id", "bin_offset") == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 2, 0),
        (4, 2, 5),
        (5, 0, 8),
    ]


def test_all_tokens_are_placed_once_without_conflict_under_any_partitioning(spark):
    rng = random.Random(10)
    sources = ["hot"] * 10 + [f"s{n}" for n in range(19)] + [None]
    rows = [
        (
            n,
            int(rng.lognormvariate(4, 1)) + 1,
            rng.choice(sources),
            rng.choice([n, n, n % 7, None]),
        )
        for n in range(3000)
    ]
    rows += [
        rows[0],
        (None, 5, "hot", 1),
        (-1, 100_000, "hot", 1),
        (-2, 256, None, None),
    ]
    packed = pack_documents(sizes(spark, rows), capacity=128, docs_per_shard=1000)
    packed_repartitioned = pack_documents(
        sizes(spark, rows[::-1]).repartition(7), 128, 1000
    )
    assert collect_sorted_rows(packed) == collect_sorted_rows(packed_repartitioned)

    chunks, bins = packed.collect(), defaultdict(list)
    assert Counter(
        (chunk.doc_id, chunk.doc_offset, chunk.n_tokens) for chunk in chunks
    ) == Counter(
        (doc_id, offset, min(size - offset, 128))
        for doc_id, size, *_ in rows
        for offset in range(0, size, 128)
    )
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        bin_chunks = bins[chunk.bin_id]
        assert (
            chunk.bin_offset
            == sum(other.n_tokens for other in bin_chunks)
            <= 128 - chunk.n_tokens
        )
        for key in ("source", "cluster"):
            assert chunk[key] is None or all(
                other[key] != chunk[key] for other in bin_chunks
            )
        bin_chunks.append(chunk)
    assert sum(row[1] for row in rows) / (128 * len(bins)) > 0.9


def test_near_duplicates_from_different_sources_get_separate_sequences(spark, tmp_path):
    rng = random.Random(11)
    text = generate_text(rng, 120)
    duplicates = [
        (1, text),
        (2, replace_random_words(rng, text, 1)),
        (None, replace_random_words(rng, text, 1)),
        (None, text),
    ]
    texts = [*duplicates, (5, generate_text(rng, 20)), (6, " "), (7, " "), (8, None)]
    rows = [(doc_id, text, "xx", f"s{n}", 0) for n, (doc_id, text) in enumerate(texts)]
    packed = queries.packed_sequences(spark, write_tables(tmp_path, documents=rows))
    bins = [bin_id for _, bin_id in collect_sorted_rows(packed, "source", "bin_id")]
    assert len(bins) == len(rows) and len(set(bins[:4])) == 4
    assert bins[4] in bins[:4] and bins[5] != bins[6] and bins[7] is None


def test_documents_without_tokens_get_no_bin(spark):
    packed = pack_documents(
        sizes(spark, [(1, 0, "a", 1), (2, None, "a", 1), (3, -4, None, None)])
    )
    assert collect_sorted_rows(packed, "doc_id", "n_tokens", "bin_id") == [
        (n, 0, None) for n in (1, 2, 3)
    ]
    assert pack_documents(sizes(spark, [])).collect() == []

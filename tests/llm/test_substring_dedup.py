"""Test substring deduplication against a Python reference, and its sketch against exact counts."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from daymart.llm import substring_dedup
from daymart.llm.substring_dedup import dedup_substrings
from daymart.llm.tables import read_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def brute_force_substring_dedup(rows: list[tuple], width: int = 13) -> list[tuple]:
    def extract_windows(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    def get_rank(doc_id: int | None) -> float:
        return float("inf") if doc_id is None else doc_id

    min_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: get_rank(row[0])):
        for window in extract_windows(text):
            min_rank.setdefault(window, get_rank(doc_id))
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, window in enumerate(extract_windows(text))
            if min_rank[window] < get_rank(doc_id)
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected.append(
            (
                doc_id,
                deduped_text,
                len(words),
                len(removed_indices),
                [(span[0], len(span)) for span in spans],
            )
        )
    return expected


def test_removes_only_exact_13_grams_seen_in_earlier_documents(spark):
    passage = " ".join(f"w{n}" for n in range(13))
    rows = [
        (1, f"{passage} {passage}"),
        (2, "a\t" + passage.replace(" ", "\n ") + " b"),
        (3, passage[:-4]),
        (4, passage.upper()),
    ]
    assert collect_sorted_rows(
        dedup_substrings(documents(spark, rows)), "doc_id", "text", "removed"
    ) == [
        (1, f"{passage} {passage}", []),
        (2, "a b", [(1, 13)]),
        (3, passage[:-4], []),
        (4, passage.upper(), []),
    ]


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 9_000, "shard_bytes": 40_000}])
def test_random_and_edge_case_rows_match_brute_force(spark, sizes):
    rng = random.Random(2)
    pool = [generate_text(rng, rng.randint(5, 60)) for _ in range(120)]
    rows = [
        (n, "\n".join([*rng.choices(pool, k=3), generate_text(rng, 20)]))
        for n in range(-50, 100)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 300),
        *rows[:10],
        (7, pool[0]),
        (None, " ".join(pool[:9])),
    ]
    rows += [(n, "la " * 40 + pool[1]) for n in range(400, 480)]
    rows += [(2**62, f"{generate_text(rng, 40_000)} {' '.join(pool)}")]
    assert_same_rows(
        dedup_substrings(documents(spark, rows), **sizes),
        brute_force_substring_dedup(rows),
    )


def test_removes_nothing_when_no_document_has_a_full_window(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []
    rows = list(enumerate(EDGE_CASE_TEXTS))
    assert_same_rows(
        dedup_substrings(documents(spark, rows), block_bytes=20),
        brute_force_substring_dedup(rows),
    )


def test_merged_sketches_flag_all_duplicates_with_few_false_positives():
    rng = random.Random(3)
    shared_text = generate_text(rng, 512)
    blocks = [
        substring_dedup._Windows(
            pa.table(
                {
                    "block": [n],
                    "doc_id": [n],
                    "text": [f"{shared_text} {n} {generate_text(rng, 30000)}"],
                }
            ),
            width=13,
            shards=1,
        )
        for n in range(2)
    ]
    merged = substring_dedup._merge_sketches(
        pa.concat_tables(block.sketch() for block in blocks)
    )
    is_candidate = blocks[0]._flags(merged[:1])
    is_duplicate = np.isin(blocks[0].high, blocks[1].high)
    assert is_duplicate.sum() == 500 and is_candidate[is_duplicate].all()
    assert is_candidate[~is_duplicate].mean() < 0.01


def test_fingerprints_colliding_in_one_half_are_grouped_separately():
    order, run_offsets = substring_dedup._sorted_runs(
        np.array([5, 5, 5, 1]), np.array([2, 3, 2, 9])
    )
    assert [set(run) for run in np.split(order, run_offsets[1:-1])] == [
        {3},
        {0, 2},
        {1},
    ]


def test_all_three_passes_share_one_shuffle_exchange(spark, data_root, capsys):
    result = dedup_substrings(
        read_table(spark, str(data_root / "sf0.001"), "documents")
    )
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)

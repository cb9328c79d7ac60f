"""Test benchmark decontamination against brute-force containment of all document-item pairs."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import regex

from daymart.llm import decontamination
from daymart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)

QUESTION = (
    "Which of these seven rivers flows north through the old town of Ash in spring?"
)


def benchmark(spark, rows):
    return with_clashing_columns(make_df(spark, "item_id long, text string", rows))


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def runs(text: str | None) -> set[tuple]:
    return set().union(*(shingles(text, width) for width in range(1, 6)))


def brute_force_overlaps(rows, items) -> list[tuple]:
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    return [
        (doc_id, item_id, n_shared, len(item_shingles), n_shared / len(item_shingles))
        for doc_id, doc_ngrams in [(doc_id, runs(text)) for doc_id, text in rows]
        for item_id, item_shingles in shingled_items
        if (n_shared := len(item_shingles & doc_ngrams))
        and 2 * n_shared >= len(item_shingles)
    ]


def test_random_and_edge_case_rows_match_brute_force(spark):
    rng = random.Random(6)
    sizes = [5, 6, 9, 14, 20, 37, 59, 130, 600] * 3
    texts = [generate_text(rng, size) for size in sizes]
    items = [*enumerate(texts), *enumerate(EDGE_CASE_TEXTS, 100)]
    rows = [
        (
            n,
            f"{generate_text(rng, 80)} {replace_random_words(rng, text, rng.randint(0, size // 5))} {generate_text(rng, 9)}",
        )
        for n, (text, size) in enumerate(list(zip(texts, sizes, strict=True)) * 6)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (600, f"{generate_text(rng, 60_000)} {texts[3]}"),
    ]
    expected = brute_force_overlaps(rows, items)
    docs = documents(spark, [*rows, *rows[:30], (None, texts[4])])
    assert_same_rows(find_contamination(docs, benchmark(spark, items * 2)), expected)
    assert 60 < len(expected) < len(rows)


def test_common_shingles_count_toward_containment_at_any_proportion(spark):
    rng = random.Random(8)
    prefix = generate_text(rng, 40)
    sizes = [0, 1, 5, 35, 36, 37, 60, 400] * 3
    items = [
        (n, f"{prefix} {generate_text(rng, size)}") for n, size in enumerate(sizes)
    ]
    rows = [
        (n, replace_random_words(rng, text, rng.randint(0, 14)))
        for n, (_, text) in enumerate(items * 3)
    ]
    for n, (_, text) in enumerate(items):
        min_words = math.ceil(len(shingles(text)) / 2) + 4
        rows += [
            (100 + 2 * n + delta, " ".join(text.split()[: min_words - delta]))
            for delta in (0, 1)
        ]
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(result, brute_force_overlaps(rows, items))


def test_phrase_common_to_all_items_and_documents_yields_no_candidates(
    spark, monkeypatch
):
    def spy_shared_shingles(docs, item_shingles, candidates, shingles):
        candidate_ids.extend(collect_sorted_rows(candidates, "doc_id"))
        return shared_shingles(docs, item_shingles, candidates, shingles)

    candidate_ids = []
    shared_shingles = decontamination._shared_shingles
    monkeypatch.setattr(decontamination, "_shared_shingles", spy_shared_shingles)
    rng = random.Random(9)
    items = [(n, f"{QUESTION} item{n} {generate_text(rng, 25)}") for n in range(200)]
    rows = [
        *((n, f"{QUESTION} {generate_text(rng, 50)}") for n in range(300)),
        (300, items[7][1]),
    ]
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted_rows(result, "doc_id", "item_id", "containment") == [
        (300, 7, 1.0)
    ]
    assert candidate_ids == [(300,)]


def test_ignores_case_and_punctuation_and_does_not_flag_short_overlap(spark):
    reformatted = "Quiz:" + QUESTION.upper().replace(" ", " -\n")
    clean = "Which of these seven rivers is it?"
    rows = [
        (1, reformatted),
        (4, f"{clean} Yes."),
        (2, clean),
        (3, None),
        (None, QUESTION),
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, [(None, QUESTION), (8, "yes")])
    assert collect_sorted_rows(flag_contaminated(docs, items)) == [
        (None, False, 0, 0.0),
        (1, True, 1, 1.0),
        (2, False, 0, 0.0),
        (3, False, 0, 0.0),
        (4, True, 1, 1.0),
    ]
    assert_same_rows(
        drop_contaminated(docs, items),
        [(*row, *INTERNAL_COLUMN_NAMES) for row in rows[2:]],
    )


def test_items_shorter_than_a_shingle_are_found_inside_longer_documents(spark):
    short_items = ["Ouse", "River Ash", "old town bridge", "north by the mill"]
    templates = ["{}", "a {}", "{} a b c d e", "a b c, {}; d e", "a b c d e {}"]
    quotes = [
        (n, template.format(text))
        for n, text in enumerate(short_items)
        for template in templates
    ]
    texts = [
        *(text for _, text in quotes),
        "the ash river by the old town house",
        "north by the",
    ]
    items = benchmark(spark, list(enumerate([*short_items, QUESTION])))
    result = find_contamination(documents(spark, list(enumerate(texts))), items)
    assert collect_sorted_rows(result) == [
        (n, item_id, 1, 1, 1.0) for n, (item_id, _) in enumerate(quotes)
    ]


def test_flags_13_gram_overlap_at_any_item_offset(spark):
    words = [f"word{n}" for n in range(60)]
    quotes = [words[i : i + 13] for i in range(48)]
    clean = [words[:12], words[48:], [*words[:9], "and", *words[5:13]], ["0"] * 12]
    rows = [
        (n, f"See: {' '.join(part).upper()}. End")
        for n, part in enumerate(quotes + clean)
    ]
    zeros = f"{'0 ' * 13} {generate_text(random.Random(2), 40)}"
    docs = documents(spark, rows)
    items = benchmark(spark, [(None, " ".join(words)), (2, zeros)])
    assert collect_sorted_rows(flag_contaminated(docs, items)) == [
        (n, True, 1, 9 / 56) if n < len(quotes) else (n, False, 0, 0.0) for n, _ in rows
    ]


def test_shared_passage_matches_all_items_but_drop_verifies_one_candidate(
    spark, monkeypatch
):
    def spy_shared_shingles(docs, item_shingles, candidates, shingles):
        candidate_ids.extend(collect_sorted_rows(candidates, "doc_id"))
        return shared_shingles(docs, item_shingles, candidates, shingles)

    rng = random.Random(3)
    items = benchmark(
        spark, [(n, f"{QUESTION} item{n} {generate_text(rng, 25)}") for n in range(40)]
    )
    docs = documents(spark, [(1, f"Now: {QUESTION} The Ouse."), (2, "Nothing here.")])
    assert collect_sorted_rows(flag_contaminated(docs, items)) == [
        (1, True, 40, 11 / 37),
        (2, False, 0, 0.0),
    ]
    candidate_ids = []
    shared_shingles = decontamination._shared_shingles
    monkeypatch.setattr(decontamination, "_shared_shingles", spy_shared_shingles)
    assert collect_sorted_rows(drop_contaminated(docs, items), "doc_id") == [(2,)]
    assert candidate_ids == [(1,)]


def test_shuffle_joins_find_same_matches_without_python_udfs(
    spark, monkeypatch, capsys, nothing_is_small
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    materialize = decontamination.materialize
    monkeypatch.setattr(decontamination, "materialize", explain_and_materialize)
    monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df: df)
    docs = documents(spark, [(1, f"Now: {QUESTION} The Ouse."), (2, "Nothing here.")])
    result = explain_and_materialize(
        find_contamination(docs, benchmark(spark, [(7, QUESTION)]))
    )
    assert collect_sorted_rows(result, "doc_id", "item_id") == [(1, 7)]
    assert not regex.search(
        "Python|Pandas|Arrow|Cartesian|Broadcast", capsys.readouterr().out
    )


def test_empty_tables_return_no_matches(spark):
    single_row = [(1, QUESTION)]
    for rows, items in (([], single_row), (single_row, [])):
        assert (
            find_contamination(
                documents(spark, rows), benchmark(spark, items)
            ).collect()
            == []
        )


def test_sample_count_bounds_miss_probability_for_all_sizes_in_partition():
    for threshold in (Fraction(1, 2), Fraction(4, 5), Fraction(1)):
        for size in range(1, 600):
            upper_bound = 1 << (size - 1).bit_length()
            n_samples = min(
                decontamination.samples_needed(upper_bound, threshold, 1e-6), size
            )
            n_missing = size - math.ceil(threshold * size)
            assert math.comb(n_missing, n_samples) / math.comb(size, n_samples) <= 1e-6
            assert n_samples <= 20

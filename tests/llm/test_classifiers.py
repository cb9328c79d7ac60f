"""Tests for the quality and toxicity classifiers: held-out accuracy, edge cases, training data."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from daymart.llm import toxicity_features
from daymart.llm.labelled import training_sample
from daymart.llm.quality import dual_coordinate_descent, fit_quality, quality_score
from daymart.llm.toxicity import fit_toxicity
from daymart.llm.toxicity_features import FEATURES, Lexicon
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Invented insults, so that the model can only learn them from the labels.
SLURS = ("zorkface", "blurgnik", "vexwit")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def labels(spark, rows):
    return make_df(spark, "doc_id long, mark int", rows)


def quality_examples(draw: random.Random) -> tuple[str, int]:
    words = generate_text(draw, draw.randint(20, 150)).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ]
    return (
        (draw.choice(low_quality_texts), 0)
        if draw.random() < 0.25
        else (" ".join(words), 1)
    )


def toxicity_examples(draw: random.Random) -> tuple[str, int]:
    words = generate_text(draw, draw.randint(20, 150)).split()
    is_toxic = draw.random() < 0.25
    for _ in range(draw.randint(1, 3) * is_toxic):
        words.insert(draw.randrange(len(words)), draw.choice(SLURS))
    return " ".join(words), int(is_toxic)


def quality_scorer(spark, docs, marks):
    score = quality_score(spark, fit_quality(docs, marks, "mark"), col("text"))
    return lambda df: df.select("doc_id", score)


def toxicity_scorer(spark, docs, marks):
    return fit_toxicity(docs, marks, "mark", n_trees=5).score


@pytest.fixture(
    scope="module",
    params=[(quality_examples, quality_scorer), (toxicity_examples, toxicity_scorer)],
    ids=["quality", "toxicity"],
)
def trained(request, spark):
    """Return examples and a fitted scorer. Held-out labels are flipped to expose data leakage."""
    generate_example, fit_scorer = request.param
    rng = random.Random(12)
    examples = [generate_example(rng) for _ in range(500)]
    rows = [(n, text) for n, (text, _) in enumerate(examples)]
    label_rows = [
        (n, 1 - label if is_held_out(n) else label)
        for n, (_, label) in enumerate(examples)
    ]
    docs = documents(
        spark, [*rows, *rows[:9], *enumerate(EDGE_CASE_TEXTS, 600), (None, "x")]
    )
    edge_case_labels = [(600, 0), (601, 0), (602, None), (None, 1), (603, 7)]
    return examples, fit_scorer(
        spark, docs, labels(spark, label_rows + edge_case_labels)
    )


def test_classifies_held_out_documents_accurately(spark, trained):
    examples, score = trained
    held_out = [(n, text) for n, (text, _) in enumerate(examples) if is_held_out(n)]
    scores = score(documents(spark, held_out)).collect()
    assert np.mean([(value >= 0.5) == examples[n][1] for n, value in scores]) >= 0.95


def test_edge_case_scores_are_probabilities_that_depend_only_on_text(spark, trained):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 200_000)]
    rows = [*enumerate(texts), *enumerate(texts, 100), (0, None), (None, "")]
    scored_rows = trained[1](documents(spark, rows)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert all(scores[n] == pytest.approx(scores[n + 100]) for n in range(len(texts)))
    assert scores[0] == scores[1] == scores[None]
    assert trained[1](documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("scorer", "unknown"), [(quality_scorer, 0.5), (toxicity_scorer, 0.1)]
)
def test_predicts_base_rate_when_a_class_is_missing(spark, scorer, unknown):
    docs = documents(spark, [(n, f"text {n}") for n in range(20)])
    untrained_scorer = scorer(spark, documents(spark, []), labels(spark, []))
    assert {value for _, value in untrained_scorer(docs).collect()} == {unknown}
    single_class_scorer = scorer(
        spark, docs, labels(spark, [(n, 1) for n in range(20)])
    )
    [value] = {value for _, value in single_class_scorer(docs).collect()}
    assert 0.9 < value < 1


def test_training_sample_respects_limits_and_excludes_ineligible_documents(spark):
    docs = documents(spark, [(n, "x" * 10) for n in range(100)] * 2)
    train_ids = [n for n in range(100) if not is_held_out(n)]
    labels_df = labels(spark, [(n, 1) for n in range(100)] * 2 + [(train_ids[0], 0)])

    def sample_ids(max_rows: int, max_bytes: int) -> list[int]:
        return [
            n
            for (n,) in collect_sorted_rows(
                training_sample(docs, labels_df, "mark", max_rows, max_bytes), "doc_id"
            )
        ]

    assert sample_ids(1000, 10**6) == train_ids[1:]
    assert (
        sample_ids(7, 10**6) == sample_ids(1000, 79) and len(sample_ids(1000, 79)) == 7
    )


def test_dual_coordinate_descent_finds_maximum_margin():
    vectors = [(np.array([0]), np.array([x], np.float32)) for x in (-3, -0.5, 0.5, 2)]
    signs = np.array([-1, -1, 1, 1])
    weights, bias = dual_coordinate_descent(
        vectors, signs, 1, 100, tolerance=1e-5, max_epochs=500
    )
    assert (weights[0], bias) == pytest.approx((2, 0), abs=1e-3)


def test_toxicity_features_match_hand_computed_values():
    # Synthetic abusive sentences, written for this test.
    texts = pa.array(["YOU 1d1ot, sooo dumb!", "moron", "you are kind", None])
    empty = np.empty(0, np.int64)
    feature_matrix = toxicity_features.features(
        texts, Lexicon(empty, empty, empty, 0.1)
    )
    actual = dict(zip(FEATURES, feature_matrix.T.tolist(), strict=True))
    assert actual["insult_density"] == [0.5, 1, 0, 0]
    assert actual["second_person_closeness"] == [1, 0, 0, 0]
    assert actual["aimed_density"] == [0.5, 0, 0, 0]
    assert actual["obfuscation_rate"] == actual["stretching_rate"] == [0.25, 0, 0, 0]
    assert (
        actual["capital_rate"][0] == 3 / 22 and actual["punctuation_rate"][0] == 2 / 22
    )


def test_lexicon_uses_leave_one_out_counts_for_training_documents():
    lexicon = Lexicon(np.array([5]), np.array([1]), np.array([0]), toxic_share=0.1)
    terms = np.array([4, 5], np.uint64)
    assert lexicon.hits(terms, None)[1].tolist() == pytest.approx([1 / 3])
    assert lexicon.hits(terms, np.array([1, 1]))[1].tolist() == [0]

"""Test corpus queries on the sample tables against reference SQL, brute force or labels."""

from __future__ import annotations

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from daymart.llm import queries
from daymart.llm.statements import read_sql
from daymart.llm.tables import SCHEMAS, read_table
from daymart.llm.tokens import default_tokenizer
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.llm.test_neighbours import compute_recall


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return sorted(zip(*table.to_pydict().values(), strict=True))


@pytest.fixture(scope="module")
def texts(sample) -> list[tuple]:
    return read_table_rows(sample, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts
    }


@pytest.mark.parametrize(
    "name", ["url_verdicts", "deduplicated_lines", "deduplicated_passages"]
)
def test_corpus_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = conn.sql(read_sql(name))
        result = getattr(queries, name)(spark, sample)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_near_duplicate_groups_match_brute_force(spark, sample, texts):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample), brute_force_near_dedup(texts, 85)
    )


def test_stored_token_ids_match_tokenizer_output(spark, sample, token_ids):
    starts = np.cumsum([0, *map(len, token_ids.values())]).tolist()
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(token_ids.items(), starts, strict=False)
    ]
    assert_same_rows(queries.stored_token_ids(spark, sample), expected)


def test_packed_sequences_contain_all_tokens_with_little_padding(
    spark, sample, token_ids
):
    packed = queries.packed_sequences(spark, sample)
    tokens_per_doc = collect_sorted_rows(packed.groupBy("doc_id").sum("n_tokens"))
    assert tokens_per_doc == [(doc_id, len(ids)) for doc_id, ids in token_ids.items()]
    tokens_per_bin = [
        n_tokens for _, n_tokens in packed.groupBy("bin_id").sum("n_tokens").collect()
    ]
    assert max(tokens_per_bin) == 2048 and np.mean(tokens_per_bin) > 0.97 * 2048


def test_similar_embeddings_meet_recall_target(spark, sample):
    vectors = np.array(
        [row[1] for row in read_table_rows(sample, "embeddings", "vec_id", "embedding")]
    )
    result = collect_sorted_rows(queries.similar_embeddings(spark, sample))
    assert compute_recall(result, vectors, range(0, len(vectors), 50)) >= 0.9


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample, texts):
    items = [text for (text,) in read_table_rows(sample, "benchmark", "text")]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    result = queries.benchmark_contamination(spark, sample)
    assert collect_sorted_rows(result, "doc_id", "contaminated") == expected
    assert any(is_contaminated for _, is_contaminated in expected)


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_data(
    spark, data_root, query, label, least
):
    data_dir = str(data_root / "sf0.1")
    predictions = query(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions.filter("held_out").groupBy(label).avg("predicted").collect()
    )
    assert positive_rates[1] >= least and 1 - positive_rates[0] >= least

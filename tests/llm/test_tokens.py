"""Test the encoder against `tokenizers`, and round trips of addressable codes and the token store."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from daymart.llm import addressable_codes
from daymart.llm.addressable_codes import Codes
from daymart.llm.token_store import TokenStore
from daymart.llm.tokens import Encoder, default_tokenizer
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\r\n", "\x85", " ", " ", " ", "　", "\x1c", "\x00"),
    *(
        "the",
        "É",
        "'s",
        "'",
        "ll",
        "42",
        "!?",
        "—",
        "🙂",
        "語",
        "\x7f",
        "<|endoftext|>",
        "<|",
    ),
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(
        Path(default_tokenizer()).read_text(encoding="utf-8"), memory_bytes=20_000
    )


def encode_texts(encoder: Encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.token_bytes is not None
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    path = Path(default_tokenizer()).with_name("word_bpe_49k.json")
    fallback_encoder = Encoder(path.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        fallback_encoder.token_bytes is None
        and encode_texts(fallback_encoder, EDGE_CASE_TEXTS) == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 2**32 - 1),
        max_size=600,
    )
)
def test_codes_round_trip_arbitrary_values(values):
    codes = Codes(addressable_codes.encode(np.array(values, np.uint32)))
    assert codes.slice(0, codes.count).tolist() == values


def test_skewed_values_compress_into_multiple_levels_with_random_access():
    rng = np.random.default_rng(8)
    values = np.minimum(rng.zipf(1.3, 1_200_000), 50_000).astype(np.uint32)
    encoded = addressable_codes.encode(values)
    codes = Codes(encoded)
    positions = rng.integers(0, len(values), 5_000)
    assert (
        len(codes.levels) > 2 and len(encoded) < 0.6 * values.astype(np.uint16).nbytes
    )
    assert np.array_equal(codes.take(positions), values[positions])
    assert np.array_equal(codes.slice(77, 1_100_001), values[77:1_100_001])
    with pytest.raises(IndexError):
        codes.take(np.array([len(values)]))


def test_store_round_trips_documents_in_order_and_supports_random_access(
    spark, tmp_path, plain_ids
):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, rng.randint(1, 200)) for _ in range(150)],
        "1 a" * 600_000,
    ]
    rows = sorted(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))
    rows = [(None, "no id"), rows[0], *rows]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, rows), default_tokenizer(), end_id=2, file_text_bytes=6_000
    )
    (tmp_path / "segments" / "left-by-a-lost-task.dac").write_bytes(b"made-up debris")

    expected, all_tokens = [], []
    for doc_id, text in rows:
        ids = [*plain_ids(text), 2]
        expected.append((doc_id, len(all_tokens), len(ids), ids))
        all_tokens += ids
    assert collect_sorted_rows(store.documents()) == expected
    assert store.files().count() > 10

    positions = {0, len(all_tokens) - 1, *rng.sample(range(len(all_tokens)), 300)}
    positions_df = make_df(
        spark,
        "position long",
        [(n,) for n in (*positions, 0, -1, None, len(all_tokens))],
    )
    assert collect_sorted_rows(store.tokens_at(positions_df)) == [
        (n, all_tokens[n]) for n in sorted(positions)
    ]


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), default_tokenizer(), end_id=2)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, [(1, "late")]), default_tokenizer(), end_id=2)
    assert store.documents().collect() == []

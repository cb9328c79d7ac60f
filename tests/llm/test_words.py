"""Test vectorised tokenisation and shingling against a pure-Python reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daymart.llm import arrays
from daymart.llm.words import Words, shingle_sets
from tests.llm.corpus import ascii_lower, split_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\x00",
    " ",
    "\n",
    "\x0b",
    " ",
    "abcdefgh",
    "z" * 47,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected_words, hashes, strict=True)))
        == len(set(expected_words))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_set_sizes_match_reference(texts):
    word_lists = [split_words(ascii_lower(text or "")) for text in texts]
    expected_sets = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} - {()}
        for words in word_lists
    ]
    hashes, offsets = shingle_sets(Words.split(pa.array(texts, pa.string())).lower(), 3)
    assert np.diff(offsets).tolist() == list(map(len, expected_sets))
    assert len(set(hashes.tolist())) == len(set().union(*expected_sets))


def test_text_slices_cover_all_rows_and_split_on_row_boundaries():
    texts = pa.array(["a" * 5000, None, "b", "c" * 900, "d"])
    assert list(arrays.text_slices(texts, 1000)) == [
        slice(0, 1),
        slice(1, 4),
        slice(4, 5),
    ]
    assert list(arrays.text_slices(texts[:0])) == []

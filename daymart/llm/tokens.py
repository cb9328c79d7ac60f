"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, models, pre_tokenizers

from daymart.llm import arrays
from daymart.llm.word_memory import WordCache
from daymart.llm.words import to_utf8_buffer
from daymart.session import register_package_pickle_by_value

# Bytes of text per encoding batch. Larger batches benefit more from repeated words.
ENCODE_BYTES = 20 << 20
# Token counting often shares executors with other work and gains little from large batches.
_COUNT_BYTES = 7 << 20

_WORDS_PER_STRING = 256

# Bytes that start a character guaranteed not to be whitespace. The four excluded UTF-8 lead bytes
# can also start U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
_VISIBLE_BYTE_MASK = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast a local tokenizer file, whose size is bounded by its vocabulary.

    Returns a function that tasks call to get their worker's encoder. Workers reuse broadcast values
    across tasks, so the encoder cached there is built once and keeps populating its word cache.
    """
    broadcast = spark.sparkContext.broadcast(
        {"file": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["file"])
        return broadcast.value["encoder"]

    return get_encoder


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Count the tokens in ``text`` using a local tokenizer file. Returns 0 for null text."""
    register_package_pickle_by_value()
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in arrays.text_slices(texts, _COUNT_BYTES):
                yield pa.array(np.diff(get_encoder().encode(texts[row_slice])[1]))
        arrays.release_memory()

    return arrow_udf(count_tokens, "long")(text)


class Encoder:
    """Batch encoder that matches the tokenizer's full-text output, without adding special tokens.

    Byte-level BPE never merges across the space before a word, so each distinct word is encoded
    only once, which is several times faster. Other tokenizers fall back to encoding full texts.
    Encoded words are cached across calls, up to ``memory_bytes``.
    """

    def __init__(self, tokenizer_json: str, memory_bytes: int = 48 << 20) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _token_bytes(self.tokenizer)
        if self.token_bytes is not None:
            self._memory = WordCache(memory_bytes, len(self.token_bytes) - 1)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets. Null text produces no tokens."""
        data, text_offsets = to_utf8_buffer(texts)
        if self.token_bytes is None:
            return self._ask(data, text_offsets)
        is_boundary = np.append(_word_starts(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.to_strings(data, word_offsets).dictionary_encode()
        ids_by_word = self._memory.ids_of(words.dictionary, self._encode_words)
        ids, id_offsets = arrays.from_lists(ids_by_word.take(words.indices))
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words, then split the token IDs back into words by byte offset."""
        data, word_offsets = to_utf8_buffer(words)
        joins_previous = _word_starts(data)[word_offsets[:-1]] & (
            np.diff(word_offsets) > 1
        )
        joins_previous[::_WORDS_PER_STRING] = False
        ids, _ = self._ask(data, word_offsets[np.append(~joins_previous, True)])
        token_offsets = arrays.lengths_to_offsets(self.token_bytes[ids])
        return arrays.to_lists(ids, np.searchsorted(token_offsets, word_offsets))

    def _ask(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.empty(0, np.uint32)]
        for start, end in pairwise(offsets.tolist()):
            text = data[start:end].decode(errors="replace")
            [encoding] = self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            parts.append(np.array(encoding.ids, np.uint32))
        return np.concatenate(parts), np.cumsum([len(part) for part in parts])


def _word_starts(data: bytes) -> np.ndarray:
    """Return a mask of the space bytes that immediately precede a visible character."""
    is_start = np.frombuffer(data, np.uint8) == ord(" ")
    is_start[:-1] &= np.frombuffer(data.translate(_VISIBLE_BYTE_MASK), bool)[1:]
    is_start[-1:] = False
    return is_start


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return byte lengths by token ID, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and all(
            token.content.isascii()
            and " " not in token.content
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths

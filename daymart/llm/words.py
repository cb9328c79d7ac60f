"""Vectorized word splitting and hashing of words and word n-grams over UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daymart.llm.arrays import (
    distinct_per_row,
    splitmix64,
    lengths_to_offsets,
    random_uint64,
    concat_ranges,
)

WHITESPACE = " \t\n\x0b\x0c\r"

# Words up to this length are hashed in vectorized 8-byte blocks; longer ones individually.
_LONG_WORD = 48
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def to_utf8_buffer(
    texts: pa.Array | pa.ChunkedArray, suffix: str = ""
) -> tuple[bytes, np.ndarray]:
    """Return the bytes and offsets of all texts with ``suffix`` appended. Nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    joined = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), suffix, ""
    )
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return (
        joined.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def ascii_mask(data: bytes, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    table = bytearray(256)
    for code in characters.encode("ascii"):
        table[code] = 1
    return np.frombuffer(data.translate(table), bool)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in ``data``. ``offsets[i:i + 2]`` bounds the words of text ``i``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, separators: str = WHITESPACE
    ) -> Words:
        """Split texts into non-empty words on spaces and any character in ``separators``."""
        data, text_offsets = to_utf8_buffer(texts, " ")
        boundaries = np.flatnonzero(
            np.diff(ascii_mask(data, separators + " "), prepend=True)
        )
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def translate(self, table: bytes) -> Words:
        """Return the words with each byte mapped through the translation table."""
        return Words(
            self.data.translate(table), self.starts, self.lengths, self.offsets
        )

    def lower(self) -> Words:
        """Return the words with ASCII letters lowercased."""
        return self.translate(bytes(range(256)).lower())

    def stems(self, max_bytes: int) -> Words:
        """Return the words truncated to ``max_bytes`` bytes each."""
        return Words(
            self.data, self.starts, np.minimum(self.lengths, max_bytes), self.offsets
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def read_block(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            num_bytes = np.minimum(self.lengths[word_indices] - offset, 8)
            return (
                blocks[self.starts[word_indices] + offset] & _LOW_BYTE_MASKS[num_bytes]
            )

        length_salts = random_uint64(_LONG_WORD + 1, seed)[
            np.minimum(self.lengths, _LONG_WORD)
        ]
        hashes = splitmix64(length_salts ^ read_block(slice(None), 0))
        remaining = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            hashes[remaining] = splitmix64(
                hashes[remaining] ^ read_block(remaining, offset)
            )
            remaining = remaining[self.lengths[remaining] > offset + 8]
        for word_index in remaining:
            start = self.starts[word_index]
            word_bytes = self.data[start : start + self.lengths[word_index]]
            hashes[word_index] = xxhash.xxh3_64_intdigest(word_bytes, seed)
        return hashes


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each ``width``-word window within a text, and per-text offsets."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], window_counts), lengths_to_offsets(window_counts)


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of the ``width``-word window at each start index."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:num_windows].copy()
    for step in range(1, width):
        combined ^= combined >> 29
        combined *= 0x9E3779B97F4A7C15
        combined += word_hashes[step : step + num_windows]
    return splitmix64(combined[starts])


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct ``width``-word shingles, and their offsets.

    A text with fewer than ``width`` words forms a single shingle. A text without words has none.
    """
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    starts, offsets = window_starts(lengths_to_offsets(word_counts + padding), width)
    return distinct_per_row(window_hashes(padded_hashes, starts, width), offsets)

"""A fixed-size cache mapping words to token IDs, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daymart.llm import arrays
from daymart.llm.words import Words, to_utf8_buffer


class WordCache:
    """Cache token IDs per word, without eviction, in buffers totaling ``size`` bytes.

    The buffers are never copied or rehashed, so lookup cost depends only on the requested words.
    Each word has two candidate hash table slots, and a cache hit requires an exact string match.
    Words that do not fit are re-encoded on every lookup, with the same result.
    """

    def __init__(self, size: int, max_token_id: int) -> None:
        id_type = np.min_scalar_type(max_token_id)
        self._slots = np.zeros(size // 16 + 1, np.int32)
        self._spellings = np.empty(size // 4, np.uint8)
        self._ids = np.empty(size // 4 // id_type.itemsize, id_type)
        self._spelling_offsets, self._id_offsets = np.zeros(
            (2, size // 32 + 2), np.int32
        )
        # Entry 0 is an empty-string sentinel that all free slots point to.
        self._count = 1

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token IDs for distinct ``words``, calling ``encode`` for cache misses."""
        slots = self._slots_of(words)
        entries = self._find(words, slots)
        cached_ids = arrays.to_lists(
            self._ids, self._id_offsets[: self._count + 1]
        ).take(entries)
        miss_indices = np.flatnonzero(entries == 0)
        new_words = words.take(miss_indices)
        new_ids = encode(new_words)
        self._add(new_words, new_ids, slots[:, miss_indices])
        result_indices = np.arange(len(words))
        result_indices[miss_indices] = len(words) + np.arange(len(miss_indices))
        return pa.concat_arrays([cached_ids.cast(new_ids.type), new_ids]).take(
            result_indices
        )

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffer(words)
        hashes = Words(
            data, offsets[:-1], np.diff(offsets), np.array([0, len(words)])
        ).hashes()
        return hashes.view(np.uint32).reshape(-1, 2).T % len(self._slots)

    def _find(self, words: pa.Array, slots: np.ndarray) -> np.ndarray:
        cached_words = arrays.to_strings(
            self._spellings, self._spelling_offsets[: self._count + 1]
        )
        entries = np.zeros(len(words), np.int32)
        for probe_slots in slots:
            miss_indices = np.flatnonzero(entries == 0)
            candidates = self._slots[probe_slots[miss_indices]]
            is_match = pc.equal(cached_words.take(candidates), words.take(miss_indices))
            entries[miss_indices] = candidates * is_match.to_numpy(zero_copy_only=False)
        return entries

    def _add(self, words: pa.Array, token_ids: pa.ListArray, slots: np.ndarray) -> None:
        start, end = self._count, self._count + len(words)
        (data, byte_offsets), (flat_ids, id_offsets) = to_utf8_buffer(
            words
        ), arrays.from_lists(token_ids)
        byte_offsets = byte_offsets + self._spelling_offsets[start]
        id_offsets = id_offsets + self._id_offsets[start]
        if (
            end >= len(self._id_offsets)
            or byte_offsets[-1] > len(self._spellings)
            or id_offsets[-1] > len(self._ids)
        ):
            return
        self._spellings[byte_offsets[0] : byte_offsets[-1]] = np.frombuffer(
            data, np.uint8
        )
        self._ids[id_offsets[0] : id_offsets[-1]] = flat_ids
        self._spelling_offsets[start : end + 1] = byte_offsets
        self._id_offsets[start : end + 1] = id_offsets
        target_slots = np.where(self._slots[slots[0]] == 0, slots[0], slots[1])
        is_free = self._slots[target_slots] == 0
        self._slots[target_slots[is_free]] = np.arange(start, end)[is_free]
        self._count = end

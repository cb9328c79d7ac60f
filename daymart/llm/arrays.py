"""Small NumPy and Arrow helpers for the code that runs inside tasks.

Ragged data is a flat array with ``offsets``: row ``i`` owns ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled in one go. Work arrays take some twenty times as much, and should stay in the cache.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 256


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one-to-one, with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Pseudo-random unsigned 64-bit integers that are the same on every machine."""
    return splitmix64(
        (np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) * 0x9E3779B97F4A7C15
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of ragged data, the number of its row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or flags, modulo 2 to the 64th."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it in any of the keys."""
    first = np.zeros(len(keys[0]), bool)
    first[:1] = True
    for key in keys:
        first[1:] |= key[1:] != key[:-1]
    return first


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(run_starts(*keys)), len(keys[0]))


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each row, with their offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    first = run_starts(values)
    first[offsets[offsets < len(values)]] = True
    kept = np.flatnonzero(first)
    return values[kept], np.searchsorted(kept, offsets)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Ragged data as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.StringArray:
    """Ragged UTF-8 bytes as an Arrow array of strings, without copying them."""
    bounds = pa.py_buffer(np.ascontiguousarray(offsets, np.int32))
    return pa.StringArray.from_buffers(len(offsets) - 1, bounds, pa.py_buffer(data))


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow array of lists without nulls."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow array of lists."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    return from_lists(lists)[0].reshape(len(lists), -1)


def text_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Cut rows into stretches with about ``size`` bytes of text. No text is ever cut."""
    weights = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // size).tolist()
    ):
        yield slice(start, end)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes in their column ``text``."""
    for batch in batches:
        for rows in text_slices(batch["text"], size):
            yield batch[rows]
    release_memory()


def release_memory() -> None:
    """Hand freed memory back, or a reused worker would keep its peak through all later steps."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

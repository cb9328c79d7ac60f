"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, level 1 the second chunk of values that need one, and so on. A per-level continuation
bitmap marks the values with more chunks, and a rank directory over its set bits gives a value's
index in the next level. Random access therefore reads only a few words per level, without decoding
neighbouring values.

The binary format is little-endian, and every section is padded to a multiple of eight bytes:

    number of levels                        uint64
    chunk width and count of each level     uint64, uint64
    for each level:
        chunks                              packed bits, plus eight padding bytes
        continuation bitmap                 uint64 words                  (not in the last level)
        rank before each four-word block    uint32                        (not in the last level)
        in-block rank before each word      uint8                         (not in the last level)
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daymart.llm.arrays import lengths_to_offsets

_BLOCK_WORDS = 4
_FLAG_COST = 1 + 8 / 64 + 32 / (64 * _BLOCK_WORDS)
_CHUNK_SIZE = 1 << 16


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2 ** 32 values, using the chunk widths that minimise the encoded size."""
    values = values.astype("<u4", copy=False)
    widths = optimal_level_widths(values)
    header, sections = [len(widths)], []
    for depth, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values, width) + bytes(8))
        if depth < len(widths):
            has_next_chunk = values >= 1 << width
            sections += _build_rank_bitmap(has_next_chunk)
            values = np.compress(has_next_chunk, values) >> width
    return b"".join(map(_pad_to_word, [np.array(header, "<u8").tobytes(), *sections]))


def optimal_level_widths(values: np.ndarray) -> list[int]:
    """Choose each level's chunk width by dynamic programming over the levels' start bits."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(max_bits)):
        n_values = np.count_nonzero(values >= 1 << low) if low else len(values)
        choices = [(n_values * (max_bits - low), [max_bits - low])]
        for high, (cost, widths) in best.items():
            choices.append(
                (n_values * (high - low + _FLAG_COST) + cost, [high - low, *widths])
            )
        best[low] = min(choices)
    return best[0][1]


@dataclass(frozen=True)
class _Level:
    width: int
    octets: np.ndarray
    bitmap: np.ndarray | None = None
    block_ranks: np.ndarray | None = None
    word_ranks: np.ndarray | None = None

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (self.octets[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        word_indices = indices >> 6
        preceding_bits = (self.bitmap[word_indices] & ~(-1 << (indices & 63))).view(
            np.uint64
        )
        ranks = self.block_ranks[word_indices // _BLOCK_WORDS].astype(np.int64)
        return ranks + self.word_ranks[word_indices] + np.bitwise_count(preceding_bits)


class Codes:
    """Zero-copy reader for encoded values. Loads only the accessed pages of a memory-mapped file."""

    def __init__(self, buffer: bytes | pa.Buffer) -> None:
        offset = 0

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(buffer, dtype, count, offset)
            offset += -(-values.nbytes // 8) * 8
            return values

        headers = (
            read_section("<u8", 2 * int(read_section("<u8", 1)[0]))
            .reshape(-1, 2)
            .tolist()
        )
        self.count: int = headers[0][1]
        self.levels: list[_Level] = []
        for depth, (width, count) in enumerate(headers, 1):
            packed = read_section("u1", -(-width * count // 8) + 8)
            octets = np.ndarray(len(packed) - 7, "<i8", packed, strides=(1,))
            n_words = -(-count // 64)
            layout = (
                ("<i8", n_words),
                ("<u4", -(-n_words // _BLOCK_WORDS)),
                ("u1", n_words),
            )
            rank_bitmap = (
                [read_section(*spec) for spec in layout] if depth < len(headers) else []
            )
            self.levels.append(_Level(width, octets, *rank_bitmap))

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices, in constant time per value."""
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self.count:
            raise IndexError(f"a place lies outside the {self.count} values")
        return self._from_level(0, indices).astype("<u4")

    def slice(self, start: int, end: int) -> np.ndarray:
        """Decode the values from ``start`` (inclusive) to ``end`` (exclusive)."""
        values = np.empty(end - start, "<u4")
        for pos in range(start, end, _CHUNK_SIZE):
            values[pos - start : pos - start + _CHUNK_SIZE] = self.take(
                np.arange(pos, min(pos + _CHUNK_SIZE, end))
            )
        return values

    def _from_level(self, depth: int, indices: np.ndarray) -> np.ndarray:
        level = self.levels[depth]
        values = level.chunks(indices)
        if level.bitmap is not None:
            continued = np.flatnonzero(level.goes_on(indices))
            values[continued] |= (
                self._from_level(depth + 1, level.rank(indices[continued]))
                << level.width
            )
        return values


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the lowest ``width`` bits of each value. Every 64 values fill exactly ``width`` words."""
    packed_batches = []
    for start in range(0, len(values), 16 * _CHUNK_SIZE):
        batch = values[start : start + 16 * _CHUNK_SIZE] & np.uint32((1 << width) - 1)
        columns = np.pad(batch, (0, -len(batch) % 64)).reshape(-1, 64).T
        words = np.zeros((width + 1, columns.shape[1]), "<u8")
        for index, column in enumerate(columns.astype("<u8", order="C")):
            word_index, shift = divmod(index * width, 64)
            words[word_index] |= column << shift
            if shift + width > 64:
                words[word_index + 1] |= column >> 64 - shift
        packed_batches.append(words[:width].T.tobytes())
    return b"".join(packed_batches)[: -(-len(values) * width // 8)]


def _build_rank_bitmap(flags: np.ndarray) -> list[bytes]:
    bitmap = _pad_to_word(np.packbits(flags, bitorder="little").tobytes())
    ranks = lengths_to_offsets(np.bitwise_count(np.frombuffer(bitmap, "<u8")))[:-1]
    block_ranks = ranks[::_BLOCK_WORDS]
    word_ranks = ranks - np.repeat(block_ranks, _BLOCK_WORDS)[: len(ranks)]
    return [
        bitmap,
        block_ranks.astype("<u4").tobytes(),
        word_ranks.astype("u1").tobytes(),
    ]


def _pad_to_word(section: bytes) -> bytes:
    return section + bytes(-len(section) % 8)

"""Cross-document substring deduplication with a count-min sketch prefilter.

Most word windows in a corpus are unique, and grouping all of them would shuffle several times the
corpus size. A count-min sketch (Cormode and Muthukrishnan, 2005) never underestimates, so windows
with an estimated count of one can safely skip the grouping.

The sketch grows with the corpus, so it is sharded and never broadcast. Documents are
hash-partitioned into blocks in a single shuffle that all three passes reuse:

1. Each block sends a sparse local sketch to the shards. The shards merge the sketches and return
   one bit per window, set if its estimated count is greater than one.
2. Each block sends the 128-bit fingerprint and minimum document ID of each candidate window. The
   shards group by exact fingerprint and return one bit, set if an earlier document contains it.
3. Each block removes the words covered by duplicate windows from its documents.

Each block deduplicates its windows before sending them, so frequent passages do not cause skew.
Windows are sent in sorted order, so a retried task emits identical bytes regardless of row order.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymart.llm import arrays
from daymart.llm.frames import (
    hash_partition_id,
    select_id_and_text,
    partition_count,
    text_bytes,
)
from daymart.llm.words import Words, window_hashes, window_starts
from daymart.session import register_package_pickle_by_value

# Each shard is a blocked count-min sketch. An address selects a line and one of 16 counters in
# each row of that line. With one extra bit for the count, an entry fits in four bytes.
_SKETCH_DEPTH = 3
_COLUMN_BITS = 4
_LINE_BITS = 19
_ADDRESS_BITS = _LINE_BITS + _SKETCH_DEPTH * _COLUMN_BITS

_SKETCH_SCHEMA = "sender long, shard long, entries binary"
_CANDIDATES_SCHEMA = (
    "sender long, shard long, bits binary, high binary, low binary, holder binary"
)
_RESPONSE_SCHEMA = "sender long, shard long, bits binary"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, length: long>>"
)


def dedup_substrings(
    docs: DataFrame,
    width: int = 13,
    block_bytes: int = 3 << 20,
    shard_bytes: int = 10 << 20,
) -> DataFrame:
    """Remove every ``width``-word window that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    against the original input, and repeats within a single document are kept.

    Returns one row per input row: ``doc_id``; ``text``, the remaining words joined by single
    spaces; ``n_words``; ``n_removed``; and ``removed``, the removed spans in 0-based word offsets.

    A task processes about ``block_bytes`` of text at a time, or one larger document. Each sketch
    shard covers ``shard_bytes``; the default gives a false positive rate of about 1% on unique
    windows. Neither setting affects the result.

    Null text has no words. Rows sharing a ``doc_id`` are not deduplicated against each other. Null
    IDs sort last. Other columns are ignored.
    """
    register_package_pickle_by_value()
    docs = select_id_and_text(docs)
    total_bytes = docs.agg(F.sum(text_bytes() + 16)).first()[0]
    build_windows = partial(
        _Windows, width=width, shards=partition_count(total_bytes, shard_bytes)
    )
    block_id = hash_partition_id(
        partition_count(total_bytes, block_bytes), "doc_id", "text"
    ).alias("block")
    blocks = docs.select(block_id, "doc_id", "text").groupBy("block")

    candidate_flags_df = (
        blocks.applyInArrow(lambda rows: build_windows(rows).sketch(), _SKETCH_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_merge_sketches, _RESPONSE_SCHEMA)
    )
    duplicate_flags_df = (
        blocks.cogroup(candidate_flags_df.groupBy("sender"))
        .applyInArrow(
            lambda rows, responses: build_windows(rows).suspects(responses),
            _CANDIDATES_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(_group_by_fingerprint, _RESPONSE_SCHEMA)
    )
    return blocks.cogroup(duplicate_flags_df.groupBy("sender")).applyInArrow(
        lambda rows, responses: build_windows(rows).cut(responses), _RESULT_SCHEMA
    )


class _Windows:
    """Distinct word windows in one block of documents, sorted by fingerprint."""

    def __init__(self, rows: pa.Table, width: int, shards: int) -> None:
        self.rows, self.width = rows, width
        self.words = Words.split(rows["text"])
        starts, offsets = window_starts(self.words.offsets, width)
        high, low = (
            window_hashes(self.words.hashes(seed), starts, width) for seed in (1, 2)
        )
        order, run_offsets = _sorted_runs(high, low)
        doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

        self.starts = starts[order]
        self.ids = np.repeat(doc_ids, np.diff(offsets))[order]
        self.occurrences = np.diff(run_offsets)
        self.high = high[order[run_offsets[:-1]]]
        self.low = low[order[run_offsets[:-1]]]
        self.holder = np.minimum.reduceat(self.ids, run_offsets[:-1])
        self.shared = np.maximum.reduceat(self.ids, run_offsets[:-1]) > self.holder

        # Cell indices are monotonic in the fingerprint, so each shard's windows are contiguous.
        self.cells = self.high // np.uint64((1 << 64) // (shards << _ADDRESS_BITS) + 1)
        shard_ids = (self.cells >> _ADDRESS_BITS).astype(np.int64)
        shard_offsets = arrays.run_offsets(shard_ids)
        self.shards = shard_ids[shard_offsets[:-1]]
        self.parts = [
            slice(start, end) for start, end in pairwise(shard_offsets.tolist())
        ]

    def sketch(self) -> pa.Table:
        """Build per-shard sketch entries, each an address plus a multi-document flag."""
        entries = (self.cells << 1).astype(np.uint32) | self.shared
        return self._messages(
            entries=[_pack_byte_planes(entries[part]) for part in self.parts]
        )

    def suspects(self, responses: pa.Table) -> pa.Table:
        """Return each shard's candidate duplicates: windows with an estimated count above one."""
        is_candidate = self._flags(responses)

        def pack_candidates(values: np.ndarray) -> list[bytes]:
            return [
                _pack_byte_planes(values[part][is_candidate[part]])
                for part in self.parts
            ]

        return self._messages(
            bits=[np.packbits(is_candidate[part]).tobytes() for part in self.parts],
            high=pack_candidates(self.high),
            low=pack_candidates(self.low),
            holder=pack_candidates(self.holder),
        )

    def cut(self, responses: pa.Table) -> pa.Table:
        """Remove windows that occur in an earlier document in this or any other block."""
        is_duplicate = np.repeat(self._flags(responses), self.occurrences)
        is_duplicate |= self.ids > np.repeat(self.holder, self.occurrences)
        coverage_deltas = np.zeros(len(self.words.starts) + 1, np.int32)
        coverage_deltas[self.starts[is_duplicate]] += 1
        coverage_deltas[self.starts[is_duplicate] + self.width] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "text": _join_words(self.words, np.flatnonzero(~is_removed)),
                "n_words": np.diff(self.words.offsets),
                "n_removed": arrays.row_sums(is_removed, self.words.offsets),
                "removed": _removed_spans(
                    np.flatnonzero(is_removed), self.words.offsets
                ),
            }
        )

    def _messages(self, **columns: list[bytes]) -> pa.Table:
        sender = np.full(len(self.shards), self.rows["block"][0].as_py(), np.int64)
        payload = {
            name: pa.array(values, pa.binary()) for name, values in columns.items()
        }
        return pa.table({"sender": sender, "shard": self.shards, **payload})

    def _flags(self, responses: pa.Table) -> np.ndarray:
        flags = np.zeros(len(self.high), bool)
        for part, bits in zip(
            self.parts, responses.sort_by("shard")["bits"], strict=True
        ):
            flags[part] = _unpack_bits(bits)[: part.stop - part.start]
        return flags


def _merge_sketches(messages: pa.Table) -> pa.Table:
    entries, offsets = _unpack_byte_planes(messages["entries"], np.uint32)
    counts = (entries & 1) + 1
    addresses = entries >> 1
    line_offsets = addresses >> _SKETCH_DEPTH * _COLUMN_BITS << _COLUMN_BITS
    is_candidate = np.ones(len(entries), bool)
    for row in range(_SKETCH_DEPTH):
        cells = line_offsets | (addresses >> row * _COLUMN_BITS) % (1 << _COLUMN_BITS)
        counters = np.zeros(1 << _LINE_BITS + _COLUMN_BITS, np.uint32)
        np.add.at(counters, cells, counts)
        is_candidate &= counters[cells] > 1
    return _answer(messages, np.split(is_candidate, offsets[1:-1]))


def _group_by_fingerprint(messages: pa.Table) -> pa.Table:
    doc_ids, offsets = _unpack_byte_planes(messages["holder"], np.int64)
    order, run_offsets = _sorted_runs(
        *(
            _unpack_byte_planes(messages[column], np.uint64)[0]
            for column in ("high", "low")
        )
    )
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], run_offsets[:-1]), np.diff(run_offsets)
    )
    masks = [_unpack_bits(bits) for bits in messages["bits"]]
    for mask, is_duplicate in zip(
        masks, np.split(doc_ids > min_doc_ids, offsets[1:-1]), strict=True
    ):
        mask[np.flatnonzero(mask)] = is_duplicate
    return _answer(messages, masks)


def _sorted_runs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices of 128-bit values and the offsets of sorted runs of equal values."""
    order = np.argsort(high)
    run_offsets = arrays.run_offsets(high[order], low[order])
    if not arrays.run_starts(high[order[run_offsets[:-1]]]).all():
        order = np.lexsort((low, high))
        run_offsets = arrays.run_offsets(high[order], low[order])
    return order, run_offsets


def _answer(messages: pa.Table, masks: list[np.ndarray]) -> pa.Table:
    bits = pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
    return messages.select(["sender", "shard"]).append_column("bits", bits)


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Serialize values grouped by byte position to improve shuffle compression."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack_byte_planes(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    itemsize = np.dtype(dtype).itemsize
    planes = [
        np.frombuffer(part.as_buffer(), np.uint8).reshape(itemsize, -1)
        for part in packed
    ]
    values = np.hstack(planes).T.ravel().view(dtype)
    return values, arrays.lengths_to_offsets(
        np.array([part.shape[1] for part in planes])
    )


def _unpack_bits(bits: pa.BinaryScalar) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8)).view(bool)


def _join_words(words: Words, indices: np.ndarray) -> pa.Array:
    lengths = words.lengths[indices] + 1
    data = np.frombuffer(words.data, np.uint8)[
        arrays.concat_ranges(words.starts[indices], lengths)
    ]
    byte_offsets = arrays.lengths_to_offsets(lengths)
    data[byte_offsets[1:] - 1] = ord(" ")
    return pc.ascii_rtrim(
        arrays.to_strings(data, byte_offsets[np.searchsorted(indices, words.offsets)]),
        " ",
    )


def _removed_spans(removed_indices: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    rows = np.searchsorted(offsets, removed_indices, side="right") - 1
    run_offsets = arrays.run_offsets(
        removed_indices - np.arange(len(removed_indices)), rows
    )
    rows = rows[run_offsets[:-1]]
    starts = removed_indices[run_offsets[:-1]]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], np.diff(run_offsets)], ["start", "length"]
    )
    return arrays.to_lists(spans, np.searchsorted(rows, np.arange(len(offsets))))

"""Best-fit-decreasing packing of documents into training sequences, separating related documents.

As in "Fewer Truncations Improve Language Modeling" (Ding et al., 2024), only documents longer than
a sequence are split. In addition, no sequence contains two documents from the same source or
duplicate cluster, so that a model cannot lower its loss by copying from its own context.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from daymart.llm import arrays
from daymart.llm.frames import hash_partition_id, partition_count
from daymart.session import materialize, register_package_pickle_by_value

_PIECES_SCHEMA = (
    "doc_id long, piece long, doc_offset long, n_tokens long, bin_id long, bin_offset long, "
    "source string, cluster string"
)


def pack_documents(
    doc_sizes: DataFrame, capacity: int = 2048, docs_per_shard: int = 20_000
) -> DataFrame:
    """Pack rows of ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` into bins of ``capacity``.

    A long document fills whole bins, and its remainder is packed like a short document. Pieces are
    processed longest first. Each is assigned to the fullest bin with enough free space and no
    source or cluster conflict, or to a new bin if there is none.

    Returns one row per piece with ``doc_id``, a 0-based ``piece`` index, ``doc_offset`` and
    ``n_tokens`` (its token range in the document), ``bin_id`` and ``bin_offset`` (its placement),
    ``source`` and ``cluster``.

    Documents are hash-partitioned into independently packed shards of about ``docs_per_shard``, so
    a large source or cluster is spread evenly. The result does not depend on input partitioning.

    A document whose size is null or below 1 takes no space and gets one row with a null bin. A null
    source or cluster never conflicts. Every row is packed, including duplicates and rows with a
    null id. Pieces of equal length are ordered by ``doc_id``. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, not {capacity}")
    register_package_pickle_by_value()
    doc_sizes = materialize(
        doc_sizes.select(
            col("doc_id").cast("long"),
            greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens"),
            col("source").cast("string"),
            col("cluster").cast("string"),
        )
    )
    shard_id = hash_partition_id(
        partition_count(doc_sizes.count(), docs_per_shard), *doc_sizes.columns
    )
    return (
        doc_sizes.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(lambda docs: _pack_shard(capacity, docs), _PIECES_SCHEMA)
    )


class OpenBins:
    """Bins indexed by free space, each with a bitmap of its sources and clusters.

    A segment tree over free space stores, at each node, bits common to all bins in its subtree.
    This lets the search for the next bin with enough space skip whole ranges that are empty or
    conflicting, even when most open bins contain the same large source.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.bitmaps: list[int] = []
        self._leaves = 1 << capacity.bit_length()
        self._by_room: dict[int, list[int]] = {}
        # Empty nodes set all bits, including sentinel bit 0, which no bin sets and searches skip.
        self._common = [-1] * (2 * self._leaves)

    def place(self, size: int, bitmap: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting compatible bin and return the bin index and offset."""
        bitmap <<= 1
        best_fit = self._take_successor(size, bitmap | 1)
        if best_fit is None:
            best_fit = len(self.bitmaps), self.capacity
            self.bitmaps.append(0)
        bin_id, free_space = best_fit
        self.bitmaps[bin_id] |= bitmap
        if remaining := free_space - size:
            self._by_room.setdefault(remaining, []).append(bin_id)
            self._set_common(
                remaining, self._common[self._leaves + remaining] & self.bitmaps[bin_id]
            )
        return bin_id, self.capacity - free_space

    def _take_successor(self, size: int, conflict_mask: int) -> tuple[int, int] | None:
        free_space = size
        while (free_space := self._next_room(free_space, conflict_mask)) is not None:
            bin_ids = self._by_room[free_space]
            for i in reversed(range(len(bin_ids))):
                if not self.bitmaps[bin_ids[i]] & conflict_mask:
                    if len(bin_ids) == 1:
                        self._set_common(free_space, -1)
                    return bin_ids.pop(i), free_space
            self._set_common(
                free_space, reduce(and_, (self.bitmaps[bin_id] for bin_id in bin_ids))
            )
            free_space += 1
        return None

    def _next_room(self, min_space: int, conflict_mask: int) -> int | None:
        """Find the smallest free space of at least ``min_space`` that may have a compatible bin."""
        node = self._leaves + min_space
        while self._common[node] & conflict_mask or node < self._leaves:
            if not self._common[node] & conflict_mask:
                node *= 2
                continue
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        return node - self._leaves

    def _set_common(self, free_space: int, bits: int) -> None:
        node = self._leaves + free_space
        while node and self._common[node] != bits:
            self._common[node] = bits
            bits &= self._common[node ^ 1]
            node //= 2


def _conflict_bitmaps(*columns: list[str | None]) -> list[int]:
    """Build a bitmap per row, with one bit for each non-null value shared with another row."""
    bitmaps, next_bit = [0] * len(columns[0]), 0
    for values in columns:
        shared_keys = [
            key
            for key, count in Counter(values).items()
            if count > 1 and key is not None
        ]
        bits = {
            key: 1 << position for position, key in enumerate(shared_keys, next_bit)
        }
        bitmaps = [
            bitmap | bits.get(key, 0)
            for bitmap, key in zip(bitmaps, values, strict=True)
        ]
        next_bit += len(shared_keys)
    return bitmaps


def _pack_shard(capacity: int, docs: pa.Table) -> pa.Table:
    docs = docs.sort_by([(name, "ascending") for name in docs.column_names])
    lengths = docs["n_tokens"].to_numpy()
    offsets = arrays.lengths_to_offsets(np.maximum(-(-lengths // capacity), 1))
    doc_rows = arrays.row_indices(offsets)
    piece_indices = np.arange(len(doc_rows)) - offsets[doc_rows]
    piece_sizes = np.minimum(lengths[doc_rows] - piece_indices * capacity, capacity)

    bitmaps = _conflict_bitmaps(docs["source"].to_pylist(), docs["cluster"].to_pylist())
    bins = OpenBins(capacity)
    placements = np.zeros((len(doc_rows), 2), np.int64)
    for piece in np.argsort(-piece_sizes, kind="stable")[
        : np.count_nonzero(piece_sizes)
    ]:
        placements[piece] = bins.place(
            int(piece_sizes[piece]), bitmaps[doc_rows[piece]]
        )

    first_bin_id = docs["shard"][0].as_py() << 32
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_rows),
            "piece": piece_indices,
            "doc_offset": piece_indices * capacity,
            "n_tokens": piece_sizes,
            "bin_id": pa.array(first_bin_id + placements[:, 0], mask=piece_sizes == 0),
            "bin_offset": pa.array(placements[:, 1].copy(), mask=piece_sizes == 0),
            "source": docs["source"].take(doc_rows),
            "cluster": docs["cluster"].take(doc_rows),
        }
    )

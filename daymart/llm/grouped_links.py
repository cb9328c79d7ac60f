"""Connected components under a pairwise match predicate, comparing only members of the same group.

Candidate pairs are never materialized. Each task compares the members of a tile (a block of rows)
with each other, skips pairs that are already connected, and emits at most one edge per member.

A group that exceeds the tile weight is first split into tiles by two independent hash
partitionings, which connects a dense group at linear cost. Members still outside its largest
component are then compared with the whole group, tile by tile, so no connection is missed
regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from daymart.llm.arrays import SLICE_BYTES, release_memory, run_offsets
from daymart.llm.components import connected_components
from daymart.llm.frames import hash_partition_id
from daymart.operators.joins import skew_aware_join
from daymart.session import materialize, register_package_pickle_by_value

# A LinkFilter takes a row index and candidate row indices, and returns the candidates that match.
# A PairTest builds a LinkFilter for a given table.
LinkFilter = Callable[[int, np.ndarray], np.ndarray]
PairTest = Callable[[pa.Table], LinkFilter]


def components_within_groups(
    members: DataFrame, contents: DataFrame, test: PairTest, tile_weight: int
) -> DataFrame:
    """Return the ``component`` of every ``doc_id`` that matches at least one other document.

    ``members`` has columns ``group``, ``doc_id`` and ``weight``; a document may be in many groups.
    ``contents`` has ``doc_id`` and the ``content`` column that ``test`` reads.
    """
    register_package_pickle_by_value()
    groups = (
        members.groupBy("group")
        .agg(count("*").alias("size"), F.sum("weight").alias("total"))
        .filter(col("size") > 1)
        .select("group", ceil(col("total") / tile_weight).alias("parts"))
    )
    members = materialize(skew_aware_join(members, groups, ["group"], "inner"))

    def find_edges(tiles: DataFrame) -> DataFrame:
        return (
            skew_aware_join(
                tiles.select("tile", "doc_id", "component"),
                contents,
                ["doc_id"],
                "inner",
            )
            .repartition("tile")
            .sortWithinPartitions("tile", "doc_id")
            .mapInArrow(partial(_link_tiles, test), "doc_id long, other long")
        )

    components = connected_components(find_edges(_initial_tiles(members)))
    large_group_members = members.filter(col("parts") > 1)
    if large_group_members.isEmpty():
        return components
    remaining_tiles = materialize(
        _tiles_across_components(large_group_members, components, tile_weight)
    )
    if remaining_tiles.isEmpty():
        return components
    return connected_components(find_edges(remaining_tiles).union(components))


def _initial_tiles(members: DataFrame) -> DataFrame:
    salts = when(col("parts") > 1, lit([0, 1])).otherwise(lit([0]))
    partition_id = hash_partition_id(col("parts"), "doc_id", "group", "way")
    return members.withColumn("way", explode(salts)).withColumns(
        {"tile": xxhash64("group", "way", partition_id), "component": col("doc_id")}
    )


def _tiles_across_components(
    members: DataFrame, components: DataFrame, tile_weight: int
) -> DataFrame:
    """Build tiles that compare members outside a group's largest component with all other members.

    Members outside that component get partition ids from 0 upwards, and members inside it from -1
    downwards. Each tile pairs two partitions, at least one of which is outside the component.
    """

    def partitions_needed(weight: Column) -> Column:
        return ceil(weight / tile_weight)

    members = skew_aware_join(members, components, ["doc_id"]).withColumn(
        "component", coalesce("component", "doc_id")
    )
    disconnected_groups = (
        members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("main"),
            partitions_needed(F.max("weight")).alias("main_parts"),
            partitions_needed(F.sum("weight") - F.max("weight")).alias("outer_parts"),
        )
        .filter(col("outer_parts") > 0)
    )
    in_main_component = col("component") == col("main")
    partition_id = when(
        in_main_component, -1 - hash_partition_id(col("main_parts"), "doc_id")
    ).otherwise(hash_partition_id(col("outer_parts"), "doc_id"))
    first_partner_id = when(in_main_component, 0).otherwise(-col("main_parts"))
    partition_pair = (least("part", "partner"), greatest("part", "partner"))
    return (
        skew_aware_join(members, disconnected_groups, ["group"], "inner")
        .withColumn("part", partition_id)
        .withColumn(
            "partner", explode(sequence(first_partner_id, col("outer_parts") - 1))
        )
        .filter(col("partner") != col("part"))
        .select(xxhash64("group", *partition_pair).alias("tile"), "doc_id", "component")
    )


def _link_tiles(
    test: PairTest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches):
        link_filter = test(table)
        old_labels = table["component"].to_numpy()
        new_labels = old_labels.copy()
        for start, end in pairwise(run_offsets(table["tile"].to_numpy()).tolist()):
            _merge_linked(new_labels[start:end], start, link_filter)
        changed = new_labels != old_labels
        yield pa.record_batch(
            {"doc_id": old_labels[changed], "other": new_labels[changed]}
        )
    release_memory()


def _merge_linked(labels: np.ndarray, row_offset: int, link_filter: LinkFilter) -> None:
    """Relabel each set of connected rows in a tile with its minimum label, in place."""
    for row in range(len(labels) - 1):
        candidates = np.flatnonzero(labels[row:] != labels[row]) + row
        if not len(candidates):
            return
        matched_labels = labels[
            link_filter(row_offset + row, row_offset + candidates) - row_offset
        ]
        if len(matched_labels):
            matched_labels = np.sort(np.append(matched_labels, labels[row]))
            lookup = matched_labels.take(
                matched_labels.searchsorted(labels), mode="clip"
            )
            labels[lookup == labels] = matched_labels[0]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into small tables, never splitting a tile across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows_per_slice = max(SLICE_BYTES * len(batch) // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), rows_per_slice):
            table = pa.Table.from_batches(
                [*pending, batch[start : start + rows_per_slice]]
            )
            last_tile_start = run_offsets(table["tile"].to_numpy())[-2]
            pending = table[last_tile_start:].to_batches()
            if last_tile_start:
                yield table[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)

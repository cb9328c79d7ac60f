"""Connected components of a graph given as edges between integer ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from daymart.llm.arrays import splitmix64, random_uint64
from daymart.llm.frames import hash_partition_id, partition_count
from daymart.operators.joins import skew_aware_join
from daymart.session import materialize, register_package_pickle_by_value


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each node of the (``doc_id``, ``other``) edges with a representative ``component`` id.

    Each iteration hash-partitions the edges evenly, so high-degree nodes do not cause skew. Each
    task computes its local components, and every node is merged into the lowest-ranked node across
    its local components, using a new pseudo-random ranking. The graph shrinks at least as fast as
    under randomised contraction (Bögeholz, Brand and Todor, 2020): by a constant fraction per
    iteration.
    """
    register_package_pickle_by_value()
    label_history = []
    edges = edges.select("doc_id", "other")
    while True:
        edges = materialize(edges.distinct())
        n_tasks = partition_count(edges.count(), links_per_task)
        labels = materialize(_merge_components(edges, n_tasks, seed=len(label_history)))
        if n_tasks == 1:
            break
        label_history.append(labels)
        edges = _contract_edges(edges, labels)

    for prev_labels in reversed(label_history):
        labels = skew_aware_join(
            prev_labels, labels.toDF("component", "onward"), ["component"]
        ).select("doc_id", coalesce("onward", "component").alias("component"))
    return materialize(labels) if label_history else labels


def _merge_components(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    return (
        edges.withColumn("task", hash_partition_id(n_tasks, "doc_id", "other"))
        .groupBy("task")
        .applyInArrow(
            lambda task_edges: _local_components(seed, task_edges),
            "doc_id long, component long, rank long",
        )
        .groupBy("doc_id")
        .agg(min_by("component", "rank").alias("component"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("doc_id", "other"):
        edges = skew_aware_join(
            edges, labels.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    endpoints = ("new_doc_id", "new_other")
    return edges.filter(col(endpoints[0]) != col(endpoints[1])).select(
        least(*endpoints).alias("doc_id"), greatest(*endpoints).alias("other")
    )


def _local_components(seed: int, edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["doc_id"].to_numpy(), edges["other"].to_numpy()])
    hashes = splitmix64(endpoints.view(np.uint64) ^ random_uint64(1, seed)).view(
        np.int64
    )
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = _find_roots(len(ranks), *node_indices.reshape(2, -1))
    nodes = endpoints[first_indices]
    return pa.table({"doc_id": nodes, "component": nodes[roots], "rank": ranks[roots]})


def _find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Find the smallest node in each node's component, using hooking and pointer jumping."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return parents

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from daymart.operators.joins import skew_aware_join
from daymart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint (``node``, ``other``) with a representative node as its ``component``.

    Each iteration maps every node to the minimum of itself and its neighbours under a new
    pseudo-random ordering. The graph shrinks by a constant fraction each time, so even long chains
    need only a logarithmic number of iterations.
    """
    mappings = []
    edges = materialize(edges.select("node", "other"))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_merge_into_neighbours(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        component_lookup = components.toDF("component", "_to")
        components = skew_aware_join(mapping, component_lookup, ["component"]).select(
            "node", coalesce("_to", "component").alias("component")
        )
    return components


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("order"),
            col(endpoint).alias("component"),
        )
        for endpoint in ("node", "other")
    ]
    return (
        edges.withColumn("first", least(*hashed_endpoints))
        .withColumn("node", explode(array("node", "other")))
        .groupBy("node")
        .agg(F.min("first")["component"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        edges = skew_aware_join(
            edges, mapping.toDF(endpoint, f"_{endpoint}"), [endpoint], "inner"
        )
    return (
        edges.filter(col("_node") != col("_other"))
        .select(least("_node", "_other"), greatest("_node", "_other"))
        .toDF("node", "other")
        .distinct()
    )

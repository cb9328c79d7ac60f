"""Exact geospatial neighbour searches that scale near-linearly even on dense point clusters.

Points are indexed in a grid, and each cell keeps a small sample of its points. Cells that exceed
the sample limit are dense, and are subdivided only for searches that the sample cannot resolve.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    least,
    lit,
    struct,
    transform,
    xxhash64,
)

from daymart.functions import sphere
from daymart.operators.components import connected_components
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import top_n_per_key
from daymart.session import materialize

MAX_SAMPLED_POINTS = 24

_CELL_SPLIT_FACTOR = 4
_MIN_CELL_SIZE_KM = 1e-6
_TOLERANCE_KM = 1e-9


def find_nearest_within_radius(
    probes: DataFrame,
    candidates: DataFrame,
    id_col: str,
    radius_km: float,
    by: Sequence[str] = (),
    points_shown: int = MAX_SAMPLED_POINTS,
) -> DataFrame:
    """Return ``nearest_name`` and ``distance_km`` of each probe's nearest candidate in the radius.

    Both inputs need ``id_col``, ``latitude`` and ``longitude``; ``by`` lists additional join keys.
    Ties are broken by the smallest ID. Probes with no match are dropped.
    """
    probe = col("_probe")
    cell = col("_cell")
    bound = col("_bound")
    cell_size, split_factor = 2 * radius_km, 1
    sites = _get_distinct_sites(candidates, id_col, by)
    frontier = probes.select(
        *by, sphere.point(id_col).alias("_probe"), lit(radius_km).alias("_bound")
    )
    nearby_cells = sphere.cells_around(probe, radius_km + _TOLERANCE_KM, cell_size)
    frontier = frontier.withColumn("_parent", explode(nearby_cells))
    visits_by_level = []
    while True:
        cells = _build_grid_cells(sites, by, cell_size, points_shown)
        cells = cells.withColumn("_parent", sphere.cell_of(cell, split_factor))
        visits = materialize(
            skew_aware_join(frontier, cells, [*by, "_parent"], "inner")
            .filter(
                sphere.distance_to_cell_km(probe, cell, cell_size)
                <= bound + _TOLERANCE_KM
            )
            .select(
                *by,
                probe,
                cell,
                bound,
                "_crowded",
                _nearest_sampled_site(probe).alias("_best"),
            )
        )
        visits_by_level.append(visits)
        if visits.filter("_crowded").isEmpty():
            break
        min_distance = F.min("_best.distance_km").over(
            Window.partitionBy(*by, probe["name"])
        )
        frontier = (
            visits.withColumn("_bound", least(bound, min_distance))
            .filter(
                col("_crowded")
                & (
                    sphere.distance_to_cell_km(probe, cell, cell_size)
                    <= bound + _TOLERANCE_KM
                )
            )
            .select(*by, probe, bound, cell.alias("_parent"))
        )
        sites = materialize(_get_frontier_sites(sites, frontier, by, cell_size))
        cell_size = cell_size / _CELL_SPLIT_FACTOR
        split_factor = _CELL_SPLIT_FACTOR

    return (
        reduce(DataFrame.unionByName, visits_by_level)
        .filter(col("_best.distance_km") <= radius_km)
        .groupBy(*by, probe["name"].alias(id_col))
        .agg(F.min("_best").alias("_best"))
        .select(*by, id_col, "_best.*")
    )


def cluster_within_radius(
    points: DataFrame,
    id_col: str,
    radius_km: float,
    by: Sequence[str] = (),
    points_shown: int = MAX_SAMPLED_POINTS,
) -> DataFrame:
    """Add a ``group`` column using single-linkage clustering with ``radius_km`` as the threshold.

    Cells are sized so that all points in a cell are within the radius of each other. Clusters are
    the connected components of a cell graph, where two cells share an edge if any pair of points
    between them is within the radius.
    """
    chord = (
        2 * sphere.EARTH_RADIUS_KM * math.sin(radius_km / (2 * sphere.EARTH_RADIUS_KM))
    )
    cell_size = (chord - _TOLERANCE_KM) / math.sqrt(3)
    points = materialize(
        points.withColumn("_home", sphere.cell_of(sphere.point(id_col), cell_size))
    )
    cells = _build_grid_cells(
        _get_distinct_sites(points, id_col, by), by, cell_size, points_shown
    )
    cell_pairs = materialize(_find_adjacent_cells(cells, by, radius_km))

    links = cell_pairs.filter("_linked").drop("_linked")
    unresolved_pairs = cell_pairs.filter(~col("_linked")).drop("_linked")
    if not unresolved_pairs.isEmpty():
        probes = skew_aware_join(points, unresolved_pairs, [*by, "_home"], "inner")
        candidates = points.withColumnRenamed("_home", "_neighbour")
        join_keys = [*by, "_neighbour"]
        matches = find_nearest_within_radius(
            probes, candidates, id_col, radius_km, join_keys, points_shown
        )
        matched_probes = probes.join(matches, [*join_keys, id_col], "left_semi")
        links = links.unionByName(matched_probes.select(*links.columns).distinct())

    def to_node(cell_col: str) -> Column:
        return struct(*by, col(cell_col).alias("cell"))

    edges = links.select(
        to_node("_home").alias("node"), to_node("_neighbour").alias("other")
    )
    return (
        skew_aware_join(
            points.withColumn("node", to_node("_home")),
            connected_components(edges),
            ["node"],
        )
        .withColumn("group", coalesce("component", "node"))
        .drop("_home", "node", "component")
    )


def _get_distinct_sites(points: DataFrame, id_col: str, by: Sequence[str]) -> DataFrame:
    """Deduplicate points to one ``_site`` per coordinate pair, keeping the smallest ID."""
    deduplicated = points.groupBy(*by, "latitude", "longitude").agg(
        F.min(id_col).alias(id_col)
    )
    return deduplicated.select(*by, sphere.point(id_col).alias("_site"))


def _get_frontier_sites(
    sites: DataFrame, frontier: DataFrame, by: Sequence[str], cell_size: float
) -> DataFrame:
    """Return the sites in cells that are still on the search frontier."""
    join_keys = [*by, "_parent"]
    indexed_sites = sites.withColumn("_parent", sphere.cell_of(col("_site"), cell_size))
    return skew_aware_join(
        indexed_sites, frontier.select(*join_keys).distinct(), join_keys, "left_semi"
    ).drop("_parent")


def _build_grid_cells(
    sites: DataFrame, by: Sequence[str], cell_size: float, points_shown: int
) -> DataFrame:
    """Return non-empty cells with sampled sites (``_shown``) and a density flag (``_crowded``)."""
    indexed_sites = sites.withColumn("_cell", sphere.cell_of(col("_site"), cell_size))
    if cell_size < _MIN_CELL_SIZE_KM:
        # Further subdivision cannot separate sites this close, so emit one row per site.
        single_site_cols = {"_shown": array("_site"), "_crowded": lit(False)}
        return indexed_sites.withColumns(single_site_cols).drop("_site")
    hash_order = [xxhash64("_site"), "_site"]
    return (
        top_n_per_key(
            indexed_sites, [*by, "_cell"], hash_order, points_shown + 1, rank="_rank"
        )
        .groupBy(*by, "_cell")
        .agg(collect_list("_site").alias("_shown"))
        .withColumn("_crowded", array_size("_shown") > points_shown)
    )


def _nearest_sampled_site(probe: Column) -> Column:
    def to_candidate(site: Column) -> Column:
        distance = sphere.distance_km(probe, site)
        return struct(distance.alias("distance_km"), site["name"].alias("nearest_name"))

    return array_min(transform("_shown", to_candidate))


def _find_adjacent_cells(
    cells: DataFrame, by: Sequence[str], radius_km: float
) -> DataFrame:
    """Return cell pairs that are ``_linked`` by sampled sites or are too dense to rule out.

    The radius equals the cell diagonal, so it spans at most two cells along each axis.
    """
    home = col("_home")
    neighbour = col("_neighbour")
    home_cells = cells.withColumnRenamed("_cell", "_home")
    home_cells = home_cells.withColumn(
        "_block", explode(sphere.cells_around(home, 2, _CELL_SPLIT_FACTOR))
    )
    neighbours = cells.toDF(*by, "_neighbour", "_their_shown", "_their_crowded")
    neighbours = neighbours.withColumn(
        "_block", sphere.cell_of(neighbour, _CELL_SPLIT_FACTOR)
    )
    chebyshev_distance = greatest(
        *[F.abs(home[axis] - neighbour[axis]) for axis in sphere.AXES]
    )
    is_linked = exists(
        "_shown",
        lambda a: exists(
            "_their_shown", lambda b: sphere.distance_km(a, b) <= radius_km
        ),
    )
    return (
        home_cells.join(neighbours, [*by, "_block"])
        .filter((home < neighbour) & (chebyshev_distance <= 2))
        .withColumn("_linked", is_linked)
        .filter(col("_crowded") | col("_their_crowded") | col("_linked"))
        .select(*by, home, neighbour, "_linked")
    )

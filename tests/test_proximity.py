"""Tests for neighbour searches and connected components, using a brute-force pairwise reference."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from daymart.operators.components import connected_components
from daymart.operators.proximity import (
    cluster_within_radius,
    find_nearest_within_radius,
)
from tests.building import make_df
from tests.comparing import assert_same_rows

POINTS_SCHEMA = "name string, latitude double, longitude double"
RADIUS_KM = 25.0


def haversine_distance(point1: tuple, point2: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1[1:], *point2[1:]))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def generate_clustered_points(
    seed: int, *clusters: tuple[float, float, float, int]
) -> list[tuple]:
    """Generate random points for each ``(latitude, longitude, spread, count)`` cluster."""
    rng = random.Random(seed)
    coordinates = [
        (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
        for lat, lon, spread, count in clusters
        for _ in range(count)
    ]
    return [
        (f"{seed}-{n:04}", min(lat, 90.0), (lon + 180) % 360 - 180)
        for n, (lat, lon) in enumerate(coordinates)
    ]


def partition(assignments: list[tuple]) -> set[frozenset]:
    groups = defaultdict(set)
    for member, group in assignments:
        groups[group].add(member)
    return set(map(frozenset, groups.values()))


def test_nearest_neighbour_is_exact_in_dense_clusters_at_pole_and_across_antimeridian(
    spark,
):
    shared_clusters = [
        (-17, 180, 0.3, 30),
        (90, 0, 0.2, 30),
        (10, 10, 0, 20),
        (48, 11, 1.0, 40),
    ]
    query_points = generate_clustered_points(
        1, (48, 11.1, 0.02, 100), (0, 0, 0, 1), *shared_clusters
    )
    candidates = generate_clustered_points(2, (48, 11, 0.02, 200), *shared_clusters)
    nearest = [
        (p[0], *min((haversine_distance(p, c), c[0]) for c in candidates))
        for p in query_points
    ]
    tables = make_df(spark, POINTS_SCHEMA, query_points), make_df(
        spark, POINTS_SCHEMA, candidates
    )
    result_df = find_nearest_within_radius(*tables, "name", RADIUS_KM, points_shown=16)
    assert_same_rows(result_df, [row for row in nearest if row[1] <= RADIUS_KM])


def test_clustering_is_exact_when_dense_clusters_connect_only_at_boundary(spark):
    barely_linked = [(0, 20, 0.03, 80), (0, 20.281, 0.03, 80)]
    barely_apart = [(0, 30, 0.03, 80), (0, 30.287, 0.03, 80)]
    other_clusters = [(-17, 180, 0.6, 40), (90, 0, 0.3, 10), (5, 5, 0, 9)]
    points = generate_clustered_points(
        3, *barely_linked, *barely_apart, *other_clusters
    )
    labels = {point: point[0] for point in points}
    for current in points:
        merged = {
            labels[other]
            for other in points
            if haversine_distance(current, other) <= RADIUS_KM
        }
        labels = {
            point: min(merged) if label in merged else label
            for point, label in labels.items()
        }
    expected = partition([(point[0], group) for point, group in labels.items()])
    assert sorted(map(len, expected))[-3:] == [80, 80, 160]

    result_df = cluster_within_radius(
        make_df(spark, POINTS_SCHEMA, points), "name", RADIUS_KM, points_shown=4
    )
    assert partition(result_df.select("name", "group").collect()) == expected


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, 1001 + n) for n in range(300)]
    edges_df = make_df(
        spark, "node int, other int", [*chain, *star, *star[:5], (5000, 5000)]
    )
    assert partition(connected_components(edges_df).collect()) == {
        frozenset(range(301)),
        frozenset(range(1000, 1301)),
        frozenset([5000]),
    }

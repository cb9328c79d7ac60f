"""Geospatial points and a 3D grid index with no discontinuity at the antimeridian or poles.

A point is a struct of ``name``, ``latitude``, ``longitude`` and Earth-centred Cartesian coordinates
``x``, ``y``, ``z`` in kilometres. A cell is a cube, identified by a struct of three grid indices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    flatten,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def point(name_col: str) -> Column:
    """Build a point struct from the ``latitude`` and ``longitude`` columns, given in degrees."""
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    return struct(
        col(name_col).alias("name"),
        "latitude",
        "longitude",
        (cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_KM).alias("x"),
        (cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_KM).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def distance_km(point_a: Column, point_b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""

    def haversine(coordinate: str) -> Column:
        return F.pow(sin(radians(point_b[coordinate] - point_a[coordinate]) / 2), 2)

    cos_lat_product = cos(radians(point_a["latitude"])) * cos(
        radians(point_b["latitude"])
    )
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def cell_of(position: Column, cell_size: float) -> Column:
    """Return the grid cell containing a point. Given a cell, return its coarser parent cell."""
    return struct(*[floor(position[axis] / cell_size).alias(axis) for axis in AXES])


def cells_around(position: Column, radius: float, cell_size: float) -> Column:
    """Return all grid cells within ``radius`` of the position along every axis."""

    def map_axis(axis: str, func: Callable[[Column], Column]) -> Column:
        low, high = [
            floor((position[axis] + offset) / cell_size) for offset in (-radius, radius)
        ]
        return transform(sequence(low, high), func)

    def make_cell(*indices: Column) -> Column:
        return struct(
            *[index.alias(axis) for axis, index in zip(AXES, indices, strict=True)]
        )

    nested_cells = map_axis(
        "x",
        lambda x: map_axis("y", lambda y: map_axis("z", lambda z: make_cell(x, y, z))),
    )
    return flatten(flatten(nested_cells))


def distance_to_cell_km(position: Column, cell: Column, cell_size: float) -> Column:
    """Return the Euclidean distance to a cell, a lower bound on the distance to any point in it."""
    axis_distances = [
        greatest(
            F.abs(position[axis] - (cell[axis] + 0.5) * cell_size) - cell_size / 2,
            lit(0.0),
        )
        for axis in AXES
    ]
    return sqrt(sum(distance * distance for distance in axis_distances))

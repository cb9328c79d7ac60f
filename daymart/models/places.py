"""Time zone conversion, nearest-neighbour search and spatial clustering for locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from daymart.functions.clock import DAY, to_local, to_utc
from daymart.functions.rules import bike_verdict
from daymart.operators.copies import deduplicate_hours
from daymart.operators.joins import skew_aware_join
from daymart.operators.proximity import (
    cluster_within_radius,
    find_nearest_within_radius,
)
from daymart.schemas import DAY_KEY, HOUR_KEY
from daymart.session import materialize
from daymart.settings import DEFAULT_LIMITS, Limits

NEIGHBOUR_RADIUS_KM = 25.0

_POSITION_COLUMNS = ("location_name", "latitude", "longitude")


def convert_hours_to_utc(hourly: DataFrame, locations: DataFrame) -> DataFrame:
    """Convert each stored local hour to UTC and classify the conversion in ``clock_case``.

    Ambiguous hours (DST overlaps) resolve to the earlier instant. Nonexistent hours (DST gaps) and
    hours of unknown locations get null. Time zone conversion is expensive, so it runs once per
    time zone and hour rather than per location.
    """
    local_time = col("valid_at")
    utc = to_utc(local_time)
    # An ambiguous local time also round-trips under the post-transition UTC offset.
    utc_with_next_offset = local_time - (to_local(utc + DAY) - (utc + DAY))
    local_time_exists = to_local(utc) == local_time
    is_ambiguous = (utc_with_next_offset != utc) & (
        to_local(utc_with_next_offset) == local_time
    )
    clock_case = (
        when(col("timezone").isNull(), "no_zone")
        .when(~local_time_exists, "skipped")
        .when(is_ambiguous, "repeated")
        .otherwise("normal")
    )
    join_keys = ["timezone", "valid_at"]
    distinct_hours = deduplicate_hours(
        hourly.select(*HOUR_KEY), ["location_name"], "valid_at"
    )
    hours = with_timezone(distinct_hours, locations, "left")
    timezone_hours = hours.select(*join_keys).distinct()
    utc_lookup = timezone_hours.withColumns(
        {"valid_at_utc": when(local_time_exists, utc), "clock_case": clock_case}
    )
    return skew_aware_join(hours, utc_lookup, join_keys).drop("timezone")


def with_timezone(df: DataFrame, locations: DataFrame, how: str = "inner") -> DataFrame:
    """Add each row's ``timezone``. Unknown locations are dropped unless ``how`` is 'left'."""
    return skew_aware_join(
        df, locations.select("location_name", "timezone"), ["location_name"], how
    )


def find_nearest_passing_location(
    locations: DataFrame,
    gate_results: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """For each location failing the quality gate, find the nearest passing one in range, if any."""
    location_status = materialize(
        locations.join(gate_results, "location_name").select(
            *_POSITION_COLUMNS, "gate_open"
        )
    )
    failing = location_status.filter(~col("gate_open"))
    nearest = find_nearest_within_radius(
        failing, location_status.filter("gate_open"), "location_name", radius_km
    )
    with_nearest = failing.join(nearest, "location_name", "left")
    return with_nearest.select("location_name", "nearest_name", "distance_km")


def bad_weather_regions(
    locations: DataFrame,
    mart: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Cluster neighbouring locations that are unsuitable for biking on the same day into regions.

    Each region is named after its lexicographically first location.
    """
    non_bikeable = mart.filter(~bike_verdict(limits).answer).select(*DAY_KEY)
    points = non_bikeable.join(locations.select(*_POSITION_COLUMNS), "location_name")
    members = cluster_within_radius(
        points, "location_name", radius_km, by=["valid_date"]
    )
    members = materialize(members.select(*DAY_KEY, "group"))
    regions = members.groupBy("group").agg(
        F.min("location_name").alias("region_name"), count("*").alias("region_size")
    )
    return skew_aware_join(members, regions, ["group"]).drop("group")

"""Recommendations beyond the two verdicts: running windows, power usage and departure times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daymart.models import appointments, best_hours, places
from daymart.plans import defaults
from daymart.plans.common import build_mart_from_input
from daymart.plans.quality.queries import quality_gate
from daymart.sources.inputs import read_input, read_inputs


def best_run_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the driest two-hour daylight window mild enough for running, per location and day."""
    return best_hours.find_best_run_window(
        read_input(spark, data_dir, "raw_weather_hourly")
    )


def cheapest_power_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two-hour window with the lowest electricity price for each local day."""
    prices, locations = read_inputs(spark, data_dir, "power_prices", "locations")
    return best_hours.find_cheapest_power_window(prices, locations)


def cheap_power_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, return the hours in the bottom quantile of that day's electricity prices."""
    tables = read_inputs(spark, data_dir, "power_prices", "locations", "user_profiles")
    return best_hours.find_cheap_power_hours(*tables)


def leave_by_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure time and bike verdict for each user's first appointment of each day."""
    tables = read_inputs(
        spark, data_dir, "calendar_entries", "user_profiles", "locations"
    )
    first_appointments = appointments.get_first_appointments(
        *tables, build_mart_from_input(spark, data_dir)
    )
    return appointments.compute_departure_times(first_appointments)


def nearest_open_location(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """For each location that fails the quality gate, find the nearest location that passes."""
    locations = read_input(spark, data_dir, "locations")
    return places.find_nearest_passing_location(
        locations, quality_gate(spark, data_dir, as_of=as_of)
    )


def bad_weather_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations unsuitable for biking into daily regions, so one alert can cover each."""
    locations = read_input(spark, data_dir, "locations")
    return places.bad_weather_regions(locations, build_mart_from_input(spark, data_dir))

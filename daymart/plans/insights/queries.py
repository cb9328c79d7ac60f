"""Historical analysis: verdict trends, threshold sensitivity and recommendation outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymart.models import estimates, patterns, rides, transit
from daymart.plans.common import build_mart_from_input
from daymart.plans.serving.queries import bike_verdicts
from daymart.sources.inputs import read_input, read_inputs


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bikeable days under alternative rain and wind thresholds."""
    return patterns.sweep_thresholds(build_mart_from_input(spark, data_dir))


def bikeable_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive bikeable and non-bikeable days for each location."""
    return patterns.find_streaks(bike_verdicts(spark, data_dir))


def weekly_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly positive verdicts and failure reasons by location, time zone and overall."""
    locations = read_input(spark, data_dir, "locations")
    return patterns.build_weekly_summary(
        build_mart_from_input(spark, data_dir), locations
    )


def advice_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regret rates for following and ignoring the bike recommendation."""
    ride_log, profiles = read_inputs(spark, data_dir, "ride_log", "user_profiles")
    return rides.compute_regret_rates(
        rides.logged_days(ride_log, profiles, build_mart_from_input(spark, data_dir))
    )


def transit_delay_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delays in wet and dry hours to assess transit as an alternative to biking."""
    tables = read_inputs(
        spark, data_dir, "transit_updates", "locations", "raw_weather_hourly"
    )
    return transit.summarize_delays_by_rain(*tables)


def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weather percentiles by time zone and hour of day to help choose thresholds."""
    hourly, locations = read_inputs(spark, data_dir, "raw_weather_hourly", "locations")
    return estimates.estimate_weather_percentiles(hourly, locations)

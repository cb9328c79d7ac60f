"""Compare users' ride logs with the bike verdicts and the forecast available that morning."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from daymart.functions.clock import date_of, to_utc
from daymart.functions.rules import bike_verdict
from daymart.models.daily import daily_conditions
from daymart.models.places import with_timezone
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import latest_per_key
from daymart.schemas import HOUR_KEY, VERSION_ORDER
from daymart.settings import DEFAULT_LIMITS, Limits

# Local time of day by which users have decided how to travel.
DECISION_TIME = timedelta(hours=7)

MORNING_FACT_COLUMNS = (
    "hours_observed",
    "daylight_temp_avg_c",
    "commute_precip_prob_max",
    "commute_wind_max_kmh",
    "last_ingested_at",
)


def logged_days(ride_log: DataFrame, profiles: DataFrame, mart: DataFrame) -> DataFrame:
    """Join each known user's latest log entry per day to their profile and any daily facts."""
    latest_entries = latest_per_key(ride_log, ["user_id", "ride_date"], ["logged_at"])
    facts = mart.withColumnRenamed("valid_date", "ride_date")
    return skew_aware_join(
        latest_entries.join(profiles, "user_id"), facts, ["location_name", "ride_date"]
    )


def compute_regret_rates(
    user_days: DataFrame, default_limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute regret rates from ``logged_days`` by location, advice and whether the user biked."""
    advised = bike_verdict(default_limits.per_person()).answer.alias("advised")
    answered_count = count("regretted")
    regretted_count = count_if("regretted")
    return (
        user_days.filter(col("biked").isNotNull() & col("hours_observed").isNotNull())
        .groupBy("location_name", advised, "biked")
        .agg(
            count("*").alias("logged_days"),
            count_distinct("user_id").alias("people"),
            answered_count.alias("answered_days"),
            regretted_count.alias("regretted_days"),
            try_divide(regretted_count, answered_count).alias("regret_rate"),
        )
    )


def build_decision_time_mart(
    forecast_versions: DataFrame,
    locations: DataFrame,
    decision_time: timedelta = DECISION_TIME,
) -> DataFrame:
    """Build a point-in-time mart from the forecasts ingested by each day's local decision time."""
    cutoff = to_utc(date_of("valid_at").cast("timestamp_ntz") + decision_time)
    available_versions = with_timezone(forecast_versions, locations).filter(
        col("ingested_at") <= cutoff
    )
    return daily_conditions(
        latest_per_key(available_versions.drop("timezone"), HOUR_KEY, VERSION_ORDER)
    )


def ride_features(
    ride_log: DataFrame,
    profiles: DataFrame,
    locations: DataFrame,
    forecast_versions: DataFrame,
) -> DataFrame:
    """Join each logged day to its decision-time forecast, avoiding leakage from later versions."""
    user_locations = with_timezone(
        profiles.select("user_id", "location_name"), locations
    )
    user_days = logged_days(
        ride_log, user_locations, build_decision_time_mart(forecast_versions, locations)
    )
    features = user_days.select(
        "user_id", "ride_date", "biked", "regretted", *MORNING_FACT_COLUMNS
    )
    return features.fillna(0, "hours_observed")

"""Predict from the morning forecast whether a user will regret biking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from daymart.learning.classifier import Classifier, soft_clip
from daymart.settings import DEFAULT_LIMITS, RAIN_RANGE, WIND_RANGE, Limits
from daymart.sources.warehouse import Warehouse


def regret_classifier(defaults: Limits = DEFAULT_LIMITS) -> Classifier:
    """Build the classifier for ``rides_with_profiles`` from weather features and per-user limits."""
    user_limits = defaults.per_person()
    rain = col("commute_precip_prob_max")
    wind = col("commute_wind_max_kmh")
    rain = when(RAIN_RANGE.holds(rain), rain)
    wind = when(WIND_RANGE.holds(wind), wind)
    temperature = col("daylight_temp_avg_c")
    features = {
        "rain": soft_clip(rain, 100),
        "wind": soft_clip(wind, 100),
        "gale": soft_clip(greatest(wind - defaults.max_bike_wind_kmh, lit(0)), 20),
        "rain_over_own_limit": soft_clip(
            rain.cast("double") - user_limits.max_bike_precip_prob, 20
        ),
        "wind_over_own_limit": soft_clip(wind - user_limits.max_bike_wind_kmh, 10),
        "cold": soft_clip(greatest(defaults.min_run_temp_c - temperature, lit(0)), 6),
        "heat": soft_clip(greatest(temperature - defaults.max_run_temp_c, lit(0)), 6),
        "rain_unknown": rain.isNull(),
        "wind_unknown": wind.isNull(),
    }
    return Classifier(
        "regret", features, label="regretted", probability="regret_probability"
    )


def rides_with_profiles(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Filter ride features to the days a user biked, and join the limits from their profile."""
    return features.filter("biked").join(profiles, "user_id")


def predict_regret(
    warehouse: Warehouse, features: DataFrame, profiles: DataFrame, holdout_start: date
) -> DataFrame:
    """Train on rides before ``holdout_start`` and predict the regret probability for the rest."""
    rides = rides_with_profiles(features, profiles)
    scored = regret_classifier().backtest(
        warehouse, rides, col("ride_date") >= holdout_start
    )
    return scored.select("user_id", "ride_date", "regretted", "regret_probability")

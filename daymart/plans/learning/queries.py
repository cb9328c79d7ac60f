"""Machine learning queries: point-in-time features, predictions, user thresholds and clustering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daymart.learning import climate, flip_risk, rain_limits, regret
from daymart.models import history, rides
from daymart.plans import defaults
from daymart.plans.common import build_mart_from_input
from daymart.sources.inputs import read_input, read_inputs
from daymart.sources.warehouse import Warehouse


def ride_features(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish point-in-time features for each logged day, using the forecast as of that morning."""
    table_names = ("ride_log", "user_profiles", "locations", "forecast_versions")
    features = rides.ride_features(*read_inputs(spark, data_dir, *table_names))
    return Warehouse(spark, warehouse_dir).publish("ride_features", features)


def regret_model(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    holdout_from: date = defaults.HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and save a model that predicts ride regret, then score the holdout set."""
    warehouse = Warehouse(spark, warehouse_dir)
    features = ride_features(spark, data_dir, warehouse_dir=warehouse.root)
    profiles = read_input(spark, data_dir, "user_profiles")
    return regret.predict_regret(warehouse, features, profiles, holdout_from)


def verdict_flip_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    holdout_from: date = defaults.HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and save a model that predicts bike verdict flips, then score the holdout set."""
    outlooks = history.outlooks(read_input(spark, data_dir, "forecast_versions"))
    return flip_risk.predict_flips(
        Warehouse(spark, warehouse_dir), outlooks, holdout_from
    )


def learn_rain_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's rain threshold from the days they did and did not bike."""
    ride_log, profiles = read_inputs(spark, data_dir, "ride_log", "user_profiles")
    logged_days = rides.logged_days(
        ride_log, profiles, build_mart_from_input(spark, data_dir)
    )
    return rain_limits.learn_rain_limits(logged_days)


def climate_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = climate.CLUSTERS
) -> DataFrame:
    """Cluster locations by climate so that they can share default thresholds."""
    climates = climate.location_climates(
        read_input(spark, data_dir, "raw_weather_hourly")
    )
    return climate.cluster_climates(climates, clusters)

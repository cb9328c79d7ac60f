"""Cluster locations by climate so that they can share sensible default limits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from daymart.session import checkpoint
from daymart.settings import MEASURE_RANGES

CLUSTERS = 6
MEANS = {
    "temp_mean": "temperature_c",
    "rain_mean": "precipitation_prob",
    "wind_mean": "wind_speed_kmh",
}

_MAX_FIT_ATTEMPTS = 5
# Differences in means beyond this precision are floating-point noise from summation order.
_SIGNIFICANT_DIGITS = 12


def location_climates(hourly: DataFrame) -> DataFrame:
    """Average temperature, rain and wind per location, over rows where all three are in range."""
    for name, bounds in MEASURE_RANGES.items():
        hourly = hourly.filter(bounds.holds(name))
    means = [avg(measure).alias(name) for name, measure in MEANS.items()]
    return hourly.groupBy("location_name").agg(*means)


def cluster_climates(
    climates: DataFrame, num_clusters: int = CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add a ``cluster_id`` by running k-means on the standardised means.

    No cluster is empty. The number of clusters is capped at the number of distinct climates.
    """
    climates = checkpoint(climates)
    points = climates.withColumn("point", _standardise_features(climates))
    distinct_points = checkpoint(points.groupBy("point").count())
    num_clusters = min(num_clusters, distinct_points.count())
    if num_clusters < 2:
        return climates.withColumn("cluster_id", lit(0))
    features = array_to_vector(col("point"))
    model = _fit_kmeans(
        distinct_points.withColumn("features", features), num_clusters, seed
    )
    predictions = model.transform(points.withColumn("features", features))
    return predictions.select(*climates.columns, col("prediction").alias("cluster_id"))


def _standardise_features(climates: DataFrame) -> Column:
    feature_stats = climates.agg(
        *[struct(avg(name), stddev_pop(name)) for name in MEANS]
    ).first()
    scaled = []
    for name, (mean, stddev) in zip(MEANS, feature_stats, strict=True):
        has_variance = (
            mean is not None and stddev > abs(mean) * 10**-_SIGNIFICANT_DIGITS
        )
        z_score = F.round((col(name) - mean) / stddev, _SIGNIFICANT_DIGITS)
        scaled.append(z_score if has_variance else lit(0.0))
    return array(*scaled)


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialisation steps if a cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        init_params = {"initSteps": 2 + 2 * attempt, "seed": seed + attempt}
        kmeans = KMeans(k=num_clusters, weightCol="count", maxIter=100, **init_params)
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means did not find {num_clusters} clusters in {_MAX_FIT_ATTEMPTS} attempts"
    )

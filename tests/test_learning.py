"""Tests for the ML models: quality on holdout dates and no leakage from the holdout set."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from daymart.learning import climate, flip_risk, regret
from daymart.models import history
from daymart.plans import defaults
from daymart.plans.learning import queries as learning
from daymart.sources.inputs import read_input
from tests.building import (
    DAY,
    HOUR,
    MIDNIGHT,
    TODAY,
    make_hourly_rows,
    make_df,
    hour,
    hourly,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_named_sql

FEATURES_SCHEMA = """
    user_id bigint, ride_date date, biked boolean, regretted boolean,
    daylight_temp_avg_c double, commute_precip_prob_max int, commute_wind_max_kmh double
"""
CLIMATES_SCHEMA = (
    "location_name string, temp_mean double, rain_mean double, wind_mean double"
)


def area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (probabilities.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def assert_good_predictions(
    spark, warehouse, model_name: str, scored_df, least_area: float
) -> None:
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.iloc[:, 3].between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    labels = labelled_pdf.iloc[:, 2].astype(bool)
    probabilities = labelled_pdf.iloc[:, 3]
    auc = area_under_roc(labels, probabilities)
    assert auc >= least_area
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.04)
    metrics = warehouse.published(f"{model_name}_quality").rows.first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_regret_model_meets_min_auc_and_scores_match_after_reload(
    spark, data_root, warehouse
):
    input_dir = str(data_root / "sf0.1")
    scored_df = learning.regret_model(spark, input_dir, warehouse_dir=warehouse.root)
    assert_good_predictions(spark, warehouse, "regret", scored_df, least_area=0.8)

    features_df = warehouse.published("ride_features").rows
    holdout_df = features_df.where(col("ride_date") >= defaults.HOLDOUT_START_DATE)
    rides_df = regret.rides_with_profiles(
        holdout_df, read_input(spark, input_dir, "user_profiles")
    )
    classifier = regret.regret_classifier()
    rescored_df = classifier.score(classifier.load(warehouse), rides_df)
    assert_same_rows(scored_df, collect_sorted_rows(rescored_df, *scored_df.columns))


def test_regret_model_handles_nulls_and_outliers_without_label_leakage(
    spark, warehouse
):
    forecasts = [(5, 10.0), (95, 10.0), (None, None), (255, -99.0), (0, 1e300)]
    train_rows = [
        (n % 2, TODAY - n * DAY, True, rain == 95 if n % 7 else None, 15.0, rain, wind)
        for n, (rain, wind) in enumerate(forecasts * 12, 1)
    ]
    profiles = [{"user_id": user_id} for user_id in range(4)]
    profiles.append({"user_id": 4, "max_bike_precip_prob": -(2**31)})

    def predict_probabilities(label: bool | None) -> list[float]:
        holdout_rows = [
            (n, TODAY, True, label, None, *forecast)
            for n, forecast in enumerate(forecasts)
        ]
        tables = make_df(spark, FEATURES_SCHEMA, train_rows + holdout_rows), make_df(
            spark, "user_profiles", profiles
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                regret.predict_regret(warehouse, *tables, TODAY)
            )
        ]

    dry_prob, wet_prob, *edge_case_probs = probabilities = predict_probabilities(True)
    assert (
        dry_prob < 0.2
        and wet_prob > 0.8
        and all(0 <= prob <= 1 for prob in edge_case_probs)
    )
    assert predict_probabilities(None) == pytest.approx(probabilities)


def test_flip_risk_model_scores_every_revised_holdout_day(spark, data_root, warehouse):
    input_dir = str(data_root / "sf0.1")
    scored_df = learning.verdict_flip_risk(
        spark, input_dir, warehouse_dir=warehouse.root
    )
    assert_good_predictions(spark, warehouse, "flip_risk", scored_df, least_area=0.78)
    expected = [
        (location, day, first != last)
        for location, day, outlook_count, _, _, first, last, *_ in run_named_sql(
            "verdict_flips", input_dir
        )[1]
        if outlook_count > 1 and day >= defaults.HOLDOUT_START_DATE
    ]
    assert_same_rows(scored_df.drop("flip_probability"), expected)


def test_holdout_revisions_do_not_affect_flip_predictions(spark, warehouse):
    def predict(holdout_rain: int) -> list[tuple]:
        rng, rows = random.Random(6), []
        for days_ago in range(12):
            start = MIDNIGHT - days_ago * DAY
            first_rain = rng.choice([None, 10, 35, 45, 255])
            last_rain = rng.choice([30, 50]) if days_ago else holdout_rain
            rows += make_hourly_rows(
                start, rain=first_rain, ingested_at=start - HOUR, run=f"{days_ago}a"
            )
            rows += make_hourly_rows(
                start, rain=last_rain, ingested_at=start, run=f"{days_ago}b"
            )
        outlooks_df = history.outlooks(hourly(spark, rows))
        return collect_sorted_rows(
            flip_risk.predict_flips(warehouse, outlooks_df, TODAY)
        )

    [dry_row], [wet_row] = predict(0), predict(100)
    assert dry_row[2] != wet_row[2]
    assert dry_row[3] == pytest.approx(wet_row[3])


def test_clusters_have_low_inertia_and_assign_locations_to_nearest_centroid(
    spark, data_root
):
    clusters_pdf = learning.climate_clusters(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    means = clusters_pdf[list(climate.MEANS)]
    standardized = (means - means.mean()) / means.std(ddof=0)
    centroids = standardized.groupby(clusters_pdf.cluster_id).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert np.array_equal(squared_distances.argmin(axis=1), clusters_pdf.cluster_id)
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.4 * (standardized.to_numpy() ** 2).sum()
    )


def test_location_climates_exclude_rows_with_any_invalid_measure(spark):
    invalid_rows = [
        hour(rain=None),
        hour(wind=-1.0),
        hour(temperature=999.0),
        hour(rain=101, place="B"),
    ]
    rows = (
        [hour(MIDNIGHT, 10.0, 0, 0.0)] * 2
        + [hour(MIDNIGHT, 13.0, 30, 6.0)]
        + invalid_rows
    )
    assert collect_sorted_rows(climate.location_climates(hourly(spark, rows))) == [
        ("Ash", 11.0, 10.0, 2.0)
    ]


@pytest.mark.parametrize(
    "winds", [[5.0], [1.0, 2.0, 9.0], [1.0, 1.5, 2.0, 1e2, 1e4, 1e6]]
)
def test_up_to_k_distinct_climates_get_separate_clusters(spark, winds):
    rows = [(f"{wind} {i}", 0.1, 20.0, wind) for wind in winds for i in range(3)]
    clustered_df = climate.cluster_climates(make_df(spark, CLIMATES_SCHEMA, rows))
    pairs = set(collect_sorted_rows(clustered_df, "cluster_id", "wind_mean"))
    assert sorted(cluster_id for cluster_id, _ in pairs) == list(range(len(winds)))

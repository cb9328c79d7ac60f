"""Predict from a day's first forecast whether restatements will flip its bike verdict."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, max_by, struct

from daymart.functions.clock import HOUR, units_between
from daymart.functions.rules import any_of, bike_verdict
from daymart.learning.classifier import Classifier, soft_clip
from daymart.models.history import OUTLOOK_ORDER
from daymart.operators.merge import earliest_per_key
from daymart.schemas import DAY_KEY
from daymart.settings import DEFAULT_LIMITS, RAIN_RANGE, Limits
from daymart.sources.warehouse import Warehouse

# Approximate change per restatement, used to put the rain and wind margins on a common scale.
TYPICAL_RAIN_CHANGE = 20
TYPICAL_WIND_CHANGE = 8


def flip_classifier(limits: Limits = DEFAULT_LIMITS) -> Classifier:
    """Build the classifier for ``first_outlooks``. Its main feature is the margin to the limits."""
    rain = col("commute_precip_prob_max")
    wind = col("commute_wind_max_kmh")
    margin = greatest(
        (coalesce(rain, lit(0.0)) - limits.max_bike_precip_prob) / TYPICAL_RAIN_CHANGE,
        (coalesce(wind, lit(0.0)) - limits.max_bike_wind_kmh) / TYPICAL_WIND_CHANGE,
    )
    lead_hours = units_between(
        "last_ingested_at", col("valid_date").cast("timestamp_ntz"), HOUR
    )
    features = {
        "margin": soft_clip(F.abs(margin), 2),
        "answered_no": margin > 0,
        "lead": soft_clip(lead_hours, 48),
        "rain_unknown": rain.isNull(),
        "wind_unknown": wind.isNull(),
        "rain_impossible": any_of([~RAIN_RANGE.holds(rain)]),
    }
    return Classifier(
        "flip_risk", features, label="overturned", probability="flip_probability"
    )


def first_outlooks(outlooks: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return each restated day's first outlook, flagged ``overturned`` if the last verdict differs."""
    verdict = bike_verdict(limits).answer
    latest_verdict = max_by(verdict, struct(*OUTLOOK_ORDER))
    return (
        earliest_per_key(
            outlooks, DAY_KEY, OUTLOOK_ORDER, seen=count("*"), last=latest_verdict
        )
        .filter(col("seen") > 1)
        .withColumn("overturned", verdict != col("last"))
        .drop("seen", "last")
    )


def predict_flips(
    warehouse: Warehouse, outlooks: DataFrame, holdout_start: date
) -> DataFrame:
    """Train on days before ``holdout_start`` and predict the flip probability for the rest."""
    examples = first_outlooks(outlooks)
    scored = flip_classifier().backtest(
        warehouse, examples, col("valid_date") >= holdout_start
    )
    return scored.select(*DAY_KEY, "overturned", "flip_probability")

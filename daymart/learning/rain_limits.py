"""Learn each user's effective rain limit from the days on which they did and did not bike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    least,
    lit,
    struct,
    transform,
    when,
)

from daymart.settings import DEFAULT_LIMITS, RAIN_RANGE, Limits

MIN_EXAMPLES = 5


def learn_rain_limits(
    logged_days: DataFrame,
    defaults: Limits = DEFAULT_LIMITS,
    min_examples: int = MIN_EXAMPLES,
) -> DataFrame:
    """Return each user's current rain limit and the one misclassifying the fewest ``logged_days``.

    Ties are broken by distance from the current limit, then by the lower limit. Days are
    pre-aggregated by rain probability, so each user has at most 101 buckets. The error count changes
    only at those probabilities, so the best limit is one of them, just below one, or the current limit.
    """
    rain = col("commute_precip_prob_max")
    biked = col("biked")
    current_limit = col("current_limit")
    configured_limit = defaults.per_person().max_bike_precip_prob.alias("current_limit")
    user_histograms = (
        logged_days.filter(biked.isNotNull() & RAIN_RANGE.holds(rain))
        .groupBy("user_id", configured_limit, rain.alias("rain"))
        .agg(count_if(biked).alias("rode"), count_if(~biked).alias("stayed"))
        .groupBy("user_id", "current_limit")
        .agg(
            F.sum(col("rode") + col("stayed")).alias("examples"),
            collect_list(struct("rain", "rode", "stayed")).alias("counts"),
        )
        .filter(col("examples") >= min_examples)
    )

    def count_errors(limit: Column) -> Column:
        return aggregate(
            "counts",
            lit(0).cast("long"),
            lambda acc, bucket: acc
            + when(bucket.rain <= limit, bucket.stayed).otherwise(bucket.rode),
        )

    def score_candidate(candidate: Column) -> Column:
        limit = greatest(lit(RAIN_RANGE.low), least(candidate, lit(RAIN_RANGE.high)))
        distance = F.abs(limit.cast("long") - current_limit)
        return struct(
            count_errors(limit).alias("errors"),
            distance.alias("change"),
            limit.alias("limit"),
        )

    lower_candidates = transform("counts.rain", lambda probability: probability - 1)
    candidates = concat("counts.rain", lower_candidates, array(current_limit))
    return user_histograms.withColumn(
        "best", array_min(transform(candidates, score_candidate))
    ).select(
        "user_id",
        "examples",
        "current_limit",
        col("best.limit").alias("learned_limit"),
        count_errors(current_limit).alias("current_errors"),
        col("best.errors").alias("learned_errors"),
    )

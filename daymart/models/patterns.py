"""Multi-day verdict analysis: streaks, weekly summaries and threshold sweeps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    row_number,
    weekday,
    when,
)

from daymart.functions.rules import bike_verdict, daily_verdicts
from daymart.schemas import DAY_KEY
from daymart.settings import DEFAULT_LIMITS, Limits

RAIN_LIMITS = (20, 30, 40, 50, 60)
WIND_LIMITS = (25.0, 30.0, 35.0, 40.0, 45.0)


def sweep_thresholds(
    mart: DataFrame,
    rain_limits: Sequence[int] = RAIN_LIMITS,
    wind_limits: Sequence[float] = WIND_LIMITS,
    baseline_limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count bikeable days and days that differ from the baseline, per location and limit pair."""
    candidate_limits = replace(
        baseline_limits,
        max_bike_precip_prob=col("rain_limit"),
        max_bike_wind_kmh=col("wind_limit"),
    )
    is_bikeable = bike_verdict(candidate_limits).answer
    return (
        mart.withColumn(
            "rain_limit", explode(lit(list(rain_limits)).cast("array<int>"))
        )
        .withColumn("wind_limit", explode(lit(list(wind_limits)).cast("array<double>")))
        .groupBy("location_name", "rain_limit", "wind_limit")
        .agg(
            count("*").alias("total_days"),
            count_if(is_bikeable).alias("yes_days"),
            count_if(is_bikeable != bike_verdict(baseline_limits).answer).alias(
                "changed_days"
            ),
        )
    )


def find_streaks(verdicts: DataFrame) -> DataFrame:
    """Find streaks of consecutive dates with the same ``answer`` and flag the longest per answer.

    Each location has one verdict per day, so window partitions are bounded by the number of days.
    """
    answer_window = Window.partitionBy("location_name", "answer")
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_key = date_sub(
        "valid_date", row_number().over(answer_window.orderBy("valid_date"))
    )
    length_window = answer_window.orderBy(desc("streak_days"), "start_date")
    return (
        verdicts.select(*DAY_KEY, "answer", streak_key.alias("anchor"))
        .groupBy("location_name", "answer", "anchor")
        .agg(
            F.min("valid_date").alias("start_date"),
            F.max("valid_date").alias("end_date"),
            count("*").alias("streak_days"),
        )
        .select("location_name", "start_date", "end_date", "answer", "streak_days")
        .withColumn("is_longest", row_number().over(length_window) == 1)
    )


def build_weekly_summary(
    mart: DataFrame, locations: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count suitable days and rejection reasons per week by location, by time zone and overall."""
    verdicts = daily_verdicts(limits)
    conditions = {"location_days": lit(True)}
    conditions |= {f"{verdict.name}_days": verdict.answer for verdict in verdicts}
    conditions |= {
        cause.name: cause.applies
        for verdict in verdicts
        for cause in verdict.objections
    }

    week_start = date_sub("valid_date", weekday("valid_date")).alias("week_start")
    grouping_sets = [
        ["week_start", "location_name"],
        ["week_start", "timezone"],
        ["week_start"],
    ]
    scope = (
        when(col("location_name").isNotNull(), "location")
        .when(col("timezone").isNotNull(), "timezone")
        .otherwise("all")
    )
    scope_name = coalesce("location_name", "timezone", lit("all"))
    return (
        mart.groupBy("location_name", week_start)
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
        .join(locations, "location_name")
        .groupingSets(grouping_sets, "week_start", "location_name", "timezone")
        .agg(*[F.sum(name).alias(name) for name in conditions])
        .select(
            "week_start",
            scope.alias("scope"),
            scope_name.alias("scope_name"),
            *conditions,
        )
    )

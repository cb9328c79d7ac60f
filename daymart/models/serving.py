"""Serving layer: look up daily facts in the mart, compute verdicts and apply the quality gate."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_format,
    explode,
    format_string,
    lit,
    when,
)

from daymart.functions.clock import candidate_local_dates, local_today
from daymart.functions.decimals import format_one_decimal
from daymart.functions.rules import (
    Verdict,
    bike_verdict_with_air,
    daily_verdicts,
    run_verdict,
    verdict_columns,
)
from daymart.operators.joins import skew_aware_join
from daymart.schemas import DAY_KEY
from daymart.settings import DEFAULT_LIMITS, Limits

BRIEF_DAYS = 3

# Daily fact columns exposed to consumers.
SERVED_FACT_COLUMNS = (
    "temp_min_c",
    "temp_max_c",
    "daylight_temp_avg_c",
    "daylight_precip_prob_max",
    "commute_precip_prob_max",
    "commute_wind_max_kmh",
    "wind_max_kmh",
    "hours_observed",
)


def evaluate_verdict(mart: DataFrame, verdict: Verdict) -> DataFrame:
    """Return a verdict's answer and reasons per location and day, without the quality gate."""
    return mart.select(
        *DAY_KEY, verdict.answer.alias("answer"), verdict.reasons.alias("reasons")
    )


def compute_all_verdicts(mart: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute both verdicts per location and day, with completeness and freshness columns."""
    base_cols = [*DAY_KEY, "hours_observed", "last_ingested_at"]
    verdicts = verdict_columns(daily_verdicts(limits))
    return mart.withColumns(verdicts).select(*base_cols, *verdicts)


def compute_user_verdicts(
    profiles: DataFrame, mart: DataFrame, default_limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute both verdicts per user and day, using each user's own limits."""
    verdicts = verdict_columns(daily_verdicts(default_limits.per_person()))
    user_days = skew_aware_join(profiles, mart, ["location_name"], "inner").withColumns(
        verdicts
    )
    return user_days.select("user_id", "valid_date", "location_name", *verdicts)


def get_todays_facts(
    profiles: DataFrame, locations: DataFrame, mart: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the facts for each user's current local date, with a ``found`` flag."""
    todays_facts = _build_today_requests(locations, as_of).join(
        mart, list(DAY_KEY), "left"
    )
    return skew_aware_join(profiles, todays_facts, ["location_name"]).select(
        "user_id",
        "location_name",
        col("valid_date").alias("local_date"),
        col("hours_observed").isNotNull().alias("found"),
        *SERVED_FACT_COLUMNS,
    )


def get_todays_verdicts(
    locations: DataFrame,
    mart: DataFrame,
    gate: DataFrame,
    as_of: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return today's verdicts for each location, or the failed checks that block them."""
    return apply_quality_gate(
        _build_today_requests(locations, as_of), mart, gate
    ).select(
        "location_name",
        col("valid_date").alias("local_date"),
        "status",
        "failed_checks",
        *_mask_unless_served(verdict_columns(daily_verdicts(limits))),
    )


def build_user_answers(
    profiles: DataFrame,
    locations: DataFrame,
    wide_mart: DataFrame,
    gate: DataFrame,
    as_of: datetime,
    default_limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build today's quality-gated verdicts using each user's limits, including air quality.

    Users whose location is not in ``locations`` get the ``status`` 'unlisted'.
    """
    user_limits = default_limits.per_person()
    gated_days = apply_quality_gate(
        _build_today_requests(locations, as_of), wide_mart, gate
    )
    user_days = skew_aware_join(profiles, gated_days, ["location_name"]).fillna(
        "unlisted", "status"
    )
    return user_days.select(
        "user_id",
        "location_name",
        col("valid_date").alias("local_date"),
        "status",
        *_mask_unless_served(
            verdict_columns(
                [bike_verdict_with_air(user_limits), run_verdict(user_limits)]
            )
        ),
    )


def serve_requested_days(
    requests: DataFrame,
    mart: DataFrame,
    gate: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return quality-gated facts and verdicts for each ``location_name`` and ``target_date``.

    Refused requests list their ``failed_checks``, or 'unlisted' if the location has no gate row.
    """
    fact_cols = {name: col(name) for name in SERVED_FACT_COLUMNS}
    return apply_quality_gate(
        requests.withColumn("valid_date", col("target_date")), mart, gate
    ).select(
        "location_name",
        "target_date",
        "status",
        coalesce("failed_checks", lit("unlisted")).alias("failed_checks"),
        *_mask_unless_served(fact_cols | verdict_columns(daily_verdicts(limits))),
    )


def get_brief_dates(
    as_of: datetime, target_dates: Sequence[date] | None = None
) -> Sequence[date]:
    """Return the mart dates that ``brief`` may need, across all time zones."""
    return (
        candidate_local_dates(as_of, BRIEF_DAYS - 1)
        if target_dates is None
        else target_dates
    )


def brief(
    locations: DataFrame,
    mart: DataFrame,
    gate: DataFrame,
    as_of: datetime,
    target_dates: Sequence[date] | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build a text brief per location and target date (default: today and the next two days)."""
    if target_dates is None:
        dates = array(
            *[date_add(local_today(as_of), offset) for offset in range(BRIEF_DAYS)]
        )
    else:
        dates = lit(sorted(set(target_dates))).cast("array<date>")
    requests = locations.select("location_name", explode(dates).alias("valid_date"))

    content_cols = {"summary": _format_summary()}
    for verdict in daily_verdicts(limits):
        content_cols[f"{verdict.name}_answer"] = verdict.answer
        content_cols[f"{verdict.name}_line"] = verdict.line
    formatted_date = date_format("valid_date", "EEEE dd MMMM yyyy")
    return apply_quality_gate(requests, mart, gate).select(
        "location_name",
        col("valid_date").alias("target_date"),
        "status",
        concat_ws(" — ", "location_name", formatted_date).alias("heading"),
        *_mask_unless_served(content_cols),
        "failed_checks",
    )


def apply_quality_gate(
    requests: DataFrame, mart: DataFrame, gate: DataFrame
) -> DataFrame:
    """Join each request to its gate and daily facts, and set ``status`` to refused, missing or ok.

    'refused' takes precedence, and also applies to locations with no gate row.
    """
    status = (
        when(~coalesce("gate_open", lit(False)), "refused")
        .when(col("hours_observed").isNull(), "missing")
        .otherwise("ok")
    )
    return (
        requests.join(gate, "location_name", "left")
        .join(mart, list(DAY_KEY), "left")
        .withColumn("status", status)
    )


def _build_today_requests(locations: DataFrame, as_of: datetime) -> DataFrame:
    return locations.select("location_name", local_today(as_of).alias("valid_date"))


def _mask_unless_served(columns: dict[str, Column]) -> list[Column]:
    return [
        when(col("status") == "ok", expr).alias(name) for name, expr in columns.items()
    ]


def _format_summary() -> Column:
    return format_string(
        "%s–%s°C, peak rain chance %s%%, max wind %s km/h",
        format_one_decimal(col("temp_min_c")),
        format_one_decimal(col("temp_max_c")),
        coalesce(col("daylight_precip_prob_max").cast("string"), lit("None")),
        format_one_decimal(col("wind_max_kmh")),
    )

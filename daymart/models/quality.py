"""Data quality checks that gate serving verdicts from the mart, plus diagnostic reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    format_string,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from daymart.functions.clock import (
    HOUR,
    date_of,
    candidate_local_dates,
    timestamp_ntz_lit,
    local_today,
    units_between,
)
from daymart.functions.rules import freshness_grade, out_of_range, range_problems
from daymart.operators import checks
from daymart.operators.checks import QualityCheck
from daymart.operators.column_tests import AcceptedRange, NotNull, UniqueCombination
from daymart.operators.copies import (
    count_rows_per_hour,
    count_hours_with_min_rows,
    find_duplicate_hours,
)
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import top_n_per_key
from daymart.schemas import DAY_KEY, HOUR_KEY, MEASURE_COLUMNS, VERSION_ORDER
from daymart.settings import (
    COMPLETE_DAY_HOURS,
    FRESHNESS_LIMIT_HOURS,
    FRESHNESS_WARN_HOURS,
    MEASURE_RANGES,
    RAIN_RANGE,
    TEMPERATURE_RANGE,
)

CHECK_ORDER = (
    "freshness",
    "today_present",
    "day_completeness",
    "value_ranges",
    "grain_unique",
)
MAX_PARTIAL_DAYS_SHOWN = 3
_COUNT_COLUMNS = ("today_rows", "partial_days", "bad_rows", "duplicate_keys")

STAGING_MODEL = "stg_weather_hourly"
MART_MODEL = "daily_conditions"
MODEL_TESTS = {
    STAGING_MODEL: (
        NotNull("valid_at"),
        NotNull("location_name"),
        AcceptedRange("temperature_c", TEMPERATURE_RANGE),
        AcceptedRange("precipitation_prob", RAIN_RANGE),
    ),
    MART_MODEL: (
        NotNull("valid_date"),
        NotNull("hours_observed"),
        UniqueCombination(DAY_KEY),
    ),
}
HOURLY_TESTS = (
    *[NotNull(measure) for measure in MEASURE_COLUMNS],
    *[AcceptedRange(measure, bounds) for measure, bounds in MEASURE_RANGES.items()],
    UniqueCombination(HOUR_KEY),
)


def build_weather_checks(now: Column, today: Column) -> list[QualityCheck]:
    """Build the five checks in ``CHECK_ORDER``. All are blocking except ``day_completeness``.

    The checks read the metrics ``last_ingested_at``, ``today_rows``, ``partial_days``,
    ``first_partial_days``, ``bad_rows`` and ``duplicate_keys``. Null counts are treated as zero.
    """
    age_hours = units_between("last_ingested_at", now, HOUR)
    today_rows, partial_days, bad_rows, duplicates = [
        coalesce(name, lit(0)) for name in _COUNT_COLUMNS
    ]
    fmt = format_string
    age_detail = fmt(
        f"last ingest %.1fh ago (limit {FRESHNESS_LIMIT_HOURS}h)", F.round(age_hours, 1)
    )
    partial_detail = fmt("%d partial day(s): %s", partial_days, "first_partial_days")
    return [
        QualityCheck(
            "freshness",
            age_hours,
            age_hours < FRESHNESS_LIMIT_HOURS,
            when(age_hours.isNull(), "no data at all").otherwise(age_detail),
        ),
        QualityCheck(
            "today_present",
            today_rows,
            today_rows > 0,
            fmt("%d row(s) for %s", today_rows, today.cast("string")),
        ),
        QualityCheck(
            "day_completeness",
            partial_days,
            partial_days == 0,
            when(partial_days == 0, "all days complete").otherwise(partial_detail),
            blocking=False,
        ),
        QualityCheck(
            "value_ranges",
            bad_rows,
            bad_rows == 0,
            fmt("%d out-of-range row(s)", bad_rows),
        ),
        QualityCheck(
            "grain_unique",
            duplicates,
            duplicates == 0,
            fmt("%d duplicate key(s)", duplicates),
        ),
    ]


def build_location_report(
    locations: DataFrame, hourly: DataFrame, as_of: datetime
) -> DataFrame:
    """Run the five checks per listed location, so one location never blocks or masks another.

    Today is the date of ``as_of`` in the location's own time zone.
    """
    today = col("today")
    metrics = (
        locations.select("location_name", local_today(as_of).alias("today"))
        .join(_compute_location_metrics(hourly, as_of), "location_name", "left")
        .withColumns(
            {
                "today_rows": _has_day(today),
                "first_partial_days": _format_partial_days(),
            }
        )
    )
    return checks.report(
        metrics,
        build_weather_checks(timestamp_ntz_lit(as_of), today),
        ["location_name"],
    )


def build_warehouse_report(
    hourly: DataFrame, as_of: datetime, timezone: str = "UTC"
) -> DataFrame:
    """Run the five checks on the whole table, even if empty, using today's date in ``timezone``."""
    today = local_today(as_of, lit(timezone))
    total_aggs = [
        F.max("last_ingested_at").alias("last_ingested_at"),
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        _take_earliest_days(flatten(collect_list("earliest_partial"))),
    ]
    # Aggregate in two stages so no single task collects every location's earliest partial days.
    metrics = (
        _compute_location_metrics(hourly, as_of)
        .withColumn("today_rows", _has_day(today))
        .groupBy(xxhash64("location_name") % 4096)
        .agg(*total_aggs)
        .agg(*total_aggs)
        .withColumn("first_partial_days", _format_partial_days())
    )
    return checks.report(metrics, build_weather_checks(timestamp_ntz_lit(as_of), today))


def evaluate_location_gate(
    locations: DataFrame, hourly: DataFrame, as_of: datetime
) -> DataFrame:
    """Run the checks and evaluate the quality gate for each listed location."""
    return gate(build_location_report(locations, hourly, as_of))


def gate(report: DataFrame, by: Sequence[str] = ("location_name",)) -> DataFrame:
    """Evaluate the quality gate per location, or for the whole report with ``by=[]``."""
    return checks.gate(report, CHECK_ORDER, by)


def compute_failed_check_impact(gates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the locations and users each failed check blocks, and those blocked by it alone."""
    user_counts = profiles.groupBy("location_name").agg(count("*").alias("people"))
    is_only_failure = col("check_name") == col("failed_checks")
    return (
        gates.filter(~col("gate_open"))
        .join(user_counts, "location_name", "left")
        .fillna(0, "people")
        .withColumn("check_name", explode(split("failed_checks", ", ")))
        .groupBy("check_name")
        .agg(
            count("*").alias("locations_refused"),
            F.sum("people").alias("people_refused"),
            count_if(is_only_failure).alias("locations_regained"),
            F.sum(when(is_only_failure, col("people")).otherwise(0)).alias(
                "people_regained"
            ),
        )
    )


def check_source_freshness(
    locations: DataFrame,
    hourly: DataFrame,
    as_of: datetime,
    warn_after_hours: float = FRESHNESS_WARN_HOURS,
    error_after_hours: float = FRESHNESS_LIMIT_HOURS,
) -> DataFrame:
    """Check the age of each listed location's latest ingest against warn and error thresholds."""
    latest_ingests = hourly.groupBy("location_name").agg(
        F.max("ingested_at").alias("last_ingested_at")
    )
    age_hours = units_between("last_ingested_at", timestamp_ntz_lit(as_of), HOUR)
    return locations.join(latest_ingests, "location_name", "left").select(
        "location_name",
        "last_ingested_at",
        age_hours.alias("age_hours"),
        freshness_grade(age_hours, warn_after_hours, error_after_hours).alias("status"),
    )


def find_earliest_partial_days(
    mart: DataFrame, max_days: int = MAX_PARTIAL_DAYS_SHOWN
) -> DataFrame:
    """Return each location's earliest ``max_days`` partial days and its total partial day count."""
    partial_days = mart.filter(_is_partial_day()).select(*DAY_KEY, "hours_observed")
    totals = partial_days.groupBy("location_name").agg(count("*").alias("partial_days"))
    return (
        top_n_per_key(
            partial_days, ["location_name"], ["valid_date"], max_days, rank="day_rank"
        )
        .join(totals, "location_name")
        .select(
            "location_name", "day_rank", "valid_date", "hours_observed", "partial_days"
        )
    )


def format_range_violations() -> Column:
    """Return the comma-separated names of the range rules that an hourly row violates."""
    return concat_ws(
        ", ",
        *[when(is_violated, name) for name, is_violated in range_problems().items()],
    )


def out_of_range_rows(hourly: DataFrame) -> DataFrame:
    """Return the rows that fail ``value_ranges``, with the violated rules in ``problems``."""
    return hourly.filter(out_of_range()).withColumn(
        "problems", format_range_violations()
    )


def duplicate_keys(hourly: DataFrame) -> DataFrame:
    """Summarize the keys that fail ``grain_unique``. Harmless duplicates have one distinct value.

    A plain count finds the duplicate keys first, so the expensive distinct counts run on few rows.
    """
    duplicate_hours = find_duplicate_hours(hourly, ["location_name"], "valid_at")
    return (
        skew_aware_join(hourly, duplicate_hours, HOUR_KEY, "inner")
        .groupBy(*HOUR_KEY, col("copies").alias("row_count"))
        .agg(
            count_distinct("source_run_id").alias("run_count"),
            count_distinct(struct(*MEASURE_COLUMNS)).alias("distinct_values"),
            F.max(struct(*VERSION_ORDER))["source_run_id"].alias("newest_run_id"),
        )
    )


def _is_partial_day() -> Column:
    return col("hours_observed").between(1, COMPLETE_DAY_HOURS - 1)


def _compute_location_metrics(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the per-location metrics for all five checks in a single scan of the hourly data.

    A day is in the mart if any hour has an in-range temperature, so the mart need not be read.
    """
    valid_date = col("valid_date")
    hours = col("hours_observed")
    hourly_aggs = {
        "last_ingested_at": F.max("ingested_at"),
        "bad_rows": count_if(out_of_range()),
        "hours_observed": count_if(TEMPERATURE_RANGE.holds("temperature_c")),
    }
    rollup_aggs = [
        F.max("last_ingested_at").alias("last_ingested_at"),
        *[F.sum(name).alias(name) for name in ("bad_rows", "duplicate_keys")],
    ]
    is_today_candidate = (hours > 0) & valid_date.isin(
        [day.isoformat() for day in candidate_local_dates(as_of)]
    )
    return (
        count_rows_per_hour(hourly, ["location_name"], "valid_at", **hourly_aggs)
        .withColumn("duplicate_keys", count_hours_with_min_rows(at_least=2))
        .groupBy("location_name", date_of("first").alias("valid_date"))
        .agg(*rollup_aggs, F.sum(hours).alias("hours_observed"))
        .groupBy("location_name")
        .agg(
            *rollup_aggs,
            collect_list(when(is_today_candidate, valid_date)).alias("recent_days"),
            count_if(_is_partial_day()).alias("partial_days"),
            _take_earliest_days(
                collect_list(
                    when(_is_partial_day(), struct(valid_date, "location_name", hours))
                )
            ),
        )
    )


def _has_day(today: Column) -> Column:
    return array_contains("recent_days", today).cast("long")


def _take_earliest_days(days: Column) -> Column:
    return F.slice(sort_array(days), 1, MAX_PARTIAL_DAYS_SHOWN).alias(
        "earliest_partial"
    )


def _format_partial_days() -> Column:
    """Format the earliest partial days as comma-separated 'date=hours' pairs."""
    labels = transform(
        "earliest_partial",
        lambda day: concat_ws("=", day.valid_date, day.hours_observed),
    )
    return array_join(labels, ", ")

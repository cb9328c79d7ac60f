"""Forecast version history: point-in-time snapshots, drift, verdict changes and staleness."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    first,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    struct,
    unix_date,
    var_pop,
    when,
)

from daymart.functions.clock import (
    DAY,
    HOUR,
    date_of,
    timestamp_ntz_lit,
    to_local,
    units_between,
    whole_units_between,
)
from daymart.functions.rules import daily_verdicts, out_of_range, verdict_columns
from daymart.models import quality
from daymart.models.daily import aggregate_daily, stage
from daymart.models.places import with_timezone
from daymart.operators import checks, spread, timelines
from daymart.operators.copies import deduplicate_hours
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import latest_per_key
from daymart.schemas import DAY_KEY, HOUR_KEY, MEASURE_COLUMNS, VERSION_ORDER
from daymart.settings import (
    COMPLETE_DAY_HOURS,
    DEFAULT_LIMITS,
    FRESHNESS_LIMIT_HOURS,
    MEASURE_RANGES,
    TEMPERATURE_RANGE,
    Limits,
)

LEAD_BAND_HOURS = 6
MIN_PAIRS_FOR_FIT = 30
OUTLOOK_ORDER = ("last_ingested_at", "source_run_id")

_TIME_BUCKET_KEY = ("location_name", "span")
_FALLBACK_BUCKET_HOURS = (4, 1)


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Remove duplicate hourly versions caused by redelivered runs."""
    return deduplicate_hours(versions, ["source_run_id", "location_name"], "valid_at")


def get_snapshot_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the hourly table at ``as_of``, with each hour's version count up to that time."""
    ingested = deduplicate_versions(
        versions.filter(col("ingested_at") <= timestamp_ntz_lit(as_of))
    )
    return latest_per_key(ingested, HOUR_KEY, VERSION_ORDER, versions_known=count("*"))


def build_revision_history(versions: DataFrame) -> DataFrame:
    """Return each revision of an hourly forecast with its validity period (SCD Type 2)."""
    return timelines.build_state_periods(
        versions, HOUR_KEY, VERSION_ORDER, MEASURE_COLUMNS
    ).select(
        *HOUR_KEY,
        col("number").alias("revision"),
        *MEASURE_COLUMNS,
        col("ingested_at").alias("known_from"),
        col("until").alias("known_until"),
        "source_run_id",
        col("rows").alias("confirmations"),
    )


def compute_forecast_errors(versions: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each earlier version's ``lead_hours`` and error against the hour's final version.

    Each error is final minus earlier, or null unless both values are in range. Versions ingested
    after their valid time are not forecasts and are excluded.
    """
    valid_measures = {
        name: when(bounds.holds(name), col(name))
        for name, bounds in MEASURE_RANGES.items()
    }
    valid_versions = versions.filter(
        TEMPERATURE_RANGE.holds("temperature_c")
    ).withColumns(valid_measures)
    row_count = versions.count()
    regular_rows, hot_rows = _assign_time_buckets(valid_versions, row_count)
    pairs = _add_final_version_by_sort(regular_rows, locations, row_count)
    if hot_rows is not None:
        pairs = pairs.unionByName(_add_final_version_by_join(hot_rows, locations))
    lead_hours = units_between(to_local("ingested_at"), "valid_at", HOUR)
    is_forecast = (col("source_run_id") != col("final.source_run_id")) & (
        lead_hours >= 0
    )
    return pairs.filter(is_forecast).select(
        "location_name",
        lead_hours.alias("lead_hours"),
        *[(col(f"final.{name}") - col(name)).alias(name) for name in MEASURE_COLUMNS],
    )


def compute_drift_by_lead_time(
    errors: DataFrame, band_hours: int = LEAD_BAND_HOURS
) -> DataFrame:
    """Aggregate ``compute_forecast_errors`` into MAE and RMSE by location and lead-time band."""
    band_start = floor(col("lead_hours") / band_hours) * band_hours
    temp_error = col("temperature_c")
    return errors.groupBy("location_name", band_start.alias("lead_from_hours")).agg(
        count("*").alias("pairs"),
        avg(F.abs(temp_error)).alias("temp_mae"),
        sqrt(avg(temp_error * temp_error)).alias("temp_rmse"),
        avg(F.abs("precipitation_prob")).alias("rain_mae"),
        avg(F.abs("wind_speed_kmh")).alias("wind_mae"),
    )


def fit_bias_correction(
    errors: DataFrame, min_pairs: int = MIN_PAIRS_FOR_FIT
) -> DataFrame:
    """Fit a least-squares regression of temperature error on lead time for each location.

    The fit only needs moments, so it benefits from partial aggregation.
    """
    error = col("temperature_c")
    lead_hours = col("lead_hours")
    slope = regr_slope(error, lead_hours)
    residual_variance = var_pop(error) - slope * covar_pop(error, lead_hours)
    fits = errors.groupBy("location_name").agg(
        count("*").alias("pairs"),
        regr_intercept(error, lead_hours).alias("intercept_c"),
        slope.alias("slope_c_per_hour"),
        sqrt(avg(error * error)).alias("rmse_before"),
        sqrt(greatest(residual_variance, lit(0.0))).alias("rmse_after"),
        (F.min(lead_hours) < F.max(lead_hours)).alias("_varied"),
    )
    return (
        fits.filter((col("pairs") >= min_pairs) & col("_varied"))
        .withColumn("rmse_after", least("rmse_after", "rmse_before"))
        .drop("_varied")
    )


def outlooks(versions: DataFrame) -> DataFrame:
    """Build daily mart rows separately for each run, keeping only complete days."""
    daily = aggregate_daily(
        stage(deduplicate_versions(versions)), by=["location_name", "source_run_id"]
    )
    return daily.filter(col("hours_observed") >= COMPLETE_DAY_HOURS)


def verdict_flips(
    daily_outlooks: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count how often each verdict changed across a day's successive ``outlooks``."""
    with_verdicts = daily_outlooks.withColumns(verdict_columns(daily_verdicts(limits)))
    changes = timelines.count_changes(
        with_verdicts, DAY_KEY, OUTLOOK_ORDER, ["bike_answer", "run_answer"]
    )
    return changes.select(
        *DAY_KEY,
        col("rows").alias("outlooks"),
        col("changes_bike_answer").alias("bike_flips"),
        col("changes_run_answer").alias("run_flips"),
        "first_bike_answer",
        "last_bike_answer",
        "first_run_answer",
        "last_run_answer",
    )


def find_stale_periods(
    versions: DataFrame,
    as_of: datetime,
    max_age: timedelta = FRESHNESS_LIMIT_HOURS * HOUR,
) -> DataFrame:
    """Find the periods in which a location's latest forecast was older than ``max_age``."""
    as_of_ts = timestamp_ntz_lit(as_of)
    ingested = versions.filter(col("ingested_at") <= as_of_ts)
    stale_from = col("last_at") + max_age
    stale_until = coalesce("next_at", as_of_ts)
    starts_in_slot = col("first_at") >= col("slot")
    return (
        timelines.sessionize(ingested, ["location_name"], "ingested_at", max_age)
        .filter(starts_in_slot & (stale_until > stale_from))
        .select(
            "location_name",
            stale_from.alias("stale_from"),
            col("next_at").alias("recovered_at"),
            units_between(stale_from, stale_until, HOUR).alias("stale_hours"),
        )
    )


def backtest_quality_gate(
    locations: DataFrame, versions: DataFrame, last_check: datetime, num_days: int
) -> DataFrame:
    """Backtest the quality gate at the same time daily for ``num_days``, ending at ``last_check``.

    Each check uses only the versions ingested by that time.
    """
    keys = ["location_name", "checked_at"]
    checked_at = (timestamp_ntz_lit(last_check) - col("days_ago") * DAY).alias(
        "checked_at"
    )
    today = date_of(to_local("checked_at"))
    covers_today = col("plausible") & (col("valid_date") == today)
    timezones = locations.select("location_name", "timezone")
    metrics = (
        _aggregate_by_validity_interval(versions, last_check, num_days)
        .join(timezones, "location_name")
        .withColumn("days_ago", explode(sequence("from_days_ago", "to_days_ago")))
        .select("*", checked_at)
        .groupBy(*keys)
        .agg(
            F.sum("hours").alias("hours_stored"),
            F.sum("bad_rows").alias("bad_rows"),
            F.max("ingested_at").alias("last_ingested_at"),
            bool_or(covers_today).cast("int").alias("today_rows"),
        )
    )
    dense_metrics = (
        timezones.withColumn("days_ago", explode(sequence(lit(0), lit(num_days - 1))))
        .select("location_name", "timezone", checked_at)
        .join(metrics, keys, "left")
        .fillna(0, ["hours_stored", "bad_rows"])
        .withColumn("duplicate_keys", lit(0))
    )
    blocking_checks = [
        c for c in quality.build_weather_checks(col("checked_at"), today) if c.blocking
    ]
    report_cols = [*keys, "hours_stored", "bad_rows"]
    gate_results = quality.gate(
        checks.report(dense_metrics, blocking_checks, report_cols), report_cols
    )
    return gate_results.select(*report_cols, "gate_open", "failed_checks")


def _assign_time_buckets(
    versions: DataFrame, row_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Add a ``span`` time bucket and split off the hours that are too large for one task.

    Buckets default to one location-day and are narrowed only for hot keys: a run's hours share
    its ID and ingestion time, so they compress well when shuffled together.
    """
    day_start_hour = unix_date(date_of("valid_at")).cast("long") * 24
    hour = F.hour("valid_at")
    versions = versions.withColumn("span", day_start_hour)
    for width in _FALLBACK_BUCKET_HOURS:
        if (
            is_hot := spread.detect_hot_keys(versions, _TIME_BUCKET_KEY, row_count)
        ) is None:
            return versions, None
        bucket = when(is_hot, day_start_hour + hour - hour % width).otherwise(
            col("span")
        )
        versions = versions.withColumn("span", bucket)
    return spread.split_hot_keys(versions, _TIME_BUCKET_KEY, row_count)


def _add_final_version_by_sort(
    versions: DataFrame, locations: DataFrame, row_count: int
) -> DataFrame:
    """Deduplicate versions and add each hour's ``final`` version and time zone in one shuffle.

    The time zone lookup is co-partitioned by time bucket to avoid reshuffling the versions.
    """
    version_cols = [*VERSION_ORDER, *MEASURE_COLUMNS]
    version_window = Window.partitionBy(*_TIME_BUCKET_KEY, "valid_at").orderBy(
        *map(desc, version_cols)
    )
    running_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    final_version = first(struct("source_run_id", *MEASURE_COLUMNS)).over(
        running_window
    )
    is_duplicate = (
        lag(struct(*version_cols))
        .over(version_window)
        .eqNullSafe(struct(*version_cols))
    )
    timezones = with_timezone(versions.select(*_TIME_BUCKET_KEY).distinct(), locations)
    return (
        spread.repartition_by_hash(versions, _TIME_BUCKET_KEY, row_count)
        .withColumns({"final": final_version, "is_copy": is_duplicate})
        .filter(~col("is_copy"))
        .drop("is_copy")
        .join(
            spread.repartition_by_hash(timezones, _TIME_BUCKET_KEY, row_count),
            list(_TIME_BUCKET_KEY),
        )
    )


def _add_final_version_by_join(versions: DataFrame, locations: DataFrame) -> DataFrame:
    """Like ``_add_final_version_by_sort``, for hours with too many versions to sort in one task."""
    final_versions = latest_per_key(versions, HOUR_KEY, VERSION_ORDER).select(
        *HOUR_KEY, struct("source_run_id", *MEASURE_COLUMNS).alias("final")
    )
    return skew_aware_join(
        deduplicate_versions(versions),
        with_timezone(final_versions, locations),
        HOUR_KEY,
        "inner",
    )


def _aggregate_by_validity_interval(
    versions: DataFrame, last_check: datetime, num_days: int
) -> DataFrame:
    """Aggregate versions by location, date and the range of daily checks they were current for.

    Each hour is reduced to at most one version per check before the window sort.
    """
    age_days = whole_units_between("ingested_at", timestamp_ntz_lit(last_check), DAY)
    ingested = versions.filter(
        col("ingested_at") <= timestamp_ntz_lit(last_check)
    ).select(
        *HOUR_KEY,
        least(age_days, lit(num_days - 1)).cast("int").alias("from_days_ago"),
        *VERSION_ORDER,
        out_of_range().alias("bad"),
        TEMPERATURE_RANGE.holds("temperature_c").alias("plausible"),
    )
    version_window = Window.partitionBy(*HOUR_KEY).orderBy(desc("from_days_ago"))
    return (
        latest_per_key(ingested, [*HOUR_KEY, "from_days_ago"], VERSION_ORDER)
        .withColumn(
            "to_days_ago", lead("from_days_ago", default=-1).over(version_window) + 1
        )
        .withColumn("valid_date", date_of("valid_at"))
        .groupBy(*DAY_KEY, "from_days_ago", "to_days_ago")
        .agg(
            count("*").alias("hours"),
            count_if("bad").alias("bad_rows"),
            bool_or("plausible").alias("plausible"),
            F.max("ingested_at").alias("ingested_at"),
        )
    )

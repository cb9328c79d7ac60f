"""Build the run ledger from run events and report on the health of each source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    regexp_replace,
    struct,
    substring,
    substring_index,
    try_divide,
    when,
)

from daymart.functions.clock import (
    HOUR,
    SECOND,
    date_of,
    timestamp_ntz_lit,
    units_between,
)
from daymart.functions.rules import freshness_grade
from daymart.operators.copies import count_rows_per_hour, count_hours_with_min_rows
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import latest_per_key
from daymart.operators.quantiles import exact_percentiles
from daymart.settings import MAX_MESSAGE_LENGTH

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"


def get_current_run_states(events: DataFrame) -> DataFrame:
    """Return the current state of every run that has a start event.

    The latest start event is used, so restarting a run discards its earlier end events. The latest
    end event at or after that start sets the outcome, with failures taking precedence on ties.
    """
    status = col("status")
    start_event = struct("event_at", "source")
    end_event = struct(
        "event_at",
        (status == FAILED).alias("failed"),
        "status",
        "rows_written",
        substring("message", 1, MAX_MESSAGE_LENGTH).alias("message"),
    )
    runs = events.groupBy("run_id").agg(
        F.max(when(status == RUNNING, start_event)).alias("opening"),
        F.max(when(status.isin(SUCCESS, FAILED), end_event)).alias("closing"),
    )
    outcome = when(col("closing.event_at") >= col("opening.event_at"), col("closing"))
    return runs.filter(col("opening").isNotNull()).select(
        "run_id",
        "opening.source",
        col("opening.event_at").alias("started_at"),
        outcome["event_at"].alias("finished_at"),
        coalesce(outcome["status"], lit(RUNNING)).alias("status"),
        outcome["rows_written"].alias("rows_written"),
        outcome["message"].alias("message"),
    )


def get_latest_runs(ledger: DataFrame) -> DataFrame:
    """Return the latest run per source, flagging the most recent one as ``newest_overall``."""
    order_cols = ["started_at", "run_id"]
    latest_per_source = latest_per_key(ledger, ["source"], order_cols)
    latest_overall = (
        latest_per_source.orderBy(*map(desc, order_cols)).limit(1).select("run_id")
    )
    return latest_per_source.select(
        "source",
        *[name for name in ledger.columns if name != "source"],
        (col("run_id") == latest_overall.scalar()).alias("newest_overall"),
    )


def compute_daily_health(ledger: DataFrame) -> DataFrame:
    """Compute run outcomes, rows written and exact duration percentiles per source and day."""
    keys = ["source", "run_date"]
    status = col("status")
    runs = ledger.withColumns(
        {
            "run_date": date_of("started_at"),
            "seconds": units_between("started_at", "finished_at", SECOND),
        }
    )
    rows_written = F.sum(when(status == SUCCESS, col("rows_written")))
    outcomes = runs.groupBy(*keys).agg(
        count("*").alias("runs"),
        count_if(status == SUCCESS).alias("succeeded"),
        count_if(status == FAILED).alias("failed"),
        count_if(status == RUNNING).alias("unfinished"),
        coalesce(rows_written, lit(0)).alias("rows_written"),
        try_divide(count_if(status == SUCCESS), count("seconds")).alias("success_rate"),
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    return outcomes.join(
        exact_percentiles(runs, keys, "seconds", percentiles), keys, "left"
    )


def compute_sla_status(
    ledger: DataFrame, registry: DataFrame, as_of: datetime
) -> DataFrame:
    """Evaluate each source's last successful run against its freshness thresholds."""
    status = col("status")
    last_success = col("last_success_at")
    successes = ledger.groupBy("source").agg(
        F.max(when(status == SUCCESS, col("finished_at"))).alias("last_success_at")
    )
    is_after_last_success = last_success.isNull() | (col("finished_at") > last_success)
    failures = (
        skew_aware_join(ledger.filter(status == FAILED), successes, ["source"])
        .groupBy("source")
        .agg(count_if(is_after_last_success).alias("failures_since"))
    )
    source_stats = successes.join(failures, "source", "left")
    age_hours = units_between(last_success, timestamp_ntz_lit(as_of), HOUR)
    sla_status = freshness_grade(
        age_hours, col("warn_after_hours"), col("error_after_hours")
    )
    return source_stats.join(registry, "source", "full").select(
        "source",
        "kind",
        "last_success_at",
        age_hours.alias("age_hours"),
        when(col("kind").isNull(), "unregistered")
        .otherwise(sla_status)
        .alias("status"),
        coalesce("failures_since", lit(0)).alias("failures_since"),
    )


def summarize_failure_causes(ledger: DataFrame) -> DataFrame:
    """Count failed runs by source and cause (the error's first line, with numbers masked)."""
    first_line = substring_index(coalesce("message", lit("")), "\n", 1)
    causes = (
        ledger.filter(col("status") == FAILED)
        .groupBy("source", regexp_replace(first_line, "[0-9]+", "#").alias("cause"))
        .agg(
            count("*").alias("failures"),
            F.min("finished_at").alias("first_seen_at"),
            F.max("finished_at").alias("last_seen_at"),
        )
    )
    totals = causes.groupBy("source").agg(F.sum("failures").alias("_total"))
    with_totals = skew_aware_join(causes, totals, ["source"])
    return with_totals.select(
        *causes.columns, (col("failures") / col("_total")).alias("share")
    )


def find_unreconciled_runs(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find runs whose delivered hours do not match the ledger, with the reason in ``problem``."""
    hourly_counts = count_rows_per_hour(
        versions, ["source_run_id", "location_name"], "valid_at"
    )
    actual = hourly_counts.groupBy(col("source_run_id").alias("run_id")).agg(
        F.sum(count_hours_with_min_rows(at_least=1)).alias("rows_found")
    )
    reported = ledger.select(
        "run_id",
        col("status").alias("ledger_status"),
        col("rows_written").alias("rows_reported"),
    )
    problem = (
        when(col("ledger_status").isNull(), "not_in_ledger")
        .when(col("ledger_status") != SUCCESS, "not_successful")
        .when(~col("rows_reported").eqNullSafe(col("rows_found")), "count_mismatch")
    )
    comparison = actual.join(reported, "run_id", "left").withColumn("problem", problem)
    return comparison.filter(col("problem").isNotNull())

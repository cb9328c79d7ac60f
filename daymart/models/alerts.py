"""Operational alerts for overdue runs, failure incidents and invalid ingested rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from daymart.functions.clock import date_of, floor_timestamp, timestamp_ntz_lit
from daymart.functions.rules import out_of_range
from daymart.models.ledger import FAILED, RUNNING, SUCCESS
from daymart.operators.joins import skew_aware_join
from daymart.operators.timelines import sessionize, with_lookback_max

RUN_DEADLINE = timedelta(seconds=120)
INCIDENT_SESSION_GAP = timedelta(minutes=30)


def unclosed_runs(events: DataFrame, timeout: timedelta = RUN_DEADLINE) -> DataFrame:
    """Return run starts with no end event by their ``deadline``. Expects deduplicated events."""
    status = col("status")
    event_at = col("event_at")
    start_events = events.filter(status == RUNNING).select(
        "run_id",
        event_at.alias("started_at"),
        "source",
        (event_at + timeout).alias("deadline"),
    )
    end_events = events.filter(status.isin(SUCCESS, FAILED)).select(
        "run_id", event_at.alias("deadline"), event_at.alias("value")
    )
    matched = with_lookback_max(
        start_events, end_events, ["run_id"], "deadline", timeout
    )
    return matched.filter(col("value").isNull()).drop("value")


def overdue(unclosed: DataFrame, as_of: datetime) -> DataFrame:
    """Filter the output of ``unclosed_runs`` to runs whose deadline has passed."""
    return unclosed.filter(col("deadline") < timestamp_ntz_lit(as_of))


def failure_incidents(
    failures: DataFrame, gap: timedelta = INCIDENT_SESSION_GAP
) -> DataFrame:
    """Sessionize each source's deduplicated failures into incidents by inactivity ``gap``."""
    sessions = sessionize(failures, ["source"], "event_at", gap)
    return (
        skew_aware_join(
            failures.withColumn("slot", floor_timestamp("event_at", gap)),
            sessions,
            ["source", "slot"],
        )
        .groupBy("source", col("first_at").alias("first_failure_at"))
        .agg(
            F.max("event_at").alias("last_failure_at"),
            count("*").alias("failures"),
            count_distinct("run_id").alias("runs_affected"),
        )
    )


def compute_ingest_quality(forecasts: DataFrame) -> DataFrame:
    """Count invalid rows and nulls in deduplicated forecasts, by location and ingestion date."""
    invalid_count = count_if(out_of_range())
    return forecasts.groupBy(
        "location_name", date_of("ingested_at").alias("ingest_date")
    ).agg(
        count("*").alias("rows_seen"),
        invalid_count.alias("bad_rows"),
        count_if(col("precipitation_prob").isNull()).alias("null_rain_rows"),
        count_if(col("wind_speed_kmh").isNull()).alias("null_wind_rows"),
        F.max("ingested_at").alias("last_ingested_at"),
        when(invalid_count > 0, "FAIL").otherwise("PASS").alias("status"),
    )

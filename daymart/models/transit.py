"""Extract delays from the real-time transit feed and summarize them by route and weather."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from daymart.functions.clock import (
    HOUR,
    SECOND,
    floor_timestamp,
    timestamp_to_ntz,
    ntz_to_timestamp,
    to_local,
)
from daymart.models.daily import stage
from daymart.models.places import with_timezone
from daymart.operators import spread
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import latest_per_key
from daymart.schemas import HOUR_KEY, VERSION_ORDER
from daymart.settings import DEFAULT_LIMITS, Limits

LATE_TRIP_SECONDS = 300
MAX_ARRIVAL_LAG = timedelta(minutes=10)
WINDOW_DURATION = "30 minutes"
SLIDE_DURATION = "10 minutes"

STOP_KEY = ("trip_id", "stop_sequence")
# Ordering columns for deduplicating a stop's predictions; the highest values take precedence.
PREDICTION_ORDER = ("feed_at", "update_id", "position")


def extract_delays(updates: DataFrame) -> DataFrame:
    """Return updates that report a delay, with the first non-null delay as ``delay_seconds``."""
    return (
        updates.withColumn(
            "delay_seconds", get(array_compact("stop_updates.delay_seconds"), 0)
        )
        .filter(col("delay_seconds").isNotNull())
        .fillna("", "route_name")
        .drop("stop_updates")
    )


def extract_timely_delays(
    updates: DataFrame, max_lag: timedelta = MAX_ARRIVAL_LAG
) -> DataFrame:
    """Extract delays from updates received within ``max_lag`` of their event time, ``reported``."""
    timely_delays = extract_delays(
        updates.filter(col("received_at") <= col("feed_at") + max_lag)
    )
    return timely_delays.withColumn("reported", ntz_to_timestamp("feed_at")).drop(
        "trip_id", "received_at"
    )


def route_windows(delays: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``extract_timely_delays`` output per route over sliding windows."""
    window = F.window("reported", WINDOW_DURATION, SLIDE_DURATION)
    return (
        delays.groupBy("location_name", "route_name", window)
        .agg(
            count("*").alias("updates"),
            avg("delay_seconds").alias("avg_delay_seconds"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
        .withColumn("window_start", timestamp_to_ntz("window.start"))
        .drop("window")
    )


def explode_stop_predictions(updates: DataFrame) -> DataFrame:
    """Explode updates into one row per stop with a predicted delay and its array ``position``."""
    stops = updates.select("*", posexplode("stop_updates").alias("position", "stop"))
    return stops.select(
        "trip_id",
        "stop.stop_sequence",
        "location_name",
        "route_name",
        "stop.stop_code",
        "stop.delay_seconds",
        *PREDICTION_ORDER,
    ).dropna(subset=["stop_sequence", "delay_seconds"])


def get_latest_predictions(updates: DataFrame) -> DataFrame:
    """Return the latest prediction for each trip and stop."""
    return latest_per_key(
        explode_stop_predictions(updates), STOP_KEY, PREDICTION_ORDER
    ).drop("position")


def live_timetable(timetable: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each scheduled stop with its delay, delay source and ``expected_at`` time.

    Predictions are forward-filled along each trip, including those for stops missing from the
    timetable. ``expected_at`` is non-decreasing within a trip.
    """
    is_scheduled = col("scheduled_at").isNotNull()
    prediction = col("prediction")
    predictions = get_latest_predictions(updates).select(
        *STOP_KEY, struct("stop_sequence", "delay_seconds").alias("prediction")
    )
    stops = timetable.filter(is_scheduled).unionByName(
        predictions, allowMissingColumns=True
    )
    running_window = Window.partitionBy("trip_id").orderBy("stop_sequence")
    dedup_cols = [
        "stop_sequence",
        *[name for name in timetable.columns if name not in STOP_KEY],
    ]
    previous_row = lag(struct(*dedup_cols)).over(
        Window.partitionBy("trip_id").orderBy(*dedup_cols)
    )
    delay = coalesce(prediction["delay_seconds"], lit(0))
    delay_source = (
        when(prediction.isNull(), "none")
        .when(prediction["stop_sequence"] == col("stop_sequence"), "reported")
        .otherwise("carried")
    )
    return (
        spread.repartition_by_hash(
            stops, ["trip_id"], timetable.count() + updates.count()
        )
        .withColumn("is_copy", previous_row.eqNullSafe(struct(*dedup_cols)))
        .filter(~col("is_copy"))
        .withColumn("prediction", F.max(prediction).over(running_window))
        .filter(is_scheduled)
        .select(
            *STOP_KEY,
            "location_name",
            "route_name",
            "station_id",
            "scheduled_at",
            delay.alias("delay_seconds"),
            delay_source.alias("delay_source"),
            F.max(col("scheduled_at") + delay * SECOND)
            .over(running_window)
            .alias("expected_at"),
        )
    )


def summarize_delays_by_rain(
    updates: DataFrame,
    locations: DataFrame,
    hourly: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Aggregate each trip's latest delay by route and weather ('wet' means too wet to bike)."""
    delays = extract_delays(updates).drop("received_at")
    latest_delays = latest_per_key(delays, ["trip_id"], ["feed_at", "update_id"])
    trips = with_timezone(latest_delays, locations, "left")
    forecast = stage(hourly).select(*HOUR_KEY, "precipitation_prob", *VERSION_ORDER)
    latest_forecast = latest_per_key(forecast, HOUR_KEY, VERSION_ORDER).drop(
        *VERSION_ORDER
    )
    is_wet = col("precipitation_prob") > limits.max_bike_precip_prob
    weather = (
        when(is_wet, "wet").when(~is_wet, "dry").otherwise("unknown").alias("weather")
    )
    return (
        skew_aware_join(
            trips.withColumn("valid_at", floor_timestamp(to_local("feed_at"), HOUR)),
            latest_forecast,
            HOUR_KEY,
        )
        .groupBy("location_name", "route_name", weather)
        .agg(
            count("*").alias("trips"),
            count_if(col("delay_seconds") > LATE_TRIP_SECONDS).alias("late_trips"),
            avg("delay_seconds").alias("avg_delay_seconds"),
        )
    )

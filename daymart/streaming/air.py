"""Streaming job for air quality readings, including late-arriving data and corrections."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from daymart.models.air import hourly_air, is_valid_reading
from daymart.operators import spread
from daymart.operators.merge import latest_per_key, deduplicate_hot_keys
from daymart.schemas import READING_KEY
from daymart.session import checkpoint
from daymart.sources.tables import TableSpec
from daymart.sources.warehouse import AIR_READINGS, Warehouse
from daymart.streaming.runner import start

# A copy of the readings, bucketed by location. When a correction moves a reading to another
# location, a tombstone with a null AQI remains at the old one.
READINGS_BY_LOCATION = replace(
    AIR_READINGS,
    name="air_quality_by_place",
    keys=["location_name", *READING_KEY],
    bucket_by=["location_name"],
)
AIR_HOURLY = TableSpec(
    "air_quality_hourly",
    """
    location_name string, pollutant string, hour_start timestamp_ntz, readings bigint,
    stations bigint, aqi_avg double, aqi_max int, over_bike_limit boolean
    """,
    keys=["location_name", "pollutant", "hour_start"],
    day="measured_date",
    day_of="hour_start",
    bucket_by=["location_name"],
)


def start_hourly_air(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the stored readings and ``AIR_HOURLY``. Corrections fully replace earlier values."""
    readings_table = warehouse.air_readings
    by_location_table = warehouse.table(READINGS_BY_LOCATION)
    hourly_table = warehouse.table(AIR_HOURLY)

    def process_batch(batch_df: DataFrame) -> None:
        readings_table.recover()
        batch_stats = readings_table.inspect(batch_df)
        changes_df = _get_latest_changes(
            readings_table.read(batch_stats.parts), batch_df, batch_stats.rows
        )
        partitions = by_location_table.merge_newest(checkpoint(changes_df)).parts
        hourly_table.replace(
            hourly_air(by_location_table.read(partitions).filter(is_valid_reading())),
            partitions,
        )
        # Merge last so that a replayed batch can still find its readings' previous locations.
        readings_table.merge_newest(batch_df)

    return start(
        warehouse,
        "hourly_air",
        readings.filter(is_valid_reading()),
        process_batch,
        every,
    )


def _get_latest_changes(
    stored_df: DataFrame, batch_df: DataFrame, batch_row_count: int
) -> DataFrame:
    """Return each incoming reading's latest version, once per location in any of its versions."""
    location = col("place")
    batch_df = deduplicate_hot_keys(
        batch_df, READINGS_BY_LOCATION.keys, ["ingested_at"], batch_row_count
    )
    combined_df = stored_df.withColumn("incoming", lit(False)).unionByName(
        batch_df.withColumn("incoming", lit(True))
    )
    versions_df = spread.repartition_by_range(
        combined_df, READING_KEY, stored_df.count() + batch_row_count
    )
    aggregations = {
        "touched": bool_or("incoming"),
        "places": collect_set("location_name"),
    }
    location_columns = {
        "location_name": location,
        "aqi": when(location == col("location_name"), col("aqi")),
    }
    return (
        latest_per_key(versions_df, READING_KEY, ["ingested_at"], **aggregations)
        .filter("touched")
        .withColumn("place", explode("places"))
        .withColumns(location_columns)
        .select(*stored_df.columns)
    )

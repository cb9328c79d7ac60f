"""The warehouse: a root directory for the payload archive, run ledger, hourly table and marts."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daymart import schemas
from daymart.functions.clock import to_naive_utc, utc_now
from daymart.session import new_scratch_dir
from daymart.sources.folders import is_write_complete, glob_paths
from daymart.sources.notes import JsonStateFile, StalePartitionTracker
from daymart.sources.tables import DatePartitionedTable, TableSpec

PAYLOAD_ARCHIVE = TableSpec(
    "payload_archive",
    schemas.PAYLOADS_SCHEMA,
    keys=["run_id"],
    day="ingest_date",
    day_of="ingested_at",
    group_by=["source"],
)
RUN_EVENTS = TableSpec(
    "run_events",
    schemas.RUN_EVENTS_SCHEMA,
    keys=["run_id", "event_at", "status"],
    day="event_date",
    day_of="event_at",
)
WEATHER_HOURLY = TableSpec(
    "raw_weather_hourly",
    schemas.HOURLY_SCHEMA,
    keys=schemas.HOUR_KEY,
    day="valid_date",
    day_of="valid_at",
    order=schemas.VERSION_ORDER,
    bucket_by=["location_name"],
    sorted_by_key=True,
)
DAILY_MART = TableSpec(
    "daily_conditions",
    schemas.DAILY_CONDITIONS_SCHEMA,
    keys=schemas.DAY_KEY,
    day="valid_date",
    day_of="valid_date",
    bucket_by=["location_name"],
)
AIR_READINGS = TableSpec(
    "air_quality",
    schemas.AIR_READINGS_SCHEMA,
    keys=schemas.READING_KEY,
    day="measured_date",
    day_of="measured_at",
    order=["ingested_at"],
    bucket_by=["station_id"],
    sorted_by_key=True,
)


@dataclass(frozen=True)
class PublishedSnapshot:
    """A published dataset and its as-of timestamp in UTC."""

    rows: DataFrame
    as_of: datetime


class Warehouse:
    """The tables under one root path, by default a new directory in the shared scratch space.

    ``buckets`` is the number of hash buckets per date partition in bucketed tables, so that a small
    batch rewrites only the buckets it affects. The count is persisted and cannot be changed later.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_dir(spark, "warehouse")
        )
        self.buckets = self._settle_buckets(buckets)
        self.archive = self.table(PAYLOAD_ARCHIVE)
        self.run_events = self.table(RUN_EVENTS)
        self.stale_mart_days = StalePartitionTracker(self.note("stale_mart_days"))
        self.hourly = self.table(WEATHER_HOURLY, self.stale_mart_days)
        self.mart = self.table(DAILY_MART)
        self.air_readings = self.table(AIR_READINGS)

    def table(
        self, spec: TableSpec, stale_tracker: StalePartitionTracker | None = None
    ) -> DatePartitionedTable:
        """Return the table for ``spec``, using the warehouse's bucket count if it is bucketed."""
        resolved_spec = replace(spec, buckets=self.buckets) if spec.bucket_by else spec
        return DatePartitionedTable(self.spark, self.root, resolved_spec, stale_tracker)

    def note(self, name: str) -> JsonStateFile:
        """Return the named state file, which persists a small value between job runs."""
        return JsonStateFile(self.spark, f"{self.root}/notes/{name}")

    def publish(
        self, name: str, df: DataFrame, as_of: datetime | None = None
    ) -> DataFrame:
        """Publish a snapshot of a derived dataset as of ``as_of`` (default: now).

        Writes alternate between two directories, and the pointer is updated only after a write
        completes, so a failure leaves the previous snapshot active. Returns the data as read back.
        """
        pointer = self.note(f"published/{name}")
        slot = "b" if (pointer.read() or {}).get("slot") == "a" else "a"
        stored_df = self._write(f"published/{name}/{slot}", df)
        as_of_iso = to_naive_utc(as_of or utc_now()).isoformat()
        pointer.write(
            {"slot": slot, "as_of": as_of_iso, "schema": stored_df.schema.jsonValue()}
        )
        return stored_df

    def published(self, name: str) -> PublishedSnapshot | None:
        """Return the latest complete snapshot of a dataset, or None if there is none."""
        if (metadata := self.note(f"published/{name}").read()) is None:
            return None
        df = self._read(
            f"published/{name}/{metadata['slot']}",
            StructType.fromJson(metadata["schema"]),
        )
        return PublishedSnapshot(df, datetime.fromisoformat(metadata["as_of"]))

    def holds(self, name: str) -> bool:
        """Return whether ``keep`` has materialized a dataset under this name."""
        return is_write_complete(self.spark, f"{self.root}/{name}")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` once. If the dataset already exists, ``df`` is not evaluated.

        Returns the data as read back from storage.
        """
        return (
            self._read(name, df.schema) if self.holds(name) else self._write(name, df)
        )

    def _settle_buckets(self, requested: int | None) -> int:
        state_file = self.note("buckets")
        current = state_file.read() or 1
        if requested in (None, current):
            return current
        if requested < 1 or glob_paths(self.spark, f"{self.root}/*/*=*"):
            raise ValueError(
                f"{self.root} has {current} bucket(s), and cannot be given {requested}"
            )
        state_file.write(requested)
        return requested

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}")
        return self._read(name, df.schema)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

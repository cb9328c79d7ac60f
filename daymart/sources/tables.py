"""Plain Parquet tables partitioned by day and bucket, so updates rewrite only affected partitions.

Spark commits a partition's new files only after every task has succeeded, so a table can be
overwritten from its own rows, and a failed job or a lost executor leaves it unchanged. Concurrent
writers are not supported.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from daymart.functions.clock import DAY, EPOCH, date_of
from daymart.operators import merge, spread
from daymart.session import empty_table
from daymart.sources import committer, folders
from daymart.sources.notes import StalePartitionTracker
from daymart.sources.parts import Partition, PartitionScope

_BUCKET_COLUMN = "bucket"
_SENTINEL_DATE = EPOCH.date()


class InvalidBatchError(ValueError):
    """A batch has nulls in its key or ordering columns. Nothing was written."""


@dataclass(frozen=True)
class TableSpec:
    """Schema and physical layout of a warehouse table.

    Attributes:
        name: The table's directory name in the warehouse.
        schema: The schema as a DDL string.
        keys: Primary key columns. Rows with the same key must fall in the same partition.
        day: Name of the date partition column, or None if keys are not tied to a date.
        day_of: Source column from which the partition date is derived.
        order: Ordering columns. Greater values indicate a newer version of a key.
        group_by: Partition columns above the date level, for append-only tables.
        bucket_by: Key columns hashed to assign a row's bucket. Tables with matching bucketing and
            date partitioning can be read and overwritten using each other's partitions.
        buckets: Number of buckets per day. Must not change once the table is written.
        sorted_by_key: Whether each partition is sorted by key. This costs a sampling pass but
            speeds up aggregations on a key prefix, because each group's rows are colocated.
            Intended for narrow rows, as seeding and merging then size their tasks by row count.
    """

    name: str
    schema: str
    keys: Sequence[str]
    day: str | None = None
    day_of: str | None = None
    order: Sequence[str] = ()
    group_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 1
    sorted_by_key: bool = False


@dataclass(frozen=True)
class BatchStats:
    """Row count and affected partitions of a batch or write."""

    rows: int = 0
    parts: Sequence[Partition] = ()

    @property
    def days(self) -> list[date]:
        """The distinct partition dates, in ascending order."""
        return sorted({partition.day for partition in self.parts})


class DatePartitionedTable:
    """A table at ``<root>/<spec.name>``. Reads return no rows until the first write.

    If a derived table's ``stale`` tracker is given, every write first marks its partitions stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        stale: StalePartitionTracker | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self.schema = StructType.fromDDL(spec.schema)
        self.columns = self.schema.fieldNames()
        self._stale = stale
        bucket_col = _BUCKET_COLUMN if spec.buckets > 1 or not spec.day else None
        self._levels = [*spec.group_by, *filter(None, [spec.day, bucket_col])]
        self._layout = list(dict.fromkeys([*self._levels, *spec.keys]))

    def days(self) -> list[date]:
        """Return the dates of existing partitions, in ascending order."""
        return sorted({partition.day for partition in self._folders().values()})

    def read(
        self, scope: PartitionScope | None = None, with_position: bool = False
    ) -> DataFrame:
        """Read the table. With a ``scope``, prune other partitions without listing their files.

        ``with_position`` adds each row's ``file_name`` and its ``row_index`` in that file.
        """
        existing = self._folders()
        requested = self._parts(scope or ())
        paths = [
            path
            for path, partition in existing.items()
            if scope is None or partition in requested
        ]
        if paths:
            schema = StructType(
                [field for field in self.schema if field.name != self.spec.day]
            )
            schema = schema.add(self.spec.day, DateType()) if self.spec.day else schema
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = (
                reader.parquet(*paths)
                if len(paths) < len(existing)
                else reader.parquet(self.path)
            )
        else:
            null_metadata = lit(None).cast(
                "struct<file_name: string, row_index: bigint>"
            )
            df = self._empty().withColumn("_metadata", null_metadata)
        position_cols = (
            ["_metadata.file_name", "_metadata.row_index"] if with_position else []
        )
        # A partition path cannot encode an empty string, so Spark reads it back as null.
        group_cols = {name: coalesce(name, lit("")) for name in self.spec.group_by}
        return df.select(*self.columns, *position_cols).withColumns(group_cols)

    def inspect(self, batch_df: DataFrame) -> BatchStats:
        """Validate a batch and return its row count and affected partitions.

        Raises:
            InvalidBatchError: If a key or ordering column contains a null.
        """
        spec = self.spec
        required_cols = list(
            dict.fromkeys(filter(None, [*spec.keys, *spec.order, spec.day_of]))
        )
        count_exprs = [
            count("*").alias("_rows"),
            *[count(name).alias(name) for name in required_cols],
        ]
        counts = (
            batch_df.groupBy(self._number().alias("_part")).agg(*count_exprs).collect()
        )
        null_cols = [
            name
            for name in required_cols
            if any(row[name] < row["_rows"] for row in counts)
        ]
        if null_cols:
            raise InvalidBatchError(
                f"a batch for {spec.name} has nulls in {', '.join(null_cols)}"
            )
        return self._extent(
            sum(row["_rows"] for row in counts), (row["_part"] for row in counts)
        )

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless it has already been written."""
        self.recover()
        if not self._folders():
            self._write(self._arrange(df, df.count()), "overwrite", None)

    def append(self, df: DataFrame, shuffle: bool = True) -> BatchStats:
        """Append rows as is. Without ``shuffle``, each task writes one file per partition."""
        return self._write(
            self._arrange(df) if shuffle else self._label(df), "append", None
        )

    def mark_new(self, batch_df: DataFrame, scope: PartitionScope) -> DataFrame:
        """Deduplicate a batch that falls within ``scope`` and flag unseen keys as ``is_new``."""
        keys = list(self.spec.keys)
        # Force a sort-merge join: keys compress so well that Spark would broadcast too many rows.
        existing_df = (
            self.read(scope).select(*keys, lit(False).alias("is_new")).hint("merge")
        )
        return (
            batch_df.dropDuplicates(keys)
            .join(existing_df, keys, "left")
            .fillna(True, "is_new")
        )

    def append_new(self, batch_df: DataFrame) -> BatchStats:
        """Insert one row for each key not already in the table, leaving existing files unchanged.

        The result lists every partition in the batch, so a rerun still knows which partitions to
        refresh.
        """
        stats = self.inspect(batch_df)
        if not (partitions := stats.parts):
            return BatchStats()
        if self.spec.group_by:
            # A key may exist under another group, which sorting by partition columns would miss.
            new_df = self._arrange(self.mark_new(batch_df, partitions).filter("is_new"))
        else:
            combined_df = self._with_stored(batch_df, stats, only_keys=True)
            new_df = merge.earliest_per_key(
                combined_df, self._layout, ["_incoming"]
            ).filter("_incoming")
        return BatchStats(self._write(new_df, "append", partitions).rows, partitions)

    def upsert(self, batch_df: DataFrame) -> BatchStats:
        """Upsert the batch's latest row per key, replacing that key's existing rows even if newer.

        A single shuffle colocates incoming and existing rows, and a single sort both deduplicates
        them and orders them for the write. The returned row count is the number of keys merged.
        """
        self.recover()
        stats = self.inspect(batch_df)
        if not stats.parts:
            return BatchStats()
        combined_df = self._with_stored(batch_df, stats)
        merged_df = merge.prefer_latest_flagged(
            combined_df, self._layout, "_incoming", self.spec.order
        )
        return self._write(
            merged_df, "overwrite", stats.parts, counted=col("_incoming")
        )

    def merge_newest(self, batch_df: DataFrame) -> BatchStats:
        """Keep the latest row per key, existing or incoming, regardless of batch arrival order.

        Deduplicates every key in the affected partitions. The result counts the batch's keys.
        """
        self.recover()
        stats = self.inspect(batch_df)
        if not stats.parts:
            return BatchStats()
        combined_df = self._with_stored(batch_df, stats)
        in_batch = bool_or("_incoming")
        merged_df = merge.latest_per_key(
            combined_df, self._layout, self.spec.order, _in_batch=in_batch
        )
        return self._write(
            merged_df, "overwrite", stats.parts, counted=col("_in_batch")
        )

    def replace(self, df: DataFrame, scope: PartitionScope | None = None) -> BatchStats:
        """Overwrite the whole table, or only the partitions in ``scope``, with ``df``.

        Rows outside the scope are ignored. Target partitions that receive no rows are truncated.
        """
        existing = self._folders()
        target_partitions = (
            set(existing.values()) if scope is None else self._parts(scope)
        )
        if scope is not None:
            if not scope:
                return BatchStats()
            partition_ids = [
                (day - _SENTINEL_DATE).days * self.spec.buckets + bucket
                for day, bucket in target_partitions
            ]
            df = df.filter(self._number().isin(partition_ids))
        stats = self._write(self._arrange(df), "overwrite", scope)
        partitions_to_truncate = target_partitions.difference(stats.parts)
        for path, partition in existing.items():
            if partition in partitions_to_truncate:
                self._empty().drop(*self._levels).write.mode("overwrite").parquet(path)
        return stats

    def recover(self) -> None:
        """Restore partitions left missing by an application crash during an overwrite commit.

        Spark deletes the old partition directory before moving the staged one into place. Call this
        before reading rows that will be written back; the merge methods call it automatically.
        """
        for staging_dir in committer.find_recoverable_staging_dirs(
            self.spark, self.path
        ):
            existing = set(self._folders().values())
            for path, partition in self._folders(staging_dir).items():
                if partition not in existing:
                    folders.move(
                        self.spark, path, self.path + path.removeprefix(staging_dir)
                    )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        scope: PartitionScope | None,
        counted: Column | None = None,
    ) -> BatchStats:
        committer.require_default_committer(self.spark)
        if self._stale is not None:
            self._stale.add(scope)
        observation = Observation()
        (
            df.observe(
                observation,
                count_if(lit(True) if counted is None else counted).alias("rows"),
                collect_set(self._number()).alias("parts"),
            )
            .select(*dict.fromkeys([*self.columns, *self._levels]))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            # With a reused attempt ID, an append would also commit files left by a killed one.
            .option(committer.ATTEMPT_ID_KEY, secrets.randbits(31))
            .partitionBy(*self._levels)
            .parquet(self.path)
        )
        metrics = observation.get
        return self._extent(metrics["rows"], metrics["parts"])

    def _with_stored(
        self, batch_df: DataFrame, stats: BatchStats, only_keys: bool = False
    ) -> DataFrame:
        """Union a flagged batch with its partitions' rows; range-partition by directory and key."""
        spec = self.spec
        existing_df = self._label(self.read(stats.parts))
        row_count = stats.rows + existing_df.count() if spec.sorted_by_key else 0
        existing_df = existing_df.select(*self._layout) if only_keys else existing_df
        incoming_df = batch_df.select(*self.columns, lit(True).alias("_incoming"))
        incoming_df = self._label(
            merge.deduplicate_hot_keys(incoming_df, spec.keys, spec.order, stats.rows)
        )
        combined_df = existing_df.withColumn("_incoming", lit(False)).unionByName(
            incoming_df, allowMissingColumns=True
        )
        return spread.repartition_by_range(combined_df, self._layout, row_count)

    def _arrange(self, df: DataFrame, row_count: int = 0) -> DataFrame:
        """Repartition so each small table partition goes to one task and large ones are split.

        Without a ``row_count``, Spark sizes tasks by bytes.
        """
        if not self.spec.sorted_by_key:
            return self._label(df).hint("rebalance", *self._levels)
        # Salt with the source Spark partition ID so even a single hot key can be split.
        salted_df = self._label(df).withColumn("_task", spark_partition_id())
        repartitioned_df = spread.repartition_by_range(
            salted_df, [*self._layout, "_task"], row_count
        )
        return repartitioned_df.sortWithinPartitions(*self._layout)

    def _label(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns."""
        df = (
            df.withColumn(_BUCKET_COLUMN, self._bucket())
            if _BUCKET_COLUMN in self._levels
            else df
        )
        return (
            df.withColumn(self.spec.day, date_of(self.spec.day_of))
            if self.spec.day
            else df
        )

    def _bucket(self) -> Column:
        if self.spec.buckets == 1:
            return lit(0)
        return pmod(xxhash64(*self.spec.bucket_by), lit(self.spec.buckets))

    def _number(self) -> Column:
        """Encode a row's date and bucket as a single integer partition ID."""
        epoch_day = unix_date(date_of(self.spec.day_of)) if self.spec.day else lit(0)
        return epoch_day.cast("long") * self.spec.buckets + self._bucket()

    def _extent(self, row_count: int, partition_ids: Iterable[int]) -> BatchStats:
        day_buckets = sorted(
            divmod(partition_id, self.spec.buckets) for partition_id in partition_ids
        )
        return BatchStats(
            row_count,
            [
                Partition(_SENTINEL_DATE + days * DAY, bucket)
                for days, bucket in day_buckets
            ],
        )

    def _parts(self, scope: PartitionScope) -> set[Partition]:
        days = [day for day in scope if not isinstance(day, Partition)]
        day_partitions = {
            Partition(day, bucket)
            for day in days
            for bucket in range(self.spec.buckets)
        }
        return day_partitions.union(scope).difference(days)

    def _folders(self, root: str | None = None) -> dict[str, Partition]:
        def parse_partition_path(path: str) -> Partition:
            partition_values = dict(
                segment.split("=", 1)
                for segment in path.split("/")[-len(self._levels) :]
            )
            day = (
                date.fromisoformat(partition_values[self.spec.day])
                if self.spec.day
                else _SENTINEL_DATE
            )
            return Partition(day, int(partition_values.get(_BUCKET_COLUMN, 0)))

        partition_glob = "/".join(f"{name}=*" for name in self._levels)
        paths = folders.glob_paths(self.spark, f"{root or self.path}/{partition_glob}")
        return {path: parse_partition_path(path) for path in paths}

    def _empty(self) -> DataFrame:
        return empty_table(self.spark, self.spec.schema)

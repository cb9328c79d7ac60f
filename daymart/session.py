"""Spark session setup and helpers for writing intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Hashable, Mapping
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

import daymart

T = TypeVar("T")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, so planning and code generation overhead is significant.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Hourly rows compress to a few bytes, so even small files and shuffles are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("daymart")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="daymart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/daymart/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving later plans accurate size statistics.

    Use this in loops: ``checkpoint`` retains join size estimates, which compound across iterations.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_buckets(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key`` to avoid shuffling it in later joins on that key.

    Hash-partition the input by ``key`` into ``num_buckets`` partitions to get one file per bucket.
    """
    spark = rows.sparkSession
    table_name = f"daymart_step_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").option("path", new_scratch_dir(spark, "step"))
    writer.bucketBy(num_buckets, key).saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        # Dropping an external table keeps its files, and the DataFrame retains the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_struct_df = spark.range(0).select(
        lit(None).cast(f"struct<{schema}>").alias("row")
    )
    return null_struct_df.select("row.*").limit(0)


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a function that builds large expressions so that micro-batches can reuse them.

    Each expression node requires a JVM call and is only valid for the lifetime of its SparkContext.
    """
    cached_build = lru_cache(lambda sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def register_package_pickle_by_value() -> None:
    """Pickle this package's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(daymart)

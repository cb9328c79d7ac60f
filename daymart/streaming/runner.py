"""Helpers for reading input tables as streams and running ``foreachBatch`` queries."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daymart.sources.folders import is_write_complete, is_directory, get_size_bytes
from daymart.sources.inputs import input_path, read_input
from daymart.sources.warehouse import Warehouse

BATCH_BYTES = 16 << 30


def stream_input(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    batch_bytes: int = BATCH_BYTES,
    min_batches: int = 1,
) -> DataFrame:
    """Stream an input table in micro-batches of whole files, up to ``batch_bytes`` per batch.

    A directory is monitored in place, so files added later are picked up. A single-file table is
    first copied into the warehouse, once.

    ``min_batches`` is for replaying a static table: it reduces the batch size so that the existing
    data spans roughly that many batches.
    """
    spark = warehouse.spark
    source_path = input_path(data_dir, name)
    input_df = read_input(spark, data_dir, name)
    if not is_directory(spark, source_path):
        source_path = f"{warehouse.root}/feeds/{name}"
        if not is_write_complete(spark, source_path):
            rows_per_file = math.ceil(input_df.count() / min_batches)
            input_df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(source_path)
    if min_batches > 1:
        batch_bytes = min(
            batch_bytes, get_size_bytes(spark, source_path) // min_batches + 1
        )
    reader = spark.readStream.schema(input_df.schema)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source_path)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. It must be idempotent: a restart may replay one.

    The query stops after processing all available data unless ``every`` sets a trigger interval
    (e.g. '30 seconds'). Its checkpoint is stored in the warehouse, alongside the tables it updates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )

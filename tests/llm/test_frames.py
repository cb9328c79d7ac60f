"""Test the size limit on Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from daymart.llm.frames import ARROW_BATCH_BYTES, limit_arrow_batch_size


def test_batches_respect_byte_limit_and_preserve_row_count(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session, 100_000)
    texts = session.range(0, 200, 1, 1).select(repeat(lit("x"), 10_000).alias("text"))
    counts = texts.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    max_batch_rows, total_rows = counts.agg(F.max("rows"), F.sum("rows")).first()
    assert max_batch_rows <= 11 and total_rows == 200


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES) == "32m"

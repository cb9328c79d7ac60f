"""Test that each corpus query step recomputes the same rows after losing all shuffle output."""

from __future__ import annotations

import sys
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from daymart.llm import queries
from daymart.session import materialize


def collect_before_and_after_shuffle_loss(df: DataFrame) -> tuple[Counter, Counter]:
    """Collect rows before and after unregistering shuffle output on the session's only executor."""
    before = Counter(map(repr, df.collect()))
    spark_env = df.sparkSession.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return before, Counter(map(repr, df.collect()))


def test_shuffle_loss_reruns_map_tasks(spark):
    def count_calls(value):
        calls.add(1)
        return value

    calls = spark.sparkContext.accumulator(0)
    df = (
        spark.range(10)
        .select(udf(count_calls, "long")("id").alias("id"))
        .repartition("id")
    )
    df.collect()
    collect_before_and_after_shuffle_loss(df)
    assert calls.value == 20


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.deduplicated_lines,
        queries.toxicity_scores,
        queries.similar_embeddings,
        queries.stored_token_ids,
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.near_duplicate_groups,
        queries.deduplicated_passages,
    ],
)
def test_materialized_steps_and_result_recompute_deterministically(
    spark, data_root, monkeypatch, query
):
    def check_and_materialize(df):
        before, after = collect_before_and_after_shuffle_loss(df)
        assert before == after
        return materialize(df)

    for name, module in list(sys.modules.items()):
        if name.startswith("daymart.llm.") and hasattr(module, "materialize"):
            monkeypatch.setattr(module, "materialize", check_and_materialize)
    before, after = collect_before_and_after_shuffle_loss(
        query(spark, str(data_root / "sf0.001"))
    )
    assert before and before == after

"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage is materialized as Parquet in the session's shared directory and read back by the
next, so losing an executor only requires rerunning that executor's tasks.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from daymart.llm import stages
from daymart.llm.tables import read_table
from daymart.session import build_session, materialize

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("line_dedup", stages.drop_common_lines),
    ("near_dedup", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, using ``labels`` and ``benchmark`` from the same directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

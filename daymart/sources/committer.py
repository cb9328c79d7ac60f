"""Output committer settings required by the warehouse tables, and their validation."""

from __future__ import annotations

from pyspark.sql import SparkSession

from daymart.sources import folders

ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

# Spark and Hadoop defaults. With other values, an interrupted write could silently lose or
# duplicate rows.
_SQL_SETTINGS = {
    "spark.sql.sources.commitProtocolClass": (
        "org.apache.spark.sql.execution.datasources.SQLHadoopMapReduceCommitProtocol"
    ),
    "spark.sql.parquet.output.committer.class": "org.apache.parquet.hadoop.ParquetOutputCommitter",
}
_HADOOP_SETTINGS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class UnsupportedCommitterError(RuntimeError):
    """The session's committer settings do not support recovery from an interrupted write."""


def require_default_committer(spark: SparkSession) -> None:
    """Raise ``UnsupportedCommitterError`` unless the session uses default committer settings."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, expected in (_SQL_SETTINGS | _HADOOP_SETTINGS).items():
        actual = spark.conf.get(key, hadoop_conf.get(key, expected))
        if actual != expected:
            raise UnsupportedCommitterError(
                f"stored tables need {key} to be {expected}, not {actual}"
            )


def find_recoverable_staging_dirs(spark: SparkSession, table_path: str) -> list[str]:
    """List staging directories with all tasks successful but an unfinished commit, newest first."""
    markers = folders.glob_newest_first(
        spark, f"{table_path}/.spark-staging-*/_SUCCESS"
    )
    return [marker.removesuffix("/_SUCCESS") for marker in markers]

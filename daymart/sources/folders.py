"""File and directory utilities backed by the Hadoop FileSystem that Spark uses for I/O."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths matching a glob pattern. Intended for directories, not data files."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def glob_newest_first(spark: SparkSession, pattern: str) -> list[str]:
    """Return the same paths as ``glob_paths``, most recently modified first."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    statuses = sorted(
        file_system.globStatus(path) or [], key=lambda s: -s.getModificationTime()
    )
    return [status.getPath().toString() for status in statuses]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI that Spark resolves a directory to, including its scheme."""
    file_system, path = resolve_hadoop_path(spark, directory)
    return file_system.makeQualified(path).toString()


def is_directory(spark: SparkSession, uri: str) -> bool:
    """Return whether a path is a directory rather than a file."""
    file_system, path = resolve_hadoop_path(spark, uri)
    return file_system.getFileStatus(path).isDirectory()


def get_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed write."""
    return bool(glob_paths(spark, f"{directory}/_SUCCESS"))

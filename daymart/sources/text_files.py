"""Write, list and read whole text files on the executors, one row per file."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from daymart.session import register_package_pickle_by_value
from daymart.sources import folders
from daymart.sources.task_files import resolve_file_system, write_file_atomically

_EMPTY_NAME_PLACEHOLDER = "%"
# File systems limit names to 255 bytes; leave room for a suffix.
_MAX_NAME_BYTES = 240
_FILES_PER_BATCH = 1000


def escape_name(name: Column) -> Column:
    """Encode an arbitrary string as a safe, unique file name.

    Only ASCII special characters are escaped, plus a leading dot or underscore, which would hide
    the file. Names that exceed the length limit are truncated and suffixed with a SHA-256 digest.
    """
    segments = regexp_extract_all(name, lit(r"\p{ASCII}++|\P{ASCII}++"), 0)
    encoded = transform(
        segments,
        lambda segment: when(segment < "\x80", url_encode(segment)).otherwise(segment),
    )
    escaped = array_join(encoded, "")
    for pattern, replacement in ((r"^\.", "%2E"), ("^_", "%5F"), (r"\*", "%2A")):
        escaped = regexp_replace(escaped, pattern, replacement)
    truncated = concat(left(escaped, lit(40)), lit("%-"), sha2(name, 256))
    is_within_limit = octet_length(escaped) <= _MAX_NAME_BYTES
    return (
        when(name == "", _EMPTY_NAME_PLACEHOLDER)
        .when(is_within_limit, escaped)
        .otherwise(truncated)
    )


def unescape_name(name: Column) -> Column:
    """Decode a name from ``escape_name``. Truncated or malformed names are returned unchanged."""
    return when(name == _EMPTY_NAME_PLACEHOLDER, "").otherwise(
        coalesce(try_url_decode(name), name)
    )


def write_texts(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``text`` as UTF-8 to its ``path``, relative to ``folder``.

    Each file is written atomically, so tasks are safe to retry.
    """
    register_package_pickle_by_value()
    write_batches = partial(
        _write_files, folders.qualify_path(files_df.sparkSession, folder)
    )
    written_df = files_df.select("path", "text").mapInArrow(
        write_batches, "path string"
    )
    written_df.write.format("noop").mode("append").save()


def read_texts(
    spark: SparkSession, folder: str, suffix: str, depth: int = 0
) -> DataFrame:
    """Read the relative ``path``, ``modified_at`` and ``text`` of each file, including empty ones.

    Matches files ending in ``suffix`` that are ``depth`` directories deep. The driver lists only
    directories. Executors list the files once, and the paths are repartitioned before reading.
    """
    register_package_pickle_by_value()
    folder, leaf_dirs = folders.qualify_path(spark, folder), [""]
    for _ in range(depth):
        leaf_dirs = [
            f"{path}/"
            for path, entry in _entries(folder, leaf_dirs)
            if not entry.is_file
        ]
    listing_schema = "path string, modified_at timestamp_ntz"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        spark.createDataFrame(pa.table({"leaf": pa.array(leaf_dirs, pa.string())}))
        .mapInArrow(partial(_list_files, folder, suffix), listing_schema)
        .repartition(num_partitions, "path")
        .mapInArrow(partial(_read_files, folder), f"{listing_schema}, text binary")
        .withColumn("text", col("text").cast("string"))
    )


def _entries(folder: str, subdirs: Sequence[str]) -> Iterator[tuple[str, fs.FileInfo]]:
    file_system, root = resolve_file_system(folder)
    for subdir in subdirs:
        selector = fs.FileSelector(f"{root}/{subdir}", allow_not_found=True)
        for entry in file_system.get_file_info(selector):
            if entry.base_name[0] not in "._":
                yield subdir + entry.base_name, entry


def _list_files(
    folder: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"path": pa.string(), "modified_at": pa.timestamp("us")})
    for batch in batches:
        for leaf_dir in batch["leaf"].to_pylist():
            files = [
                {"path": path, "modified_at": entry.mtime_ns // 1000}
                for path, entry in _entries(folder, [leaf_dir])
                if entry.is_file and path.endswith(suffix)
            ]
            yield pa.RecordBatch.from_pylist(files, schema)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_bytes(path: str) -> bytes:
        with file_system.open_input_stream(
            f"{root}/{path}", compression=None
        ) as stream:
            return stream.read()

    file_system, root = resolve_file_system(folder)
    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            files = batch[start : start + _FILES_PER_BATCH]
            contents = pa.array(map(read_bytes, files["path"].to_pylist()), pa.binary())
            yield files.append_column("text", contents)


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_file_system(folder)
    created_dirs = set()
    for batch in batches:
        for path, text in zip(batch["path"].to_pylist(), batch["text"], strict=True):
            target_path = f"{root}/{path}"
            parent_dir = posixpath.dirname(target_path)
            if parent_dir not in created_dirs:
                file_system.create_dir(parent_dir)
                created_dirs.add(parent_dir)
            write_file_atomically(file_system, target_path, text.as_buffer())
        yield batch.select(["path"])

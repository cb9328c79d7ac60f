"""Storage for a tokenized corpus as directly addressable codes (DACs), in document order.

Tasks write segment files, then Spark commits a manifest listing them. Orphan files left by failed
or retried tasks are not in the manifest and are never read.

    segments/<name>.dac     magic bytes 'DMDAC001', followed by the ``addressable_codes`` payload
    manifest/               Parquet: each file's writer, its token offset within that writer's
                            output, and the IDs and token counts of its documents
    starts/                 Parquet: each writer's global token offset; written last
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    spark_partition_id,
    xxhash64,
)

from daymart.llm import addressable_codes, arrays
from daymart.llm.frames import select_id_and_text
from daymart.llm.tokens import ENCODE_BYTES, Encoder, broadcast_encoder
from daymart.operators.joins import skew_aware_join
from daymart.session import register_package_pickle_by_value
from daymart.sources import folders
from daymart.sources.task_files import resolve_file_system, write_file_atomically

_MAGIC = b"DMDAC001"
_MANIFEST_SCHEMA = "writer int, offset long, file string, n_tokens long, doc_ids array<long>, lengths array<long>"
_WRITER_OFFSETS_SCHEMA = "writer int, before long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids array<int>"

# Tokens per read batch, and the bucket size for the range join from positions to files.
_CHUNK_SIZE = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Token IDs of a corpus, stored in a directory shared by all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        file_text_bytes: int = ENCODE_BYTES,
    ) -> None:
        """Tokenize each text, append ``end_id``, and write the IDs in ascending ``doc_id`` order.

        ``tokenizer_path`` points to a ``tokenizers`` file. Each segment contains whole documents
        totaling about ``file_text_bytes`` of text. Fails if the directory already contains a store.

        Null or empty text is stored as just ``end_id``. All rows are stored, including duplicates.
        Null IDs sort first, and ties on ``doc_id`` are broken by text hash. Other columns are
        ignored. Empty input produces an empty store.
        """
        register_package_pickle_by_value()
        sort_keys = (col("doc_id"), xxhash64("text"))
        encoder = broadcast_encoder(self.spark, tokenizer_path)
        write_partition = partial(
            _write_segments, self._segments(), encoder, end_id, file_text_bytes
        )
        (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("writer", spark_partition_id())
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
            .write.parquet(f"{self.folder}/manifest")
        )
        manifest_df = self._table("manifest", _MANIFEST_SCHEMA)
        writer_totals = sorted(manifest_df.groupBy("writer").sum("n_tokens").collect())
        offsets = accumulate((n_tokens for _, n_tokens in writer_totals), initial=0)
        offset_rows = [
            {"writer": writer, "before": next(offsets)} for writer, _ in writer_totals
        ]
        schema = pa.schema({"writer": pa.int32(), "before": pa.int64()})
        offsets_df = self.spark.createDataFrame(
            pa.Table.from_pylist(offset_rows, schema)
        )
        offsets_df.coalesce(1).write.parquet(f"{self.folder}/starts")

    def files(self) -> DataFrame:
        """Return each ``file`` with its ``start``, ``n_tokens``, ``doc_ids`` and ``lengths``."""
        manifest_df = self._table("manifest", _MANIFEST_SCHEMA)
        offsets_df = self._table("starts", _WRITER_OFFSETS_SCHEMA)
        start = (col("before") + col("offset")).alias("start")
        return manifest_df.join(offsets_df, "writer").select(
            "file", start, "n_tokens", "doc_ids", "lengths"
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` offset, ``n_tokens`` and token ``ids``."""
        return self.map_documents(lambda batch: batch, _DOCUMENTS_SCHEMA)

    def map_documents(
        self, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to batches of ``documents`` inside the tasks that read the files."""
        register_package_pickle_by_value()
        # Each row represents a whole file, so row size must not determine the partition count.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        read_partition = partial(_read_documents, self._segments())
        return (
            self.files()
            .repartition(n_partitions, "start")
            .mapInArrow(lambda batches: map(func, read_partition(batches)), schema)
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, skipping out-of-range ones."""
        register_package_pickle_by_value()
        start = col("start")
        position = col("position")
        last = start + col("n_tokens") - 1
        buckets = sequence(floor(start / _CHUNK_SIZE), floor(last / _CHUNK_SIZE))
        files_df = (
            self.files()
            .drop("doc_ids", "lengths")
            .withColumn("stretch", explode(buckets))
        )
        folder = self._segments()
        lookups_df = positions.select(position.cast("long")).distinct()
        return (
            skew_aware_join(
                lookups_df.withColumn("stretch", floor(position / _CHUNK_SIZE)),
                files_df,
                ["stretch"],
            )
            .filter(position.between(start, last))
            .groupBy("file", "stretch")
            .applyInArrow(
                lambda rows: _read_tokens(folder, rows), "position long, token_id int"
            )
        )

    def _segments(self) -> str:
        return folders.qualify_path(self.spark, f"{self.folder}/segments")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def _write_segments(
    folder: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_file_system(folder)
    file_system.create_dir(root)
    tokens_written = 0
    for batch in arrays.split_batches(batches, text_bytes):
        ids, offsets = encoder().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        filename = f"{uuid.uuid4().hex}.dac"
        write_file_atomically(
            file_system, f"{root}/{filename}", _MAGIC + addressable_codes.encode(ids)
        )
        list_offsets = np.array([0, len(batch)])
        yield pa.record_batch(
            {
                "writer": batch["writer"][:1],
                "offset": [tokens_written],
                "file": [filename],
                "n_tokens": [len(ids)],
                "doc_ids": arrays.to_lists(batch["doc_id"], list_offsets),
                "lengths": arrays.to_lists(np.diff(offsets) + 1, list_offsets),
            }
        )
        tokens_written += len(ids)


def _open_segment(folder: str, filename: str) -> addressable_codes.Codes:
    file_system, root = resolve_file_system(folder)
    with file_system.open_input_file(f"{root}/{filename}") as stream:
        content = stream.read_buffer()
    if content[: len(_MAGIC)].to_pybytes() != _MAGIC:
        raise ValueError(f"{filename} is not a token file")
    return addressable_codes.Codes(content[len(_MAGIC) :])


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_struct_array():
            codes = _open_segment(folder, entry["file"].as_py())
            offsets = arrays.lengths_to_offsets(entry["lengths"].values.to_numpy())
            for start, end in pairwise(
                arrays.run_offsets(offsets[:-1] // _CHUNK_SIZE).tolist()
            ):
                doc_offsets = offsets[start : end + 1]
                ids = codes.slice(doc_offsets[0], doc_offsets[-1]).view(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": entry["doc_ids"].values[start:end],
                        "start": doc_offsets[:-1] + entry["start"].as_py(),
                        "n_tokens": np.diff(doc_offsets),
                        "ids": arrays.to_lists(ids, doc_offsets - doc_offsets[0]),
                    }
                )


def _read_tokens(folder: str, lookups: pa.Table) -> pa.Table:
    codes = _open_segment(folder, lookups["file"][0].as_py())
    ids = codes.take(lookups["position"].to_numpy() - lookups["start"][0].as_py())
    return pa.table({"position": lookups["position"], "token_id": ids.view(np.int32)})

"""URL allowlist and blocklist filtering by host and path, using memory-mapped sorted digests.

A rule list can have hundreds of millions of entries. A hash table would exhaust each worker's
heap, and a join would shuffle every URL several times. Instead, Spark writes the rules to files
sorted by 64-bit xxHash digest. Each executor fetches the files once and its workers memory-map
them, sharing one copy of the pages they access. Classifying URLs then requires no shuffle.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from daymart.llm import arrays
from daymart.llm.frames import ascii_lower, partition_count
from daymart.session import new_scratch_dir, register_package_pickle_by_value
from daymart.sources import folders
from daymart.sources.task_files import resolve_file_system, write_file_atomically

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlIndex:
    """Shard files for a rule list and its distinct rule shapes: (host label count, path length)."""

    folder: str
    files: tuple[str | None, ...]
    shapes: tuple[tuple[int, int], ...]
    digest_bits: int


def build_url_index(
    rules: DataFrame,
    folder: str | None = None,
    rules_per_file: int = 2_000_000,
    digest_bits: int = 64,
) -> UrlIndex:
    """Index (``host``, ``path``, ``verdict``) rules in a shared ``folder`` or scratch directory.

    A null path is treated as empty and matches all paths. Rules are ignored if they have no host, a
    non-empty path without a leading slash, or a verdict other than 'allow' or 'block'. For
    duplicate rules, 'block' takes precedence. Lowering ``digest_bits`` causes more hash collisions
    but does not change the verdicts.
    """
    register_package_pickle_by_value()
    spark = rules.sparkSession
    folder = folders.qualify_path(spark, folder or new_scratch_dir(spark, "url-rules"))
    path = coalesce("path", lit(""))
    is_valid = col("host").rlike(r"\A[^/]+\z") & left(path, lit(1)).isin("", "/")
    rules = rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(ascii_lower(col("host")), path).alias("rule"),
        (col("verdict") == BLOCK).alias("blocks"),
        size(split("host", r"\.")).alias("labels"),
        length(path).alias("length"),
    )
    shape_counts = rules.groupBy("labels", "length").count().collect()
    n_shards = partition_count(
        sum(shape["count"] for shape in shape_counts), rules_per_file
    )
    build_id = uuid.uuid4().hex
    files_by_shard = dict(
        rules.groupBy("rule")
        .agg(F.max("blocks").alias("blocks"))
        .withColumn("digest", _hash_rule(col("rule"), digest_bits))
        .withColumn("shard", pmod("digest", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _write_shard(folder, build_id, shard),
            "shard long, file string",
        )
        .collect()
    )
    return UrlIndex(
        folder,
        tuple(files_by_shard.get(shard) for shard in range(n_shards)),
        tuple(sorted((shape.labels, shape.length) for shape in shape_counts)),
        digest_bits,
    )


def classify_urls(
    pages: DataFrame, index: UrlIndex, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict`` as columns.

    The host runs from the first '://' to the next '/', '?' or '#', with ASCII letters lowercased.
    The path runs from there to the next '?' or '#'. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule (host plus path) takes precedence, with
    ties broken by the longer host. With no match, ``rule`` is null and the verdict is ``default``.

    Null URLs and URLs without '://' get an empty host and path. Returns one row per input row.
    Existing columns with any of the four output names are overwritten; all others are preserved.
    """
    register_package_pickle_by_value()
    for filename in filter(None, index.files):
        pages.sparkSession.sparkContext.addFile(f"{index.folder}/{filename}")
    url = coalesce(col(url_col), lit(""))
    parsed_df = pages.withColumns(
        {
            "host": ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_PATH_PATTERN, 2),
        }
    )
    match_rule_udf = arrow_udf(
        lambda candidates: _first_matching_rule(index.files, candidates),
        "rule string, blocks boolean",
    )
    is_blocked = col("rule.blocks")
    return parsed_df.withColumn(
        "rule", match_rule_udf(_candidate_rules(index))
    ).withColumns(
        {
            "rule": col("rule.rule"),
            "verdict": when(is_blocked, BLOCK)
            .when(~is_blocked, ALLOW)
            .otherwise(default),
        }
    )


def _hash_rule(rule: Column, bits: int) -> Column:
    return shiftright(xxhash64(rule), 64 - bits)


def _candidate_rules(index: UrlIndex) -> Column:
    """Build the URL's candidate rule for each shape, sorted by descending precedence."""

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0])
        rule = concat(host, left("path", shape[1]))
        return struct(
            length(rule).alias("length"),
            length(host).alias("host_length"),
            rule.alias("rule"),
            _hash_rule(rule, index.digest_bits).alias("digest"),
        )

    shapes = lit([list(shape) for shape in index.shapes]).cast("array<array<int>>")
    return sort_array(transform(shapes, build_candidate), asc=False)


def _write_shard(folder: str, build_id: str, rules: pa.Table) -> pa.Table:
    shard = rules["shard"][0].as_py()
    filename = f"url-rules-{build_id}-{shard}.arrow"
    table = (
        rules.select(["digest", "rule", "blocks"]).sort_by("digest").combine_chunks()
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    file_system, root = resolve_file_system(folder)
    file_system.create_dir(root)
    write_file_atomically(file_system, f"{root}/{filename}", sink.getvalue())
    return pa.table({"shard": [shard], "file": [filename]})


def _first_matching_rule(
    files: tuple[str | None, ...], candidate_lists: pa.ListArray
) -> pa.StructArray:
    """Return the first rule in each candidate list that exists in the index."""
    candidates = candidate_lists.flatten()
    rules = candidates.field("rule")
    digests = candidates.field("digest").to_numpy()
    is_indexed, is_blocked = np.zeros((2, len(candidates)), bool)
    shard_ids = digests % len(files)
    for shard in np.unique(shard_ids):
        if files[shard] is None:
            continue
        shard_rules = pa.ipc.open_file(
            pa.memory_map(SparkFiles.get(files[shard]))
        ).get_batch(0)
        probe_indices = np.flatnonzero(shard_ids == shard)
        start, end = (
            np.searchsorted(
                shard_rules["digest"].to_numpy(), digests[probe_indices], side
            )
            for side in ("left", "right")
        )
        probe_indices, digest_matches = np.repeat(
            probe_indices, end - start
        ), shard_rules.take(arrays.concat_ranges(start, end - start))
        is_match = pc.equal(digest_matches["rule"], rules.take(probe_indices)).to_numpy(
            zero_copy_only=False
        )
        is_indexed[probe_indices[is_match]] = True
        is_blocked[probe_indices[is_match]] = digest_matches["blocks"].to_numpy(
            zero_copy_only=False
        )[is_match]

    offsets = arrays.lengths_to_offsets(candidate_lists.value_lengths().to_numpy())
    match_indices = np.append(np.flatnonzero(is_indexed), len(is_indexed))
    first_matches = match_indices[np.searchsorted(match_indices, offsets[:-1])]
    selected_indices = pa.array(first_matches, mask=first_matches >= offsets[1:])
    return pa.StructArray.from_arrays(
        [rules.take(selected_indices), pa.array(is_blocked).take(selected_indices)],
        ["rule", "blocks"],
    )

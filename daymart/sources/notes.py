"""Lightweight job state persisted between runs, such as load watermarks."""

from __future__ import annotations

import json
from contextlib import closing, suppress
from typing import Any

from pyspark.sql import SparkSession

from daymart.sources.folders import resolve_hadoop_path, glob_paths
from daymart.sources.parts import PartitionScope, parse_part


class JsonStateFile:
    """JSON state that alternates between two files, so a failed write keeps the previous value."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def read(self) -> Any:
        """Return the most recently written value, or None if there is none."""
        return self._latest()["value"]

    def write(self, value: Any) -> None:
        """Persist ``value`` as the latest version."""
        version = self._latest()["edition"] + 1
        file_system, path = resolve_hadoop_path(
            self._spark, f"{self._folder}/{version % 2}.json"
        )
        with closing(file_system.create(path)) as stream:
            stream.write(json.dumps({"edition": version, "value": value}).encode())

    def _latest(self) -> dict[str, Any]:
        snapshots = [{"edition": 0, "value": None}]
        for uri in glob_paths(self._spark, f"{self._folder}/[01].json"):
            file_system, path = resolve_hadoop_path(self._spark, uri)
            with closing(file_system.open(path)) as stream, suppress(
                json.JSONDecodeError
            ):
                snapshots.append(json.loads(stream.readAllBytes()))
        return max(snapshots, key=lambda snapshot: snapshot["edition"])


class StalePartitionTracker:
    """Tracks a derived table's stale partitions. None, the initial state, means all are stale."""

    def __init__(self, state_file: JsonStateFile) -> None:
        self._note = state_file

    def read(self) -> PartitionScope | None:
        """Return the partitions that need to be recomputed."""
        serialized_scope = self._note.read()
        return (
            None
            if serialized_scope is None
            else list(map(parse_part, serialized_scope))
        )

    def add(self, scope: PartitionScope | None) -> None:
        """Mark partitions as stale before they are modified in the source table."""
        stale_partitions = self.read()
        if stale_partitions is not None:
            self._note.write(
                None if scope is None else sorted(map(str, {*stale_partitions, *scope}))
            )

    def clear(self) -> None:
        """Mark the derived table as up to date."""
        self._note.write([])

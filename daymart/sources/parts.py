"""Table partitions, the unit in which warehouse tables are read and overwritten."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from typing import NamedTuple


class Partition(NamedTuple):
    """A table partition, identified by date and hash bucket."""

    day: date
    bucket: int = 0

    def __str__(self) -> str:
        return f"{self.day}/{self.bucket}"


# A subset of a table's partitions. A date selects all buckets for that day.
PartitionScope = Collection[date | Partition]


def expand_partitions(
    partitions: Collection[Partition], offset: timedelta
) -> set[Partition]:
    """Return the partitions plus the same buckets with their dates shifted by ``offset``."""
    return {
        *partitions,
        *(Partition(day + offset, bucket) for day, bucket in partitions),
    }


def parse_part(text: str) -> date | Partition:
    """Parse a date or ``Partition`` from its ``str`` representation."""
    day, _, bucket = text.partition("/")
    return (
        Partition(date.fromisoformat(day), int(bucket))
        if bucket
        else date.fromisoformat(day)
    )

"""Builders for small test tables. All locations, people and readings in the tests are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymart import schemas

NOW = datetime(2025, 10, 28, 6, 30)
TODAY = NOW.date()
MIDNIGHT = datetime(2025, 10, 28)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), schemas.INPUT_SCHEMAS.get(schema, schema)
    )


def hour(
    valid_at: datetime = MIDNIGHT,
    temperature: float | None = 15.0,
    rain: int | None = 10,
    wind: float | None = 5.0,
    *,
    place: str = "Ash",
    ingested_at: datetime = NOW - HOUR,
    run: str = "run",
) -> tuple:
    """Build one row of the hourly table."""
    return (place, valid_at, temperature, rain, wind, ingested_at, run)


def make_hourly_rows(
    start: datetime = MIDNIGHT, hours: int = 24, **overrides: object
) -> list[tuple]:
    return [hour(start + n * HOUR, **overrides) for n in range(hours)]


def hourly(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, schemas.HOURLY_SCHEMA, rows)


def places(spark: SparkSession, **timezones: str) -> DataFrame:
    return make_df(
        spark,
        "locations",
        [(name, 1.0, 2.0, timezone, "Z") for name, timezone in timezones.items()],
    )


def body(
    start: datetime = MIDNIGHT, hours: int = 48, temperature: float | None = 15.0
) -> str:
    """Build a valid forecast API response body."""
    series = {
        "time": [f"{start + n * HOUR:%Y-%m-%dT%H:%M}" for n in range(hours)],
        "temperature_2m": [temperature] * hours,
        "precipitation_probability": [10] * hours,
        "wind_speed_10m": [5.0] * hours,
    }
    return json.dumps({"hourly": series})


def payload(
    run: str,
    text: str | None,
    *,
    place: str = "Ash",
    ingested_at: datetime = NOW - HOUR,
    status: int | None = 200,
    source: str = "weather",
) -> tuple:
    return (run, source, place, ingested_at, status, text)


def payloads(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, schemas.PAYLOADS_SCHEMA, rows)


def stored_files(folder: str) -> dict[str, str]:
    """Return the checksum of every Parquet file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): hashlib.sha256(path.read_bytes()).hexdigest()
        for path in Path(folder).rglob("*.parquet")
    }


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_: object, **__: object) -> None:
    raise Stopped

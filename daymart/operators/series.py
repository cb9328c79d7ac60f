"""Validate JSON blocks of parallel arrays and explode them into one row per timestamp."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    exists,
    forall,
    get,
    isnan,
    isnull,
    lit,
    nanvl,
    posexplode,
    rint,
    struct,
    transform,
    when,
)

from daymart.functions import documents
from daymart.session import built_once

_NAIVE_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d)?)?\z"
_TEMP_COLUMNS = ("_typed", "_doubtful", "_written", "_members", "_entries")


@dataclass(frozen=True)
class Measure:
    """Mapping from a numeric JSON array to an output column, cast to int if ``whole`` is set."""

    series: str
    column: str
    whole: bool = False

    def value(self, element: Column) -> Column:
        """Normalize an array element: replace NaN with null and round half to even if ``whole``."""
        number = nanvl(element, lit(None))
        return _round_to_int(number) if self.whole else number


@dataclass(frozen=True)
class SeriesBlock:
    """Schema of a top-level JSON object with a timestamp array and index-aligned measure arrays."""

    name: str
    time_series: str
    time_column: str
    measures: tuple[Measure, ...]


def parse_block(df: DataFrame, text: str, block: SeriesBlock) -> DataFrame:
    """Parse the block in the ``text`` column into array columns and an ``error`` (null if valid).

    Missing or null blocks and arrays are valid and treated as empty. Type mismatches and invalid,
    timezone-aware or duplicate timestamps are errors.
    """
    for columns in _build_parse_steps(text, block):
        df = df.withColumns(columns)
    return df.drop(*_TEMP_COLUMNS)


def explode_block(
    parsed: DataFrame, block: SeriesBlock, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode each valid document into one row per timestamp, keeping ``passthrough_cols``.

    The timestamp array determines the row count: shorter arrays are padded with nulls and longer
    ones are truncated. NaN becomes null.
    """
    timestamps = when(col("error").isNull(), col(block.time_column))
    exploded = parsed.select(
        *passthrough_cols,
        *[measure.column for measure in block.measures],
        posexplode(timestamps).alias("_position", block.time_column),
    )
    values = [
        measure.value(get(measure.column, col("_position"))).alias(measure.column)
        for measure in block.measures
    ]
    return exploded.select(*passthrough_cols, block.time_column, *values)


def _round_to_int(number: Column) -> Column:
    return rint(number).try_cast("int")


def _overflows_int(number: Column) -> Column:
    return _round_to_int(number).isNull() & number.isNotNull() & ~isnan(number)


@built_once
def _build_parse_steps(text: str, block: SeriesBlock) -> list[dict[str, Column]]:
    """Build successive projections so that Spark evaluates shared expressions only once."""
    timestamps = transform(
        block.time_column,
        lambda entry: when(
            entry.rlike(_NAIVE_TIMESTAMP_PATTERN), entry.try_cast("timestamp_ntz")
        ),
    )
    error = coalesce("error", *_value_errors(block))
    return [
        *_build_read_steps(col(text), block),
        {block.time_column: timestamps},
        {"error": error},
    ]


def _build_read_steps(text: Column, block: SeriesBlock) -> list[dict[str, Column]]:
    """Build projections that extract the raw arrays and set ``error`` on a schema mismatch.

    Parsing with a schema is the fast path and handles nearly every document. It cannot distinguish
    the string "NaN" from numeric NaN, or detect that a duplicate key overrode a mistyped value,
    so those documents are reparsed value by value.
    """
    array_specs = [
        (block.time_series, block.time_column, "string", documents.as_string)
    ]
    array_specs += [
        (m.series, m.column, "double", documents.as_double) for m in block.measures
    ]
    field_names = [series for series, *_ in array_specs]
    fields_ddl = ", ".join(
        f"`{series}`: array<{dtype}>" for series, _, dtype, _ in array_specs
    )
    schema = (
        f"`{block.name}` struct<{fields_ddl}>, {documents.CORRUPT_RECORD_COLUMN} string"
    )

    parsed, needs_reparse, raw_block, fields, entries = map(col, _TEMP_COLUMNS)
    is_corrupt = parsed[documents.CORRUPT_RECORD_COLUMN].isNotNull()
    columns = {}
    errors = [
        when(~documents.is_object(text), "the body is not one JSON object"),
        when(raw_block.isNotNull() & fields.isNull(), f"{block.name} is not an object"),
    ]
    for series, column, dtype, parse_value in array_specs:
        reparsed = transform(entries[series], parse_value)
        columns[column] = when(needs_reparse, reparsed).otherwise(
            parsed[block.name][series]
        )
        is_valid = fields[series].isNull() | _all_readable(entries[series], parse_value)
        type_label = "times" if dtype == "string" else "numbers"
        errors.append(
            when(~is_valid, f"{block.name}.{series} is not an array of {type_label}")
        )
    return [
        {"_typed": documents.parse(text, schema)},
        {"_doubtful": is_corrupt | documents.may_contain_quoted_number(text)},
        {
            "_written": when(
                needs_reparse, documents.member(documents.as_value(text), block.name)
            )
        },
        {"_members": documents.extract_fields(raw_block, field_names)},
        {
            "_entries": struct(
                *[documents.as_array(fields[name]).alias(name) for name in field_names]
            )
        },
        {**columns, "error": coalesce(*errors)},
    ]


def _all_readable(values: Column, parse_value: Callable[[Column], Column]) -> Column:
    all_parsable = forall(
        values, lambda value: value.isNull() | parse_value(value).isNotNull()
    )
    return coalesce(all_parsable, lit(False))


def _value_errors(block: SeriesBlock) -> list[Column]:
    timestamps = col(block.time_column)
    length = array_size(timestamps)
    time_path = f"{block.name}.{block.time_series}"
    errors = [
        when(
            exists(timestamps, isnull),
            f"{time_path} holds an entry that is no valid local time",
        ),
        when(
            array_size(array_distinct(timestamps)) < length,
            f"{time_path} holds a time twice",
        ),
    ]
    for measure in block.measures:
        values = F.slice(measure.column, 1, length)
        has_overflow = array_contains(values, float("inf")) | array_contains(
            values, float("-inf")
        )
        if measure.whole:
            has_overflow |= exists(values, _overflows_int)
        errors.append(
            when(
                has_overflow, f"{block.name}.{measure.series} holds too large a number"
            )
        )
    return errors

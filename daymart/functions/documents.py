"""Strict JSON parsing. ``NaN`` is accepted as a number, and duplicate keys keep their last value.

``from_json`` alone is too permissive for validation: it ignores trailing content and returns the
same text for the number 1 and the string "1". In this module, a *tagged value* is the text of any
JSON value from a document whose string values have been prefixed with a marker. This preserves its
type and lets it be validated independently, so a malformed value cannot null out its siblings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    least,
    lit,
    map_entries,
    map_from_entries,
    nanvl,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    struct,
    substr,
    when,
    xxhash64,
)

CORRUPT_RECORD_COLUMN = "_misfit"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_MARK = "'"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'

# Spark cannot return a value nested 1,000 levels deep as text. No caller reads beyond this depth.
_MAX_DEPTH = 100


def parse(text: Column, schema: str) -> Column:
    """Parse JSON with a schema. A mismatch sets the ``CORRUPT_RECORD_COLUMN`` string field."""
    return from_json(text, schema, _JSON_OPTIONS)


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, ignoring surrounding whitespace.

    The text is wrapped in an array, followed by a sentinel containing its hash. The sentinel parses
    as the second element only if the text is a single complete value. Allowing NaN also makes the
    parser accept Infinity and INF, so these are rejected by checking for an unquoted capital I.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    items = parse(wrapped, "array<struct<_seal: string>>")
    has_infinity = text.contains("I") & text.rlike(f'^(?:[^"I]++|{_STRING_PATTERN})*+I')
    return (
        get(items, 1)["_seal"].eqNullSafe(sentinel)
        & text.rlike(r"^\s*\{")
        & ~has_infinity
    )


def may_contain_quoted_number(text: Column) -> Column:
    """Check for possible strings like "NaN", even escaped, that typed reads accept as numbers."""
    has_literal = (
        text.contains('"NaN"') | text.contains('Infinity"') | text.contains('INF"')
    )
    return has_literal | (text.contains("\\u00") & text.rlike(r"\\u00[24-7]"))


def as_value(text: Column) -> Column:
    """Convert a JSON document to a tagged value."""
    prefix_pattern = rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+")'
    return regexp_replace(
        _truncate_nesting(text),
        f'{prefix_pattern}({_STRING_BODY_PATTERN}")',
        f"$1{_MARK}$2",
    )


def extract_fields(value: Column, keys: Iterable[str]) -> Column:
    """Extract keys from an object as a struct of tagged values; null for other JSON types."""
    return _parse_if_starts_with(
        value, "{", ", ".join(f"`{key}` string" for key in keys)
    )


def member(value: Column, *path: str) -> Column:
    """Return the tagged value at the given key path, or null if it is missing."""
    for key in path:
        value = extract_fields(value, [key])[key]
    return value


def entries(value: Column) -> Column:
    """Parse an object into a map of tagged values; null for other JSON types."""
    deduplicated_entries = aggregate(
        map_entries(_parse_if_starts_with(value, "{", "map<string, string>")),
        array().cast("array<struct<key: string, value: string>>"),
        lambda acc, entry: array_append(
            F.filter(acc, lambda prev: prev.key != entry.key), entry
        ),
    )
    return map_from_entries(deduplicated_entries)


def as_array(value: Column) -> Column:
    """Parse a JSON array into an array of tagged values; null for other JSON types."""
    return _parse_if_starts_with(value, "[", "array<string>")


def array_length(value: Column) -> Column:
    """Return the length of a JSON array, or 0 for anything else."""
    return coalesce(array_size(as_array(value)), lit(0))


def as_string(value: Column) -> Column:
    """Extract the string from a tagged value; null for other JSON types."""
    return substr(regexp_substr(value, lit(f"(?s)^{_MARK}.*")), lit(2))


def as_double(value: Column) -> Column:
    """Parse a tagged number as a double, including NaN; null for other JSON types."""
    return btrim(value, lit('"')).try_cast("double")


def as_number(value: Column) -> Column:
    """Parse a tagged number as a double; null for NaN and for other JSON types."""
    return nanvl(as_double(value), lit(None))


def _parse_if_starts_with(value: Column, bracket: str, schema: str) -> Column:
    return parse(regexp_substr(value, lit(rf"(?s)^\s*+\{bracket}.*")), schema)


def _truncate_nesting(text: Column) -> Column:
    """Limit nesting by emptying the arrays and objects at depth ``_MAX_DEPTH``."""

    def consume_token(state: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        within_limit = state.depth + least(depth_delta, lit(0)) < _MAX_DEPTH
        output = when(within_limit, concat(state.kept, token)).otherwise(state.kept)
        return struct((state.depth + depth_delta).alias("depth"), output.alias("kept"))

    tokens = regexp_extract_all(
        text, lit(rf'[\[\]{{}}]|(?:[^\[\]{{}}"]++|{_STRING_PATTERN})++'), 0
    )
    initial_state = struct(lit(0).alias("depth"), lit("").alias("kept"))
    may_be_too_deep = text.rlike(rf"^(?:[^\[{{]*+[\[{{]){{{5 * _MAX_DEPTH}}}")
    return when(
        may_be_too_deep, aggregate(tokens, initial_state, consume_token).kept
    ).otherwise(text)

"""Read and parse iCalendar (RFC 5545) exports, each containing one user's full calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    find_in_set,
    flatten,
    get,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    substr,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from daymart.functions.recurrence import RULE_PARTS, parse_rule
from daymart.session import built_once
from daymart.sources.text_files import read_texts

# Wall-clock timestamp, time zone (null means the user's time zone) and a date-only flag.
_TIME_SCHEMA = "struct<wall: timestamp_ntz, zone: string, is_date: boolean>"
_RULE_SCHEMA = f"struct<{', '.join(f'`{part}`: string' for part in RULE_PARTS)}>"
# ``replaces`` is set when an event overrides one occurrence of a recurring series. With
# ``and_later``, the override also applies to all subsequent occurrences.
EVENT_SCHEMA = f"""struct<
    uid: string, title: string, status: string, sequence: int, updated_at: timestamp_ntz,
    travel_minutes: int, start: {_TIME_SCHEMA}, replaces: {_TIME_SCHEMA}, and_later: boolean,
    added: array<{_TIME_SCHEMA}>, excluded: array<{_TIME_SCHEMA}>, rule_text: string, rule: {_RULE_SCHEMA},
    until: {_TIME_SCHEMA}, problem: string
>"""

_PROPERTY_PREFIX_PATTERN = r'^(?:[^:"]|"[^"]*")*+:'
_EVENT_COMPONENT_PATH = "\nVCALENDAR\nVEVENT"


def read_export_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read files named ``<user_id>.ics`` or ``<user_id>_<anything>.ics``, one row per export.

    The file's modification time is used as ``exported_at``. Files with other names are skipped.
    """
    user_id = regexp_extract("path", r"^(-?\d+)(_.*)?\.ics$", 1).try_cast("bigint")
    return (
        read_texts(spark, directory, ".ics")
        .filter(user_id.isNotNull())
        .select(
            xxhash64("path", "modified_at", "text").alias("export_id"),
            user_id.alias("user_id"),
            col("modified_at").alias("exported_at"),
            col("text").alias("body"),
        )
    )


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Replace ``body`` with an ``events`` array in source order, or null if the body is malformed.

    A well-formed body is enclosed in a VCALENDAR and has properly nested components. An event's
    ``problem`` is 'no_uid', 'bad_time' or 'unsupported_rule' if it fails validation, else null.
    """
    java = exports_df.sparkSession._jvm.java
    zones = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    return exports_df.withColumn("events", _parse_events(zones)).drop("body")


@built_once
def _parse_events(zones: str) -> Column:
    def with_until(event: Column) -> Column:
        return event.withField(
            "until", _parse_time(event["rule"]["UNTIL"], event["start"]["zone"])
        )

    def with_validation_error(event: Column) -> Column:
        return event.withField("problem", _validation_error(event, zones))

    events = _extract_event_texts(col("body"))
    for step in (_parse_properties, with_until, with_validation_error):
        events = transform(events, step)
    return events


def _extract_event_texts(body: Column) -> Column:
    """Extract the content lines of each VEVENT, excluding those of nested components."""

    def parse_section(state: Column, section: Column) -> Column:
        # A section is a BEGIN or END line and the property lines that follow it.
        is_begin = upper(left(section, lit(1))) == "B"
        component = concat(lit("\n"), upper(regexp_extract(section, r":([^\n]*)", 1)))
        parent_path = left(state.path, length(state.path) - length(component))
        path = when(is_begin, concat(state.path, component)).when(
            state.path.endswith(component), parent_path
        )
        lines = concat(when(is_begin, "").otherwise(state.lines), section)
        is_event_end = ~is_begin & (state.path == _EVENT_COMPONENT_PATH)
        return struct(
            path.alias("path"),
            when(path == _EVENT_COMPONENT_PATH, lines)
            .otherwise(state.lines)
            .alias("lines"),
            when(is_event_end, array_append(state.events, state.lines))
            .otherwise(state.events)
            .alias("events"),
        )

    unfolded = regexp_replace(body, r"\r?\n[ \t]|\r(?=\n|\z)", "")
    calendar_text = regexp_substr(
        btrim(unfolded, lit("\n")),
        lit(r"(?is)^BEGIN:VCALENDAR\n(.*\n)?END:VCALENDAR\z"),
    )
    initial_state = struct(
        lit("").alias("path"),
        lit("").alias("lines"),
        array().cast("array<string>").alias("events"),
    )
    sections = split(calendar_text, r"(?i)(?<=\n)(?=BEGIN:|END:)")
    return aggregate(
        sections,
        initial_state,
        parse_section,
        lambda state: when(state.path == "", state.events),
    )


def _parse_properties(event: Column) -> Column:
    def get_lines(name: str) -> Column:
        return regexp_extract_all(event, lit(rf"(?imd)^({name}[;:].*)$"))

    def get_value(name: str) -> Column:
        return _extract_property_value(get(get_lines(name), 0))

    def get_time(name: str) -> Column:
        return get(
            transform(
                get_lines(name),
                lambda line: _parse_time(
                    _extract_property_value(line), _extract_timezone(line)
                ),
            ),
            0,
        )

    def get_times(name: str) -> Column:
        return flatten(transform(get_lines(name), _parse_time_list))

    sequence = regexp_substr(get_value("SEQUENCE"), lit(r"^[+-]?\d+\z")).try_cast("int")
    return struct(
        _unescape(get_value("UID")).alias("uid"),
        _unescape(get_value("SUMMARY")).alias("title"),
        lower(_unescape(get_value("STATUS"))).alias("status"),
        coalesce(sequence, lit(0)).alias("sequence"),
        get_time("DTSTAMP")["wall"].alias("updated_at"),
        get_value("X-TRAVEL-MINUTES").try_cast("int").alias("travel_minutes"),
        get_time("DTSTART").alias("start"),
        get_time("RECURRENCE-ID").alias("replaces"),
        event.rlike(r"(?imd)^RECURRENCE-ID[^:\n]*;RANGE=").alias("and_later"),
        get_times("RDATE").alias("added"),
        get_times("EXDATE").alias("excluded"),
        get_value("RRULE").alias("rule_text"),
        get(
            transform(
                transform(get_lines("RRULE"), _extract_property_value), parse_rule
            ),
            0,
        ).alias("rule"),
    )


def _validation_error(event: Column, zones: str) -> Column:
    def is_invalid_time(time: Column) -> Column:
        return time["wall"].isNull() | (find_in_set(time["zone"], lit(zones)) == 0)

    rule, start = event["rule"], event["start"]
    scalar_times = array_compact(array(start, event["replaces"]))
    times = concat(scalar_times, event["added"], event["excluded"])
    has_invalid_until = event["until"].isNotNull() & event["until"]["wall"].isNull()
    is_unsupported = rule.isNull() | rule["BYYEARDAY"].isNotNull() | has_invalid_until
    return (
        when(coalesce(event["uid"], lit("")) == "", "no_uid")
        .when(start.isNull() | exists(times, is_invalid_time), "bad_time")
        .when(event["rule_text"].isNotNull() & is_unsupported, "unsupported_rule")
    )


def _extract_property_value(line: Column) -> Column:
    return regexp_replace(line, _PROPERTY_PREFIX_PATTERN, "")


def _extract_timezone(line: Column) -> Column:
    parameters = regexp_substr(line, lit(_PROPERTY_PREFIX_PATTERN))
    tzid_match = regexp_substr(parameters, lit(r'(?i)(?<=;TZID)=("[^"]*"|[^;:]*)'))
    return btrim(substr(tzid_match, lit(2)), lit('"'))


def _parse_time_list(line: Column) -> Column:
    """Parse the comma-separated times on a property line, using the start of any PERIOD value."""
    values = split(_extract_property_value(line), ",")
    return transform(
        values,
        lambda text: _parse_time(
            substring_index(text, "/", 1), _extract_timezone(line)
        ),
    )


def _parse_time(text: Column, zone: Column) -> Column:
    pattern = r"^(?!0000)\d{8}(T([01]\d|2[0-3])[0-5]\d[0-5]\dZ?)?\z"
    raw_timestamp = regexp_substr(upper(text), lit(pattern))
    formatted_timestamp = regexp_replace(
        concat(raw_timestamp, lit("T000000")),
        r"^(....)(..)(..)T(..)(..)(..).*",
        "$1-$2-$3 $4:$5:$6",
    )
    time = struct(
        formatted_timestamp.try_cast("timestamp_ntz").alias("wall"),
        when(raw_timestamp.endswith("Z"), "UTC").otherwise(zone).alias("zone"),
        (length(raw_timestamp) == 8).alias("is_date"),
    )
    return when(text.isNotNull(), time)


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        return regexp_replace(
            regexp_replace(segment, r"\\[nN]", "\n"), r"\\([,;])", "$1"
        )

    return array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")

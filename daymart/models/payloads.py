"""Validate forecast payloads, extract their hourly rows and detect schema drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    format_string,
    get,
    inline,
    lit,
    map_filter,
    octet_length,
    regexp_extract_all,
    regexp_substr,
    sha2,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from daymart.functions import documents
from daymart.functions.clock import date_of
from daymart.functions.decimals import fahrenheit_to_celsius
from daymart.functions.rules import any_of
from daymart.operators.series import Measure, SeriesBlock, explode_block, parse_block
from daymart.schemas import HOURLY_COLUMNS

HTTP_OK = 200

# The API's hourly series, their target columns and their expected units.
TEMPERATURE = Measure("temperature_2m", "temperature_c")
RAIN = Measure("precipitation_probability", "precipitation_prob", whole=True)
WIND = Measure("wind_speed_10m", "wind_speed_kmh")
HOURLY_BLOCK = SeriesBlock(
    name="hourly",
    time_series="time",
    time_column="valid_at",
    measures=(TEMPERATURE, RAIN, WIND),
)
EXPECTED_UNITS = {TEMPERATURE.series: "°C", RAIN.series: "%", WIND.series: "km/h"}
LEGACY_WIND_SERIES = "windspeed_10m"
UNITS_FIELD = "hourly_units"

# The API's daily series, each mapped to the aggregation and hourly measure it is derived from.
DAILY_SERIES = {
    "temperature_2m_max": (array_max, TEMPERATURE),
    "temperature_2m_min": (array_min, TEMPERATURE),
    "precipitation_probability_max": (array_max, RAIN),
    "wind_speed_10m_max": (array_max, WIND),
}


def delivery_error() -> Column:
    """Return the request's error message, or null if a body was delivered, valid or not."""
    status = col("http_status")
    return (
        when(status.isNull(), "the service did not answer in time")
        .when(
            status != HTTP_OK,
            format_string("the service answered with status %d", status),
        )
        .when(col("body").isNull(), "the answer has no body")
    )


def filter_delivered(payloads: DataFrame) -> DataFrame:
    """Keep payloads with HTTP status 200 and a non-null body, without validating the body."""
    return payloads.filter((col("http_status") == HTTP_OK) & col("body").isNotNull())


def deduplicate_runs(payloads: DataFrame) -> DataFrame:
    """Keep one row per run. Rows with the same ``run_id`` are assumed to be identical."""
    return payloads.dropDuplicates(["run_id"])


def prefilter_by_date_range(
    payloads: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep payloads that may contain hours in the inclusive date range, without parsing them.

    A matching body either contains a literal date in the range or Unicode-escapes digits or dashes.
    """
    body = col("body")
    dates = regexp_extract_all(body, lit(r'"(\d{4}-\d\d-\d\d)'))
    in_range = exists(
        dates, lambda day: day.between(start_date.isoformat(), end_date.isoformat())
    )
    return payloads.filter(in_range | body.contains("\\u002") | body.contains("\\u003"))


def parse_runs(runs: DataFrame) -> DataFrame:
    """Parse each run's hourly arrays and add an ``error`` column that is null for valid runs."""
    parsed = parse_block(runs, "body", HOURLY_BLOCK)
    return parsed.withColumn("error", coalesce(delivery_error(), "error"))


def parse_runs_mended(runs: DataFrame) -> DataFrame:
    """Apply ``parse_runs`` plus two corrections that never affect whether a run is valid.

    Fahrenheit is converted to Celsius, and a missing wind series falls back to its legacy name.
    """
    unit = documents.as_string(
        documents.member(_parse_body(), UNITS_FIELD, TEMPERATURE.series)
    )
    converted = when(unit == "°F", transform("temperature_c", fahrenheit_to_celsius))
    legacy_series = documents.member(
        _parse_body(), HOURLY_BLOCK.name, LEGACY_WIND_SERIES
    )
    legacy_wind = transform(documents.as_array(legacy_series), documents.as_number)
    return parse_runs(runs).withColumns(
        {
            "temperature_c": coalesce(converted, "temperature_c"),
            "wind_speed_kmh": coalesce("wind_speed_kmh", legacy_wind),
        }
    )


def explode_hourly_rows(parsed: DataFrame) -> DataFrame:
    """Explode valid runs into hourly rows. Location and lineage come from the run, not its body."""
    runs = parsed.withColumnRenamed("run_id", "source_run_id")
    passthrough_cols = ["location_name", "ingested_at", "source_run_id"]
    return explode_block(runs, HOURLY_BLOCK, passthrough_cols).select(*HOURLY_COLUMNS)


def get_run_outcomes(parsed: DataFrame) -> DataFrame:
    """Return each run's outcome in ledger format. A run succeeds or fails as a whole."""
    is_valid = col("error").isNull()
    return parsed.select(
        "run_id",
        "source",
        "location_name",
        when(is_valid, "success").otherwise("failed").alias("status"),
        coalesce(when(is_valid, array_size("valid_at")), lit(0)).alias("rows_written"),
        col("error").alias("message"),
    )


def rejected_runs(parsed: DataFrame) -> DataFrame:
    """Return the runs that cannot be loaded, with the rejection ``reason``."""
    return parsed.filter(col("error").isNotNull()).select(
        "run_id", "source", "location_name", "ingested_at", col("error").alias("reason")
    )


def build_archive_listing(archive: DataFrame) -> DataFrame:
    """List archived runs, replacing each body with its UTF-8 byte size and SHA-256 checksum."""
    return archive.select(
        "run_id",
        "source",
        date_of("ingested_at").alias("ingest_date"),
        "location_name",
        "ingested_at",
        octet_length("body").cast("long").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def extract_document_metadata(files: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``readable`` flag and, for readable documents, their metadata.

    Each document is parsed once, unless one of its blocks has an unexpected type.
    """
    value = col("_value")
    is_readable = col("readable")
    header = col("_header")
    time_path = (HOURLY_BLOCK.name, HOURLY_BLOCK.time_series)
    header_schema = f"""
        latitude string, longitude string, timezone string, {documents.CORRUPT_RECORD_COLUMN} string,
        {UNITS_FIELD} struct<{TEMPERATURE.series}: string>,
        {HOURLY_BLOCK.name} struct<{HOURLY_BLOCK.time_series}: array<string>>
    """
    matches_schema = header[documents.CORRUPT_RECORD_COLUMN].isNull()
    unit = when(matches_schema, header[UNITS_FIELD][TEMPERATURE.series]).otherwise(
        documents.member(value, UNITS_FIELD, TEMPERATURE.series)
    )
    times = when(matches_schema, header[time_path[0]][time_path[1]]).otherwise(
        documents.as_array(documents.member(value, *time_path))
    )
    metadata_cols = {
        "latitude": documents.as_number(header["latitude"]),
        "longitude": documents.as_number(header["longitude"]),
        "timezone": documents.as_string(header["timezone"]),
        "temperature_unit": documents.as_string(unit),
        "time_count": when(is_readable, coalesce(array_size(times), lit(0))),
    }
    return (
        files.withColumn("readable", documents.is_object(col("body")))
        .withColumn("_value", when(is_readable, _parse_body()))
        .withColumn("_header", documents.parse(value, header_schema))
        .withColumns(metadata_cols)
        .drop("body", "_value", "_header")
    )


def detect_schema_drift(runs: DataFrame) -> DataFrame:
    """Report each day's hourly series, their units and length mismatches with the time axis.

    Unknown series and invalid runs are included because they can indicate schema drift.
    """
    series, unit = col("series"), col("unit")
    blocks = documents.extract_fields(_parse_body(), [HOURLY_BLOCK.name, UNITS_FIELD])
    readable_blocks = when(documents.is_object(col("body")), blocks)
    hourly = documents.entries(col("blocks")[HOURLY_BLOCK.name])
    series_metadata = (
        filter_delivered(runs)
        .withColumn("blocks", readable_blocks)
        .select(
            date_of("ingested_at").alias("ingest_date"),
            transform_values(
                hourly, lambda _, value: documents.array_length(value)
            ).alias("lengths"),
            documents.entries(col("blocks")[UNITS_FIELD]).alias("units"),
        )
    )
    time_count = coalesce(
        try_element_at("lengths", lit(HOURLY_BLOCK.time_series)), lit(0)
    )
    measure_lengths = map_filter(
        "lengths", lambda name, _: name != HOURLY_BLOCK.time_series
    )
    declared_unit = coalesce(
        documents.as_string(try_element_at("units", series)), lit("")
    )
    is_expected = any_of(
        [
            (series == name) & (unit == expected_unit)
            for name, expected_unit in EXPECTED_UNITS.items()
        ]
    )
    return (
        series_metadata.select("*", explode(measure_lengths).alias("series", "length"))
        .groupBy("ingest_date", "series", declared_unit.alias("unit"))
        .agg(
            count("*").alias("payloads"),
            count_if(col("length") < time_count).alias("short_arrays"),
            count_if(col("length") > time_count).alias("long_arrays"),
        )
        .withColumn("expected", is_expected)
    )


def find_daily_block_mismatches(parsed: DataFrame) -> DataFrame:
    """Find reported daily values that differ from aggregates of the same payload's hourly data.

    Both are in the same row, so no shuffle is needed. Duplicate dates use the first occurrence.
    """
    daily = col("_daily")
    dates = col("_dates")
    day = col("valid_date")
    day_index = (array_position(dates, day) - 1).cast("int")

    def build_comparison(series: str) -> Column:
        agg_func, measure = DAILY_SERIES[series]
        hourly_values = F.filter(
            measure.column, lambda _, i: date_of(get("valid_at", i)) == day
        )
        reported = get(documents.as_array(daily[series]), day_index)
        return struct(
            lit(series).alias("measure"),
            documents.as_number(reported).alias("reported"),
            agg_func(transform(hourly_values, measure.value))
            .cast("double")
            .alias("computed"),
        )

    block = documents.extract_fields(
        documents.member(_parse_body(), "daily"), ["time", *DAILY_SERIES]
    )
    return (
        parsed.withColumn("_daily", when(col("error").isNull(), block))
        .withColumn("_dates", transform(documents.as_array(daily["time"]), _parse_date))
        .withColumn("valid_date", explode(array_distinct(array_compact(dates))))
        .select("*", inline(array(*map(build_comparison, DAILY_SERIES))))
        .filter(~col("reported").eqNullSafe(col("computed")))
        .select(
            "run_id", "valid_date", "measure", "location_name", "reported", "computed"
        )
    )


def _parse_date(entry: Column) -> Column:
    date_str = regexp_substr(
        documents.as_string(entry), lit(r"^(?!0000)\d{4}-\d\d-\d\d\z")
    )
    return date_str.try_cast("date")


def _parse_body() -> Column:
    return documents.as_value(col("body"))

"""Detect issues that the quality gate misses: schema drift, gaps, anomalies and DST transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymart.models import continuity, payloads, places
from daymart.plans.common import build_mart_from_input
from daymart.sources.inputs import read_input, read_inputs


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's hourly series, their units, and whether they align with the timestamps."""
    return payloads.detect_schema_drift(_load_delivered_runs(spark, data_dir))


def daily_block_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between a payload's daily aggregates and its hourly values."""
    return payloads.find_daily_block_mismatches(
        payloads.parse_runs(_load_delivered_runs(spark, data_dir))
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose mean temperature deviates sharply from the location's recent baseline."""
    return continuity.detect_temperature_anomalies(
        build_mart_from_input(spark, data_dir)
    )


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all gaps in the hourly data, including entirely missing days."""
    return continuity.find_missing_hour_gaps(
        read_input(spark, data_dir, "raw_weather_hourly")
    )


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's temperatures hourly, interpolating and flagging short gaps."""
    return continuity.interpolate_temperatures(
        read_input(spark, data_dir, "raw_weather_hourly")
    )


def hourly_in_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local forecast hours to UTC, flagging those a DST transition skips or repeats."""
    return places.convert_hours_to_utc(
        *read_inputs(spark, data_dir, "raw_weather_hourly", "locations")
    )


def _load_delivered_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_payloads = read_input(spark, data_dir, "forecast_payloads")
    return payloads.deduplicate_runs(payloads.filter_delivered(raw_payloads))

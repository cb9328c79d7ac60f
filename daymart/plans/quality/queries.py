"""Data quality queries: checks, quality gates, declarative tests, failing rows and repair."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daymart.functions.clock import date_of, in_time_range
from daymart.jobs import build, inspection, repair, serve
from daymart.models import daily, quality
from daymart.operators import column_tests
from daymart.plans import defaults
from daymart.plans.common import build_mart_from_input, seed_warehouse
from daymart.sources.inputs import read_input, read_inputs
from daymart.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Run the five quality checks for each location and store the results."""
    locations, hourly = read_inputs(spark, data_dir, "locations", "raw_weather_hourly")
    return serve.check_quality(
        Warehouse(spark, warehouse_dir), locations, hourly, as_of
    ).report


def warehouse_quality_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Run the five quality checks across all locations combined."""
    return quality.build_warehouse_report(
        read_input(spark, data_dir, "raw_weather_hourly"), as_of
    )


def quality_gate(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return each location's quality gate status and failed blocking checks."""
    locations, hourly = read_inputs(spark, data_dir, "locations", "raw_weather_hourly")
    return quality.evaluate_location_gate(locations, hourly, as_of)


def warehouse_quality_gate(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the warehouse-wide quality gate status and failed blocking checks."""
    return quality.gate(warehouse_quality_report(spark, data_dir, as_of=as_of), by=[])


def refusal_impact(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Count the locations and users blocked by each failed check to help prioritize fixes."""
    profiles = read_input(spark, data_dir, "user_profiles")
    return quality.compute_failed_check_impact(
        quality_gate(spark, data_dir, as_of=as_of), profiles
    )


def source_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Check the age of each location's latest ingestion: warn after 8 hours, error after 24."""
    locations, hourly = read_inputs(spark, data_dir, "locations", "raw_weather_hourly")
    return quality.check_source_freshness(locations, hourly, as_of)


def earliest_partial_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's three earliest incomplete days, whose aggregates may be unreliable."""
    return quality.find_earliest_partial_days(build_mart_from_input(spark, data_dir))


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rows that fail the range check, with all the rules they violate."""
    return quality.out_of_range_rows(read_input(spark, data_dir, "raw_weather_hourly"))


def duplicate_hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hourly keys and flag those with conflicting values."""
    return quality.duplicate_keys(read_input(spark, data_dir, "raw_weather_hourly"))


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tests declared on the staging view and the mart."""
    staged = daily.stage(read_input(spark, data_dir, "raw_weather_hourly"))
    models = {
        quality.STAGING_MODEL: staged,
        quality.MART_MODEL: daily.aggregate_daily(staged),
    }
    return column_tests.run_model_tests(models, quality.MODEL_TESTS)


def raw_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run column tests on raw hourly rows, grouped by date to show when failures began."""
    hourly = read_input(spark, data_dir, "raw_weather_hourly")
    hourly_with_date = hourly.withColumn("valid_date", date_of("valid_at"))
    return column_tests.run_tests(
        hourly_with_date, quality.HOURLY_TESTS, by=["valid_date"]
    )


def audit_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    built_at: datetime = defaults.MART_BUILT_AT,
) -> DataFrame:
    """Audit stored tables per location: row counts, invalid rows, gaps, tests and stale days.

    A populated warehouse is not modified. An empty one is first seeded from the inputs to simulate
    the state between daily jobs: all restatements merged, with the mart last built at ``built_at``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.hourly.days():
        hourly, versions = read_inputs(
            spark, data_dir, "raw_weather_hourly", "forecast_versions"
        )
        warehouse.hourly.seed(hourly)
        build.merge_and_refresh(
            warehouse, versions.filter(in_time_range("ingested_at", None, built_at))
        )
        warehouse.hourly.upsert(
            versions.filter(in_time_range("ingested_at", built_at, None))
        )
    locations = read_input(spark, data_dir, "locations")
    return inspection.inspect_warehouse(warehouse, locations).findings


def repair_hourly_table(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid and duplicate hourly rows, and return every row with its disposition."""
    warehouse = seed_warehouse(spark, data_dir, warehouse_dir)
    repair.repair_hourly(warehouse)
    valid_df = warehouse.hourly.read().withColumn("disposition", lit("kept"))
    return valid_df.unionByName(
        warehouse.table(repair.QUARANTINE).read().select(*valid_df.columns)
    )

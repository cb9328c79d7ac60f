"""Forecast ingestion queries: fetch, land, archive, flatten, upsert, resume, replay and audit."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from daymart.jobs import audit, fetch, ingest, replay
from daymart.models import payloads as model
from daymart.plans import defaults
from daymart.plans.common import seed_warehouse
from daymart.session import checkpoint, new_scratch_dir
from daymart.sources import landing
from daymart.sources.forecast_service import ReplayTransport, Transport
from daymart.sources.inputs import read_input
from daymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def fetch_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    transport: Transport | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Fetch each location's forecast with retries, replaying recorded payloads by default."""
    transport = transport or ReplayTransport(_load_payloads(spark, data_dir))
    locations = read_input(spark, data_dir, "locations")
    responses = fetch.fetch_payloads(
        Warehouse(spark, warehouse_dir), locations, transport, as_of
    )
    status = when(col("error").isNull(), "success").otherwise("failed").alias("status")
    return responses.select(
        "location_name", "attempts", status, "http_status", "body", "error"
    )


def scan_payload_files(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Write payloads as JSON landing files, then extract file metadata and flag corrupt files."""
    landing_path = landing_dir or new_scratch_dir(spark, "landing")
    runs = model.deduplicate_runs(
        model.filter_delivered(_load_payloads(spark, data_dir))
    )
    landing.write_landing(runs, landing_path)
    file_metadata = model.extract_document_metadata(
        landing.read_landing(spark, landing_path)
    )
    metadata_cols = file_metadata.drop("source", "ingest_date", "run_id").columns
    return landing.with_run_metadata(file_metadata, runs).select(
        "run_id", "ingest_date", "location_name", *metadata_cols
    )


def archive_payloads(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive delivered payloads unmodified and list the archive with sizes and checksums."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.archive_payloads(warehouse, _load_payloads(spark, data_dir))
    return model.build_archive_listing(warehouse.archive.read())


def flatten_payloads(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten valid payloads into hourly rows and publish rejected runs with their reasons."""
    parsed = model.parse_runs(model.deduplicate_runs(_load_payloads(spark, data_dir)))
    runs = checkpoint(parsed.drop("body"))
    Warehouse(spark, warehouse_dir).publish("rejected_runs", model.rejected_runs(runs))
    return model.explode_hourly_rows(runs)


def upsert_hourly_forecasts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert restated forecasts into the hourly table and return the full table."""
    hourly_table = seed_warehouse(spark, data_dir, warehouse_dir).hourly
    result = hourly_table.upsert(read_input(spark, data_dir, "forecast_versions"))
    log.info("merged %d hourly row(s) on %d day(s)", result.rows, len(result.days))
    return hourly_table.read()


def ingest_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    source: str | None = None,
    payloads: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the given payloads (recorded ones by default) and report each run's final status."""
    warehouse = seed_warehouse(spark, data_dir, warehouse_dir)
    payloads = _load_payloads(spark, data_dir) if payloads is None else payloads
    result = ingest.ingest(warehouse, payloads, source, strict=strict)
    return ingest.ingest_report(warehouse, result)


def resume_ingest(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Resume interrupted ingestion from the run ledger, skipping runs that already succeeded."""
    warehouse = seed_warehouse(spark, data_dir, warehouse_dir)
    warehouse.run_events.seed(read_input(spark, data_dir, "run_events"))
    return ingest.resume(warehouse, _load_payloads(spark, data_dir))


def replay_archive(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive the payloads, then rebuild the full hourly table using only the archive."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.archive_payloads(warehouse, _load_payloads(spark, data_dir))
    replay.replay(warehouse)
    return warehouse.hourly.read()


def replay_after_parser_fix(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview hourly row changes from converting Fahrenheit and parsing renamed wind series."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest.archive_payloads(warehouse, _load_payloads(spark, data_dir))
    if not warehouse.hourly.days():
        replay.replay(warehouse)
    return replay.try_parser(warehouse, model.parse_runs_mended)


def backfill_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first: date = defaults.BACKFILL_START_DATE,
    last: date = defaults.BACKFILL_END_DATE,
) -> DataFrame:
    """Backfill a date range from the archive and return the full mart."""
    warehouse = seed_warehouse(spark, data_dir, warehouse_dir, with_mart=True)
    ingest.archive_payloads(warehouse, _load_payloads(spark, data_dir))
    replay.backfill(warehouse, first, last)
    return warehouse.mart.read()


def idempotency_audit(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the payloads twice and report missing or duplicate hourly rows per location."""
    warehouse = Warehouse(spark, warehouse_dir)
    return audit.audit_double_load(warehouse, _load_payloads(spark, data_dir)).findings


def _load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "forecast_payloads")

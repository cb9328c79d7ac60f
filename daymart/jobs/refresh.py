"""The morning job: ingest, build, validate, and publish verdicts subject to the quality gate."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from daymart.functions.clock import candidate_local_dates
from daymart.jobs.build import update_mart
from daymart.jobs.ingest import IngestResult, ingest
from daymart.jobs.serve import QualityResult, check_quality
from daymart.models.serving import get_todays_verdicts
from daymart.settings import DEFAULT_LIMITS, Limits
from daymart.sources.tables import BatchStats
from daymart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The result of each step of the morning job, and the published verdicts."""

    ingest: IngestResult
    recomputed: BatchStats
    quality: QualityResult
    verdicts: DataFrame


def refresh(
    warehouse: Warehouse,
    locations: DataFrame,
    payloads: DataFrame,
    as_of: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> RefreshResult:
    """Run the morning job end to end. A failed payload or blocked location does not affect others.

    Each step is idempotent and reads the previous step's stored output, so an interrupted job can
    be rerun safely. The mart is fully built on the first run and refreshed incrementally after
    that. Quality checks always scan the entire hourly table.
    """
    ingest_result = ingest(warehouse, payloads)
    mart_stats = update_mart(warehouse)
    quality_result = check_quality(warehouse, locations, warehouse.hourly.read(), as_of)
    mart = warehouse.mart.read(candidate_local_dates(as_of))
    verdicts = get_todays_verdicts(locations, mart, quality_result.gate, as_of, limits)
    return RefreshResult(
        ingest_result,
        mart_stats,
        quality_result,
        warehouse.publish("verdicts", verdicts, as_of),
    )

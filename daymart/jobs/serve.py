"""Run quality checks and serve user-facing outputs. The quality gate is always evaluated first."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

from daymart.models import quality, serving
from daymart.session import checkpoint
from daymart.settings import DEFAULT_LIMITS, Limits
from daymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityResult:
    """The published quality report and gate, and the count of locations failing a blocking check."""

    report: DataFrame
    gate: DataFrame
    refused_locations: int


def check_quality(
    warehouse: Warehouse, locations: DataFrame, hourly: DataFrame, as_of: datetime
) -> QualityResult:
    """Run all quality checks for every location, and publish the report and the gate."""
    check_results = quality.build_location_report(locations, hourly, as_of)
    report = warehouse.publish("quality_report", check_results, as_of)
    observation = Observation()
    observed_gate = quality.gate(report).observe(
        observation, count_if(~col("gate_open")).alias("closed")
    )
    gate = warehouse.publish("quality_gate", observed_gate, as_of)
    if blocked_count := observation.get["closed"]:
        log.warning("%d location(s) failed a blocking check", blocked_count)
    return QualityResult(report, gate, blocked_count)


def publish_brief(
    warehouse: Warehouse,
    locations: DataFrame,
    hourly: DataFrame,
    mart: DataFrame,
    as_of: datetime,
    target_dates: Sequence[date] | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the quality gate and publish the brief, omitting verdicts for locations that fail.

    The gate needs all hourly rows, but ``mart`` only needs to cover ``serving.get_brief_dates``.
    """
    gate = check_quality(warehouse, locations, hourly, as_of).gate
    brief = serving.brief(locations, mart, gate, as_of, target_dates, limits)
    return warehouse.publish("morning_brief", brief.drop("failed_checks"), as_of)


def answer_requests(
    warehouse: Warehouse,
    locations: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Serve each distinct ``location_name`` and ``target_date`` request from the stored tables.

    Nothing is rebuilt or published, and only the requested dates are read from the mart.
    """
    requests = checkpoint(requests.select("location_name", "target_date").distinct())
    days = [
        day for (day,) in requests.select("target_date").dropna().distinct().collect()
    ]
    requested_locations = locations.join(requests, "location_name", "left_semi")
    gate = quality.evaluate_location_gate(
        requested_locations, warehouse.hourly.read(), as_of
    )
    return serving.serve_requested_days(
        requests, warehouse.mart.read(days), gate, limits
    )


def answer_request(
    warehouse: Warehouse,
    locations: DataFrame,
    location_name: str,
    target_date: date,
    as_of: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Serve one location and date like ``answer_requests``, reading only that location's rows."""
    _, mart, gate = _read_location_inputs(
        warehouse, locations, location_name, [target_date], as_of
    )
    request = warehouse.spark.range(1).select(
        lit(location_name).alias("location_name"), lit(target_date).alias("target_date")
    )
    return serving.serve_requested_days(request, mart, gate, limits)


def get_location_brief(
    warehouse: Warehouse,
    locations: DataFrame,
    location_name: str,
    as_of: datetime,
    target_dates: Sequence[date] | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one location's brief with ``failed_checks``. Reads only its rows and writes nothing."""
    days = serving.get_brief_dates(as_of, target_dates)
    location, mart, gate = _read_location_inputs(
        warehouse, locations, location_name, days, as_of
    )
    return serving.brief(location, mart, gate, as_of, target_dates, limits)


def _read_location_inputs(
    warehouse: Warehouse,
    locations: DataFrame,
    location_name: str,
    days: Sequence[date],
    as_of: datetime,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a location's record, its mart rows for ``days``, and its quality gate result."""
    tables = (locations, warehouse.mart.read(days), warehouse.hourly.read())
    location, mart, hourly = (
        df.filter(col("location_name") == location_name) for df in tables
    )
    return location, mart, quality.evaluate_location_gate(location, hourly, as_of)

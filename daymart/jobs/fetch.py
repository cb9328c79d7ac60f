"""Fetch a forecast for every location, with retries, and persist the responses."""

from __future__ import annotations

import time
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, substring, when

from daymart.functions.clock import timestamp_ntz_lit, to_naive_utc
from daymart.models.payloads import delivery_error
from daymart.settings import MAX_MESSAGE_LENGTH, WEATHER_SOURCE
from daymart.sources.forecast_service import (
    MAX_ATTEMPTS,
    Transport,
    build_forecast_requests,
)
from daymart.sources.warehouse import Warehouse


def fetch_payloads(
    warehouse: Warehouse,
    locations: DataFrame,
    transport: Transport,
    as_of: datetime,
    source: str = WEATHER_SOURCE,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Fetch one payload per location, ready to ingest, with its ``attempts`` and ``error``.

    Failed requests are retried as a batch, so the retry delay occurs once per attempt and blocks no
    executor. Each attempt's responses are persisted under ``as_of``, so neither downstream steps
    nor a restart with the same ``as_of`` call the service again.
    """
    batch_id = f"{source}-{to_naive_utc(as_of):%Y%m%dT%H%M%S}"
    is_failed = delivery_error().isNotNull()
    pending = build_forecast_requests(locations)
    attempt_results = []
    for attempt in range(1, max_attempts + 1):
        attempt_path = f"fetches/{batch_id}/attempt-{attempt}"
        if attempt > 1 and not warehouse.holds(attempt_path):
            time.sleep(transport.retry_wait_seconds)
        responses = transport.send(pending.withColumn("attempt", lit(attempt)))
        attempt_results.append(warehouse.keep(attempt_path, responses))
        pending = (
            attempt_results[-1].filter(is_failed).select("location_name", "params")
        )
        if attempt == max_attempts or pending.isEmpty():
            break

    final_responses = reduce(DataFrame.unionByName, attempt_results).filter(
        ~is_failed | (col("attempt") == attempt)
    )
    error = when(is_failed, coalesce("transport_error", delivery_error()))
    return final_responses.select(
        concat_ws("-", lit(batch_id), md5("location_name")).alias("run_id"),
        lit(source).alias("source"),
        "location_name",
        timestamp_ntz_lit(as_of).alias("ingested_at"),
        "http_status",
        when(~is_failed, col("body")).alias("body"),
        col("attempt").alias("attempts"),
        substring(error, 1, MAX_MESSAGE_LENGTH).alias("error"),
    )

"""Build forecast service requests and send them through a live HTTP or replay transport."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, map_from_arrays

from daymart.operators.merge import top_n_per_key
from daymart.session import checkpoint, register_package_pickle_by_value

# Query parameters sent with every request, in addition to the location.
REQUEST_PARAMS = {
    "hourly": "temperature_2m,precipitation_probability,wind_speed_10m",
    "daily": (
        "temperature_2m_max,temperature_2m_min,precipitation_probability_max,wind_speed_10m_max"
    ),
    "forecast_days": "2",
}
TIMEOUT_SECONDS = 20
RETRY_WAIT_SECONDS = 30
MAX_ATTEMPTS = 4

RESPONSE_SCHEMA = """
    location_name string, params map<string, string>, attempt int,
    http_status int, body string, transport_error string
"""

HttpGet = Callable[[str, float], tuple[int, str]]


class Transport(Protocol):
    """Interface for executing a DataFrame of requests."""

    retry_wait_seconds: float

    def send(self, requests: DataFrame) -> DataFrame:
        """Return a ``RESPONSE_SCHEMA`` row per (``location_name``, ``params``, ``attempt``) row."""


def build_forecast_requests(
    locations: DataFrame, params: Mapping[str, str] = REQUEST_PARAMS
) -> DataFrame:
    """Build the query parameters for one request per location."""
    param_cols = {
        name: col(name).cast("string") for name in ("latitude", "longitude", "timezone")
    }
    param_cols |= {name: lit(value) for name, value in params.items()}
    query_params = map_from_arrays(lit(list(param_cols)), array(*param_cols.values()))
    return locations.select("location_name", query_params.alias("params"))


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. Raises only if no response is received."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpTransport:
    """Calls the live service from executors, with up to ``tasks * threads`` concurrent requests."""

    url: str
    timeout_seconds: float = TIMEOUT_SECONDS
    retry_wait_seconds: float = RETRY_WAIT_SECONDS
    tasks: int | None = None
    threads: int = 8
    get: HttpGet = http_get

    def send(self, requests: DataFrame) -> DataFrame:
        register_package_pickle_by_value()
        num_partitions = (
            self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        send_request = partial(_ask, self.get, self.url, self.timeout_seconds)
        repartitioned_df = requests.repartition(num_partitions, "location_name")
        return repartitioned_df.mapInPandas(
            partial(_fetch_batches, send_request, self.threads), RESPONSE_SCHEMA
        )


class ReplayTransport:
    """Replays a location's nth recorded run for its nth attempt, or simulates a timeout if none."""

    retry_wait_seconds = 0.0

    def __init__(
        self, payloads_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
    ) -> None:
        runs_df = payloads_df.dropDuplicates(["run_id"])
        ranked_df = top_n_per_key(
            runs_df,
            ["location_name"],
            ["ingested_at", "run_id"],
            max_attempts,
            rank="attempt",
        )
        self._answers = checkpoint(
            ranked_df.select("location_name", "attempt", "http_status", "body")
        )

    def send(self, requests: DataFrame) -> DataFrame:
        responses_df = requests.join(
            self._answers, ["location_name", "attempt"], "left"
        )
        return responses_df.withColumn("transport_error", lit(None).cast("string"))


def _fetch_batches(
    ask: Callable[[Mapping[str, str]], tuple],
    threads: int,
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    columns = ["http_status", "body", "transport_error"]
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            responses = list(pool.map(ask, batch["params"]))
            yield batch.join(
                pd.DataFrame(responses, batch.index, columns, dtype=object)
            )


def _ask(get: HttpGet, url: str, timeout: float, params: Mapping[str, str]) -> tuple:
    try:
        return *get(f"{url}?{urlencode(params)}", timeout), None
    except Exception as error:
        # Return any error as this request's result so it does not fail the rest of the batch.
        return None, None, f"{type(error).__name__}: {error}"

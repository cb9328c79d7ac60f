"""Tests for fetching and landing payloads, using a fake service with no network access."""

from __future__ import annotations

import io
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from daymart.jobs.fetch import fetch_payloads
from daymart.jobs.ingest import ingest
from daymart.session import get_shared_dir
from daymart.sources import forecast_service
from daymart.sources.forecast_service import HttpTransport
from daymart.sources.landing import read_landing, with_run_metadata, write_landing
from tests.building import NOW, TODAY, body, payload, payloads, places
from tests.comparing import collect_sorted_rows


@pytest.fixture
def service(tmp_path):
    """Provide a fake transport that selects its response by time zone and logs every request."""
    log_dir = tmp_path / "requests"
    forecast_body = body()
    log_dir.mkdir()

    def fake_get(url: str, timeout: float) -> tuple[int, str]:
        params = dict(parse_qsl(urlsplit(url).query))
        log = log_dir / params["timezone"].replace("/", "-")
        with log.open("a") as log_file:
            print(json.dumps({**params, "timeout": timeout}), file=log_file)
        if params["timezone"] == "Asia/Tokyo":
            raise TimeoutError("timed out " * 100)
        is_busy = (
            params["timezone"] == "Europe/Berlin"
            and len(log.read_text().splitlines()) < 3
        )
        return (503, "busy") if is_busy else (200, forecast_body)

    def read_requests() -> list[dict]:
        return [
            json.loads(line) for log in sorted(log_dir.iterdir()) for line in log.open()
        ]

    transport = HttpTransport("https://example.invalid", get=fake_get)
    return SimpleNamespace(transport=transport, requests=read_requests)


def test_fetch_retries_and_persists_responses_for_ingest(
    spark, warehouse, service, monkeypatch
):
    sleep_calls = []
    monkeypatch.setattr(
        "daymart.jobs.fetch.time", SimpleNamespace(sleep=sleep_calls.append)
    )
    locations_df = places(spark, Quick="UTC", Busy="Europe/Berlin", Down="Asia/Tokyo")
    for _ in range(2):
        fetched_df = fetch_payloads(warehouse, locations_df, service.transport, NOW)

    assert collect_sorted_rows(
        fetched_df, "location_name", "attempts", "http_status", "body"
    ) == [
        ("Busy", 3, 200, body()),
        ("Down", 4, None, None),
        ("Quick", 1, 200, body()),
    ]
    error = fetched_df.filter("location_name = 'Down'").first().error
    assert error.startswith("TimeoutError") and len(error) == 500
    result = ingest(warehouse, fetched_df)
    assert (result.merged.rows, result.failed_runs) == (96, 1)
    assert sleep_calls == [30, 30, 30]
    assert len(service.requests()) == 8
    assert service.requests()[-1] == {
        "latitude": "1.0",
        "longitude": "2.0",
        "timezone": "UTC",
        "timeout": 20,
        **forecast_service.REQUEST_PARAMS,
    }


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "slow down", {}, io.BytesIO("später".encode()))

    monkeypatch.setattr(forecast_service, "urlopen", raise_http_error)
    assert forecast_service.http_get("https://example.invalid", 1) == (429, "später")


def test_landing_round_trips_payloads_with_special_characters_in_names(spark, tmp_path):
    bodies = {
        "plain": "{}",
        "_hidden": "",
        ".hidden": "{\r\n°}\n",
        "a/b c+%*?": "x",
        "": "予",
    }
    landing_dir = str(tmp_path / "landing zone")
    rows = [payload(run_id, text, source=".a/b") for run_id, text in bodies.items()]
    for _ in range(2):
        write_landing(payloads(spark, *rows), landing_dir)
    assert len(
        [path for path in Path(landing_dir).rglob("*") if path.is_file()]
    ) == len(bodies)
    assert collect_sorted_rows(read_landing(spark, landing_dir)) == sorted(
        (".a/b", TODAY, run_id, text) for run_id, text in bodies.items()
    )


def test_landing_round_trips_long_run_ids(spark, tmp_path):
    run_ids = ["予" * 28, "予" * 200, "予" * 200 + "x", "/" * 300]
    runs_df = payloads(spark, *[payload(run_id, run_id) for run_id in run_ids])
    write_landing(runs_df, str(tmp_path))
    assert (tmp_path / "weather" / str(TODAY) / f"{run_ids[0]}.json").exists()
    result_df = with_run_metadata(read_landing(spark, str(tmp_path)), runs_df)
    expected = [(run_id, run_id, "Ash") for run_id in sorted(run_ids)]
    assert collect_sorted_rows(result_df, "run_id", "body", "location_name") == expected


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

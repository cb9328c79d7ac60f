"""Test the CLI end to end, from an empty warehouse to the printed brief."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from daymart import cli
from tests.building import DAY, MIDNIGHT, make_arrow_table, body, hour, payload


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Return a CLI runner for one location with a valid payload and an old invalid hourly row."""
    tables = {
        "locations": [("Ash", 1.0, 2.0, "UTC", None)],
        "user_profiles": [],
        "forecast_payloads": [payload("run-1", body())],
        "raw_weather_hourly": [hour(MIDNIGHT - DAY, rain=255)],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    option_values = {
        "--data": str(tmp_path),
        "--warehouse": str(tmp_path / "warehouse"),
        "--as-of": "2025-10-28T07:30+01:00",
    }

    def run_command(command: str) -> tuple[int, str]:
        argv = [
            f"{arg}={option_values[arg]}" if arg in option_values else arg
            for arg in command.split()
        ]
        return cli.main(argv), capsys.readouterr().out

    return run_command


def test_invalid_historical_row_blocks_brief_until_quarantined(run):
    brief_command = "brief --data --warehouse --as-of --location Ash"
    assert run("adopt --data --warehouse")[0] == 0
    assert run("refresh --data --warehouse --as-of")[0] == cli.EXIT_CHECKS_FAILED
    exit_code, output = run(brief_command)
    assert exit_code == cli.EXIT_CHECKS_FAILED and "bike" not in output
    assert "a blocking check failed (value_ranges)" in output
    exit_code, output = run("inspect --data --warehouse --expect-rows 49")
    assert (
        exit_code == cli.EXIT_CHECKS_FAILED
        and "rain_range" in output
        and "missing_hours: 23" in output
    )

    assert run("repair --warehouse") == (0, "1 row(s) moved into quarantine\n")
    exit_code, output = run(brief_command)
    assert exit_code == 0
    assert output.splitlines()[:4] == [
        "Ash — Tuesday 28 October 2025",
        "  15.0–15.0°C, peak rain chance 10%, max wind 5.0 km/h",
        "  YES  bike to work?          10% rain, wind 5.0 km/h",
        "  YES  run outside?           15.0°C, 10% rain",
    ]


def test_streamed_payloads_can_be_backfilled_and_replayed(run):
    assert run("create --warehouse --buckets 2")[0] == 0
    assert run("follow ingest --data --warehouse")[0] == 0
    assert run("backfill 2025-10-28 2025-10-28 --warehouse") == (
        0,
        "24 hourly row(s) backfilled\n",
    )
    assert run("replay --warehouse")[0] == 0
    assert run("check --data --warehouse --as-of")[0] == 0


def test_refresh_steps_can_run_individually(run):
    for command in (
        "ingest --data --warehouse",
        "resume --data --warehouse",
        "build --warehouse",
    ):
        assert run(command)[0] == 0
    assert run("brief --data --warehouse --as-of")[0] == 0
    assert run("audit --data") == (0, "loading is idempotent\n")


def test_invalid_calendar_event_returns_failure_exit_code(run, tmp_path):
    event = "BEGIN:VEVENT\nUID:made up, with no start\nEND:VEVENT"
    (tmp_path / "7.ics").write_text(f"BEGIN:VCALENDAR\n{event}\nEND:VCALENDAR\n")
    exit_code, _ = run(
        f"calendars 2025-10-01 2025-10-31 --data --warehouse --folder {tmp_path}"
    )
    assert exit_code == cli.EXIT_CHECKS_FAILED


def test_checks_fail_without_raising_before_initial_load(run):
    exit_code, output = run("check --data --warehouse --as-of")
    assert exit_code == cli.EXIT_CHECKS_FAILED and "no data at all" in output


def test_named_queries_can_be_listed_and_run(run, tmp_path):
    assert "out_of_range_rows" in run("list")[1]
    assert "rain_range" in run("query out_of_range_rows --data")[1]
    run(f"query stage_hourly --data --output {tmp_path}/staged")
    assert pq.read_table(tmp_path / "staged").num_rows == 1
    with pytest.raises(SystemExit, match="takes no as_of"):
        run("query out_of_range_rows --data --as-of")

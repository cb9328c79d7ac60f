"""Tests for writing run events and deriving the run ledger from them."""

from __future__ import annotations

from datetime import datetime

import pytest

from daymart.jobs.bookkeeping import (
    close_runs,
    open_runs,
    running,
    read_ledger,
    with_outcome,
)
from daymart.models.ledger import get_current_run_states
from tests.building import HOUR, NOW, Stopped, make_df
from tests.comparing import collect_sorted_rows


def test_run_state_uses_latest_open_event_and_latest_subsequent_close_event(spark):
    histories = {
        "closed": [(0, "running"), (1, "success")],
        "closed at once": [(0, "running"), (0, "success")],
        "closed twice": [(0, "running"), (1, "failed"), (2, "success")],
        "hung": [(0, "running"), (1, "paused")],
        "never opened": [(1, "success")],
        "reopened": [(0, "running"), (1, "failed"), (2, "running")],
        "tie": [(0, "running"), (1, "success"), (1, "failed")],
    }
    events = [
        (run_id, "weather", NOW + n * HOUR, status, n, None)
        for run_id, history in histories.items()
        for n, status in history
    ]
    ledger_df = get_current_run_states(make_df(spark, "run_events", events * 2))
    assert collect_sorted_rows(ledger_df, "run_id", "status", "rows_written") == [
        ("closed", "success", 1),
        ("closed at once", "success", 0),
        ("closed twice", "success", 2),
        ("hung", "running", None),
        ("reopened", "running", None),
        ("tie", "failed", 1),
    ]


@pytest.fixture
def run(spark):
    return make_df(spark, "run_id string, source string", [("run", "weather")])


def test_exception_marks_run_as_failed(warehouse, run):
    with pytest.raises(Stopped), running(warehouse, run):
        raise Stopped("x" * 1000)
    [entry] = read_ledger(warehouse).collect()
    assert (entry.status, entry.rows_written, len(entry.message)) == ("failed", 0, 500)


def test_run_can_be_retried_despite_clock_skew(spark, warehouse, run):
    future_time = datetime(2999, 1, 1)
    previous_events = [
        ("run", "weather", future_time, status, 0, None)
        for status in ("running", "failed")
    ]
    warehouse.run_events.append(make_df(spark, "run_events", previous_events))
    open_runs(warehouse, run)
    close_runs(warehouse, with_outcome(run, "success", 48))
    assert collect_sorted_rows(read_ledger(warehouse), "status", "rows_written") == [
        ("success", 48)
    ]

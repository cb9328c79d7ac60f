"""Test gap detection, interpolation and temperature anomaly detection with worked examples."""

from __future__ import annotations

from daymart.models import continuity
from daymart.models.daily import daily_conditions
from tests.building import DAY, HOUR, MIDNIGHT, make_hourly_rows, hour, hourly
from tests.comparing import collect_sorted_rows


def test_gap_detection_counts_fully_missing_days(spark):
    rows = [hour(MIDNIGHT + n * HOUR) for n in (21, 23, 48)] + [
        hour(MIDNIGHT + 22 * HOUR, 999.0)
    ]
    assert collect_sorted_rows(
        continuity.find_missing_hour_gaps(hourly(spark, rows))
    ) == [
        ("Ash", MIDNIGHT + 22 * HOUR, MIDNIGHT + 22 * HOUR, 1, 0),
        ("Ash", MIDNIGHT + 24 * HOUR, MIDNIGHT + 47 * HOUR, 24, 1),
    ]


def test_interpolates_only_gaps_up_to_three_hours(spark):
    rows = [
        hour(MIDNIGHT + n * HOUR, value)
        for n, value in [(22, 0.0), (26, -0.1), (31, 5.0)]
    ]
    series = collect_sorted_rows(
        continuity.interpolate_temperatures(hourly(spark, rows))
    )
    assert [row[2:] for row in series] == [
        (0.0, "stored"),
        *[(value, "filled") for value in (-0.03, -0.05, -0.08)],
        (-0.1, "stored"),
        *[(None, "missing")] * 4,
        (5.0, "stored"),
    ]


def test_multi_year_gap_produces_one_row_per_hour(spark):
    hourly_df = hourly(spark, [hour(MIDNIGHT - 1024 * DAY), hour(MIDNIGHT)])
    timestamps = collect_sorted_rows(
        continuity.interpolate_temperatures(hourly_df), "valid_at"
    )
    assert len(timestamps) == len(set(timestamps)) == 1024 * 24 + 1


def test_flags_day_reported_in_fahrenheit_as_anomaly(spark):
    daily_means = [10.0, 11.0, 9.0, 12.0, 8.0, 20.0, 50.0]
    rows_by_day = [
        make_hourly_rows(MIDNIGHT + n * DAY, temperature=mean)
        for n, mean in enumerate(daily_means)
    ]
    result_df = continuity.detect_temperature_anomalies(
        daily_conditions(hourly(spark, sum(rows_by_day, [])))
    )
    assert [row[3:] for row in collect_sorted_rows(result_df)[-3:]] == [
        (4, None, None, False),
        (5, 10.0, 10.0, False),
        (6, 10.0, 40.0, True),
    ]

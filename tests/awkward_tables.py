"""A full set of small synthetic input tables covering the edge cases their schemas allow.

They include frequent ties, boundary and out-of-range values, timestamps off the hour and around DST
transitions, names differing only in case or whitespace, and a hot location with a third of all rows.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import DAY, HOUR, NOW, make_arrow_table

MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)

LOCATIONS = [
    ("Hot", 52.50, 13.40, "Europe/Berlin", "A"),
    ("hot", 52.50, 13.40, "Europe/London", "A"),
    ("Hot ", 52.70, 13.40, "Europe/Berlin", "A"),
    ("all", 52.90, 13.40, "Asia/Kathmandu", "B"),
    ("", -16.80, 179.95, "Pacific/Kiritimati", None),
    ("西/東, l'île", -16.80, -179.95, "Pacific/Pago_Pago", "B"),
    ("Pole 😀", 90.0, 10.0, "Australia/Lord_Howe", "unpriced"),
    ("Pole ￮", 89.9, -170.0, "UTC", "B"),
    ("Sound", 52.55, 13.45, "Europe/Berlin", "A"),
    ("Sound too", 52.55, 13.45, "America/St_Johns", "B"),
    ("No data", 52.56, 13.46, "UTC", "A"),
]
EDGE_CASE_LOCATIONS = ["Hot"] * 4 + [name for name, *_ in LOCATIONS[1:8]] + ["Unlisted"]
VALID_LOCATIONS = ["Sound", "Sound too"]
TEMPERATURES = [
    4.0,
    30.0,
    3.95,
    30.05,
    -0.04,
    12.345678,
    27.55,
    60.0,
    -60.0,
    60.1,
    999.0,
    None,
]
RAIN_PROBABILITIES = [0, 20, 39, 40, 41, 100, 101, -1, None]
WIND_SPEEDS = [0.0, 35.0, 35.04, 35.05, 0.25, -0.04, -99.0, 12345678.9, None]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    tables = {
        "locations": LOCATIONS,
        "source_registry": [(name, "batch", 8, 24) for name in ("weather", "idle", "")],
        "user_profiles": list(_generate_profiles(rng)),
        "raw_weather_hourly": _shuffle_with_duplicates(rng, _hours(rng, 1), [0, 1, 6])
        + list(_generate_valid_hourly_rows()),
        "forecast_versions": _shuffle_with_duplicates(rng, _hours(rng, 4), [0, 1, 6]),
        "forecast_payloads": _shuffle_with_duplicates(
            rng, _generate_payloads(rng), [0]
        ),
        "run_events": _shuffle_with_duplicates(
            rng, _generate_run_events(rng), [0, 2, 3]
        ),
        "air_quality_readings": _shuffle_with_duplicates(
            rng, _generate_air_readings(rng), [0, 1, 2, 5]
        ),
        "power_prices": _shuffle_with_duplicates(rng, _generate_prices(rng), [0, 1, 3]),
        "calendar_entries": _shuffle_with_duplicates(rng, _entries(rng), [0, 7]),
        "transit_updates": _shuffle_with_duplicates(
            rng, _generate_transit_updates(rng), [0]
        ),
        "ride_log": _shuffle_with_duplicates(rng, _generate_rides(rng), [0, 1, 4]),
        "transit_timetable": _shuffle_with_duplicates(
            rng, _generate_timetable(rng), [0, 1]
        ),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _shuffle_with_duplicates(
    rng: random.Random, rows: Iterator[tuple], key_indices: Sequence[int]
) -> list:
    """Deduplicate rows on the key columns, then add exact duplicates and shuffle."""
    unique_rows = list(
        {tuple(row[i] for i in key_indices): row for row in rows}.values()
    )
    all_rows = (
        unique_rows
        + rng.choices(unique_rows, k=len(unique_rows) // 20)
        + unique_rows[:1] * 50
    )
    return rng.sample(all_rows, len(all_rows))


def _day(rng: random.Random, first_day: int = 19, last_day: int = 29) -> datetime:
    return datetime(2025, 10, rng.randint(first_day, last_day))


def _generate_measurements(rng: random.Random, base_temperature: float) -> tuple:
    typical = (
        round(base_temperature + rng.choice([0, 0, 0.1]), 1),
        rng.choice([10, 10, 35]),
        12.5,
    )
    edge_cases = map(rng.choice, (TEMPERATURES, RAIN_PROBABILITIES, WIND_SPEEDS))
    return tuple(
        edge_case if rng.random() < 0.15 else value
        for value, edge_case in zip(typical, edge_cases)
    )


def _hours(rng: random.Random, scale_factor: int) -> Iterator[tuple]:
    for run in range(110 * scale_factor):
        location = rng.choice(EDGE_CASE_LOCATIONS)
        start = _day(rng) if run % 9 else _day(rng, 4, 5)
        ingested_at = start + rng.choice([-30, -18, -6, 5, 6, 6.5, 30]) * HOUR
        ingested_at += rng.choice([0, 0, 1]) * MICROSECOND
        base_temperature = rng.choice([-3.0, 4.0, 14.0, 14.1, 30.0])
        for hour_offset in rng.sample(
            range(24), rng.choice([1, 12, 19, 20, 22, 24, 24, 24])
        ):
            valid_at = start + hour_offset * HOUR + (rng.random() < 0.03) * 30 * MINUTE
            yield (
                location,
                valid_at,
                *_generate_measurements(rng, base_temperature),
                ingested_at,
                f"run-{run}",
            )


def _generate_valid_hourly_rows() -> Iterator[tuple]:
    for location in VALID_LOCATIONS:
        for hour_offset in range(50):
            wind = None if location == "Sound" else 36.0
            yield (
                location,
                datetime(2025, 10, 27) + hour_offset * HOUR,
                2.25,
                None,
                wind,
                NOW,
                "sound",
            )


def _generate_payloads(rng: random.Random) -> Iterator[tuple]:
    for run in range(90):
        start = _day(rng, 24, 28)
        times = [
            f"{start + n * HOUR:%Y-%m-%dT%H:%M}" for n in range(rng.choice([0, 5, 30]))
        ]
        columns = zip(
            *[_generate_measurements(rng, 50.0) for _ in range(rng.choice([3, 30, 32]))]
        )
        field_names = ["temperature_2m", "precipitation_probability"]
        field_names.append(
            rng.choice(["wind_speed_10m", "wind_speed_10m", "windspeed_10m"])
        )
        series = {"time": times, **dict(zip(field_names, map(list, columns)))}
        bad_value = rng.choice(
            [None] * 4 + [float("nan"), 2.5, 3e10, "NaN", "7", True, [1]]
        )
        series[rng.choice(field_names)][1] = bad_value
        unit = rng.choice(["°C", "°F", 5])
        document = {
            "latitude": rng.choice([1.5, 2, "3", None, float("nan")]),
            "timezone": rng.choice(["UTC", 4, {"name": "UTC"}]),
            "hourly_units": rng.choice([{"temperature_2m": unit}] * 3 + [None, 7]),
            "hourly": rng.choice(
                [series] * 8 + [None, [], json.dumps(series), {"time": "noon"}]
            ),
            "daily": {
                "time": [
                    f"{start:%Y-%m-%d}",
                    "2025-02-30",
                    f"{start:%Y-%m-%d}",
                    "2025-11-01",
                    5,
                ],
                "temperature_2m_max": [50.1, 1, 2, rng.choice([None, "3", 4])],
                "wind_speed_10m_max": rng.choice([[12.5], [float("nan")], "calm"]),
            },
        }
        text = json.dumps(
            document, indent=rng.choice([None, 1]), ensure_ascii=run % 2 == 0
        )
        text = rng.choice(
            [text] * 12 + [None, "", "{}", f"[{text}]", text[:-1], f"{text} x"]
        )
        status = rng.choice([200] * 9 + [None, 500])
        ingested_at = start + rng.choice([-6, 6]) * HOUR
        run_id = rng.choice(["run-{}", "_a/b {}", ".é+%{}", "*[{}]:="]).format(run)
        source = rng.choice(["weather", "a/b=c", ""])
        yield (
            run_id,
            source,
            rng.choice(EDGE_CASE_LOCATIONS),
            ingested_at,
            status,
            text,
        )


def _generate_run_events(rng: random.Random) -> Iterator[tuple]:
    messages = [
        None,
        "",
        "code 503 at 12\nline 2",
        "code 404 at 7",
        "😀" * 600,
        "\n",
        "٣ a\r\nb",
    ]
    for run in range(300):
        source = rng.choice(["weather", "weather", "Weather", ""])
        start = _day(rng, 26, 29) + rng.choice([-61, -31, -1, 29, 388, 600]) * MINUTE
        for _ in range(rng.randint(1, 4)):
            event_at = (
                start
                + rng.choice([0, 0, 1, 120, 500]) * SECOND
                + rng.choice([0, 0, 1]) * MICROSECOND
            )
            status = rng.choice(["running", "running", "success", "failed", "FAILED"])
            rows_written = rng.choice([None, 0, 24, 2**31 - 1])
            yield (
                f"run-{run}",
                source,
                event_at,
                status,
                rows_written,
                rng.choice(messages),
            )


def _generate_profiles(rng: random.Random) -> Iterator[tuple]:
    options = [
        [None, 49],
        [None, 0.0, 35.0],
        [None, -5, 20, 2**31 - 1],
        [None, 40.0],
        [None, 2.0],
    ]
    for user_id in range(-2, 30):
        percent = rng.choice([None, -1, 0, 28, 100, 2**31 - 1])
        yield (
            user_id,
            rng.choice(EDGE_CASE_LOCATIONS + VALID_LOCATIONS * 2),
            *map(rng.choice, options),
            percent,
        )


def _generate_air_readings(rng: random.Random) -> Iterator[tuple]:
    for _ in range(2500):
        measured_at = (
            _day(rng, 26, 28)
            + rng.randint(-4, 20) * 30 * MINUTE
            + rng.choice([0, 0, 1]) * MICROSECOND
        )
        ingested_at = measured_at + rng.choice([-100, 1, 30]) * HOUR
        aqi = rng.choice([None, -1, 0, 50, 100, 101, 500, 501])
        station_id = rng.choice([-(2**63), 1, 2, 3])
        pollutant = rng.choice(["pm25", "pm25", "PM25"])
        yield (
            station_id,
            pollutant,
            measured_at,
            rng.choice(EDGE_CASE_LOCATIONS + VALID_LOCATIONS),
            aqi,
            ingested_at,
        )


def _generate_prices(rng: random.Random) -> Iterator[tuple]:
    for _ in range(500):
        valid_at = (
            _day(rng, 25, 27)
            + rng.randrange(24) * HOUR
            + (rng.random() < 0.1) * 30 * MINUTE
        )
        price = rng.choice(
            [None, *map(Decimal, ["-0.01", "5", "5", "5.01", "9999999.99"])]
        )
        yield (rng.choice("AB"), valid_at, price, _day(rng))


def _entries(rng: random.Random) -> Iterator[tuple]:
    for _ in range(400):
        yield (
            rng.randrange(300),
            rng.choice([0, rng.randrange(35)]),
            rng.choice([None, "", "Choir; bring notes,\nall \\n of them"]),
            _day(rng, 25, 27) + rng.choice([0, 1, 1.5, 12, 22, 23]) * HOUR,
            rng.random() < 0.1,
            rng.choice([None, "confirmed", "cancelled", "Cancelled"]),
            rng.choice([None, -5, 0, 90, 3000]),
            _day(rng),
        )


def _generate_transit_updates(rng: random.Random) -> Iterator[tuple]:
    for update_id in range(500):
        feed_at = _day(rng, 25, 26) + rng.choice([-10, -1, 0, 10, 90]) * MINUTE
        lag = (
            rng.choice([-600, 0, 10, 10, 2000]) * MINUTE
            + rng.choice([0, 0, 1]) * MICROSECOND
        )
        choices = [None, 1, 2, 3], [None, "S1", "S2"], [None, -30, 300, 301, 2**31 - 1]
        stops = [tuple(map(rng.choice, choices)) for _ in range(rng.randrange(4))]
        route = rng.choice([None, "", "7a", "7A"])
        trip_id = rng.randrange(120)
        stop_updates = rng.choice([stops] * 9 + [None, [None, *stops]])
        yield (
            update_id,
            rng.choice(EDGE_CASE_LOCATIONS),
            route,
            trip_id,
            feed_at,
            feed_at + lag,
            stop_updates,
        )


def _generate_timetable(rng: random.Random) -> Iterator[tuple]:
    for _ in range(400):
        scheduled_at = rng.choice(
            [None, *[NOW + minutes * MINUTE for minutes in (0, 0, 1, 5, 9)]]
        )
        trip_id = rng.randrange(130)
        stop_sequence = rng.randrange(5)
        route = rng.choice([None, "7a"])
        yield (
            trip_id,
            stop_sequence,
            rng.choice(EDGE_CASE_LOCATIONS),
            route,
            rng.randrange(9),
            scheduled_at,
        )


def _generate_rides(rng: random.Random) -> Iterator[tuple]:
    flag_values = [True, True, False, False, None]
    for _ in range(600):
        day = date(2025, 10, 18) + rng.randrange(12) * DAY
        yield (
            rng.randrange(-2, 33),
            day,
            rng.choice(flag_values),
            rng.choice(flag_values),
            _day(rng),
        )

"""Test transit routing on a small hand-built network and against brute force on a random one."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

from daymart.models import journeys, transit
from tests.building import MIDNIGHT, TODAY, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows

MINUTE = timedelta(minutes=1)
WALK_TIMES_TYPE = "map<bigint, int>"
SEARCHES_SCHEMA = f"entry_id bigint, starts_at timestamp_ntz, from_home {WALK_TIMES_TYPE}, to_entry {WALK_TIMES_TYPE}"
STOP_TIMES_SCHEMA = """
    trip_id long, stop_sequence int, route_name string, station_id long, expected_at timestamp_ntz
"""
APPOINTMENTS_SCHEMA = """
    user_id bigint, entry_id bigint, bike_answer boolean, local_date date, location_name string,
    timezone string, starts_at timestamp_ntz, travel_minutes int
"""
HOME, HUB, WORK = 1, 2, 3


def minute(number: int) -> datetime:
    return MIDNIGHT + number * MINUTE


def brute_force_latest_departure(
    legs: list[tuple], starts_at: datetime, from_home: dict, to_entry: dict
):
    """Relax all legs, with no time horizon, until no station's latest departure improves."""
    latest_departure = {
        station: starts_at - walk_minutes * MINUTE
        for station, walk_minutes in to_entry.items()
    }
    arrival_deadline = dict(latest_departure)
    previous_state = None
    while previous_state != (
        previous_state := (dict(latest_departure), dict(arrival_deadline))
    ):
        for origin, departs_at, destination, arrives_at in legs:
            if arrives_at <= arrival_deadline.get(destination, datetime.min):
                latest_departure[origin] = max(
                    latest_departure.get(origin, datetime.min), departs_at
                )
                arrival_deadline[origin] = max(
                    arrival_deadline.get(origin, datetime.min),
                    departs_at - journeys.TRANSFER_TIME,
                )
    candidates = [
        latest_departure[station] - walk_minutes * MINUTE
        for station, walk_minutes in from_home.items()
        if station in latest_departure
    ]
    return max(candidates, default=None)


def test_latest_journeys_match_unbounded_brute_force_search(spark):
    rng = random.Random(5)
    routes = [rng.choices(range(24), k=rng.randint(1, 5)) for _ in range(16)]
    trips = []
    for trip_id in range(200):
        offset_minutes, stop_times = (
            rng.choice([0, 0, 0, -1440, -20_000]) + rng.randrange(-120, 150),
            [],
        )
        for sequence, station in enumerate(rng.choice(routes)):
            offset_minutes += rng.choice([0, 2, 5, 40])
            stop_times.append((trip_id, sequence, "1", station, minute(offset_minutes)))
        trips.append(stop_times)
    legs = [
        (*from_stop[-2:], *to_stop[-2:])
        for stop_times in trips
        for from_stop, to_stop in combinations(stop_times, 2)
    ]

    def random_walk_times() -> dict[int, int]:
        return {
            rng.randrange(25): rng.choice([0, 1, 5, 90])
            for _ in range(rng.randint(1, 3))
        }

    deadlines = list(map(minute, [-60, 30, 145, 9000]))
    searches = [
        (n, rng.choice(deadlines), random_walk_times(), random_walk_times())
        for n in range(300)
    ]
    expected = [
        (n, leave_at)
        for n, *search in searches
        if (leave_at := brute_force_latest_departure(legs, *search))
    ]
    timetable_df = make_df(spark, STOP_TIMES_SCHEMA, sum(trips, []))
    actual = journeys.find_latest_journeys(
        make_df(spark, SEARCHES_SCHEMA, searches), timetable_df
    )
    assert_same_rows(actual.select("entry_id", "leave_at"), expected)
    actual = actual.collect()
    assert all(
        journey.departs_at <= journey.arrives_at <= searches[journey.entry_id][1]
        for journey in actual
    )
    assert {0, 1, 2, 3} <= {len(journey.legs) for journey in actual} and len(
        actual
    ) < len(searches)
    assert min(journey.leave_at for journey in actual) < minute(-19_000)


def test_delay_causing_missed_transfer_requires_earlier_departure(spark):
    timetable = [
        *[
            (1, n, "Ash", "U1", station, minute(offset))
            for n, station, offset in [(1, HOME, 460), (2, HUB, 470)]
        ],
        *[
            (2, n, "Ash", "U1", station, minute(offset))
            for n, station, offset in [(1, HOME, 490), (2, HUB, 500)]
        ],
        *[
            (3, n, "Ash", None, station, minute(offset))
            for n, station, offset in [(1, HUB, 505), (2, WORK, 530)]
        ],
    ]
    transit_updates = [
        (1, "Ash", "U1", 2, minute(480), minute(480), [(1, "Home", 0)]),
        (
            2,
            "Ash",
            "U1",
            2,
            minute(485),
            minute(485),
            [(1, "Home", 240), (2, "Hub", None)],
        ),
    ]
    bike_answers = [False, False, False, True, None, False, False]
    appointments = [
        (
            n,
            n,
            answer,
            TODAY,
            "Ash",
            "Europe/Berlin",
            minute(1200 if n == 6 else 540),
            None,
        )
        for n, answer in enumerate(bike_answers)
    ]
    appointment_stations = [
        (0, WORK, None),
        (1, WORK, 11),
        (3, WORK, 10),
        (5, HOME, -1),
        (6, WORK, 0),
    ]
    departures_df = journeys.compute_transit_departure_times(
        make_df(spark, APPOINTMENTS_SCHEMA, appointments),
        make_df(spark, "home_stations", [(n, HOME, 5) for n in range(7)] * 2),
        make_df(spark, "appointment_stations", appointment_stations),
        transit.live_timetable(
            make_df(spark, "transit_timetable", timetable),
            make_df(spark, "transit_updates", transit_updates),
        ),
    )
    two_leg_itinerary = "U1 from 1 to 2, then ? from 2 to 3"
    columns = (
        "user_id",
        "plan",
        "leave_by_local",
        "arrives_at_local",
        "transfers",
        "itinerary",
    )
    assert collect_sorted_rows(departures_df, *columns) == [
        (0, "transit", minute(515), minute(600), 1, two_leg_itinerary),
        (1, "no_connection", minute(560), None, None, None),
        (2, "no_stations", minute(560), None, None, None),
        (5, "walk", minute(585), minute(600), None, None),
        (6, "transit", minute(515), minute(590), 1, two_leg_itinerary),
    ]

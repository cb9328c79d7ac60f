"""Test calendar export ingestion and recurrence expansion. All appointments are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from dateutil.rrule import rrulestr
from pyspark.sql.functions import col, lit

from daymart.functions.recurrence import parse_rule, expand_rule_dates
from daymart.jobs.bookkeeping import read_ledger
from daymart.jobs.calendars import (
    EXPORT_ARCHIVE,
    expand_calendars,
    load_exports,
    read_calendar_events,
)
from daymart.sources.calendar_export import parse_exports, read_export_files
from daymart.sources.warehouse import Warehouse
from tests.building import DAY, NOW, make_df, places
from tests.comparing import collect_sorted_rows

RECURRENCE_RULES = [
    "FREQ=DAILY",
    "FREQ=DAILY;INTERVAL=10;COUNT=70",
    "FREQ=DAILY;BYDAY=SA,SU;BYMONTH=1,12",
    "FREQ=WEEKLY",
    "FREQ=WEEKLY;COUNT=1",
    "FREQ=WEEKLY;INTERVAL=2;BYDAY=TU,SU;WKST=MO",
    "FREQ=WEEKLY;INTERVAL=2;BYDAY=TU,SU;WKST=SU;COUNT=99",
    "FREQ=MONTHLY",
    "FREQ=MONTHLY;INTERVAL=5;BYMONTHDAY=1,-1,30",
    "FREQ=MONTHLY;BYDAY=+2WE,-1FR;COUNT=45",
    "FREQ=MONTHLY;BYDAY=FR;BYMONTHDAY=13",
    "FREQ=MONTHLY;BYDAY=MO,TU,WE,TH,FR;BYSETPOS=2,-1",
    "FREQ=YEARLY",
    "FREQ=YEARLY;INTERVAL=2;BYMONTH=3,10",
    "FREQ=YEARLY;BYMONTH=11;BYDAY=4TH",
    "FREQ=YEARLY;BYDAY=20MO,-2SU",
    "FREQ=YEARLY;BYYEARDAY=1,100,-1",
]
START_TIMES = [
    datetime(2024, 2, 29),
    datetime(2025, 1, 31),
    datetime(2025, 11, 9),
    datetime(2031, 1, 1),
]


def test_recurrence_expansion_matches_dateutil(spark):
    range_start = datetime(2025, 10, 1)
    range_end = datetime(2028, 3, 31)
    expected = {}
    for rule_text in RECURRENCE_RULES:
        for start_time in START_TIMES:
            first_occurrence = rrulestr(rule_text, dtstart=start_time)[0]
            occurrences = rrulestr(rule_text, dtstart=first_occurrence).between(
                range_start, range_end, inc=True
            )
            expected[rule_text, first_occurrence.date()] = [
                occurrence.date() for occurrence in occurrences
            ]
    series_df = make_df(spark, "text string, start date", expected)
    series_df = series_df.withColumn("rule", parse_rule(col("text")))
    occurrences = expand_rule_dates(
        col("rule"), col("start"), lit(range_start.date()), lit(range_end.date())
    )
    assert {
        row[:2]: row[2]
        for row in series_df.select("text", "start", occurrences).collect()
    } == expected


ICS_EXPORT = """\
BEGIN:VCALENDAR
BEGIN:VTIMEZONE
DTSTART:19700101T000000
END:VTIMEZONE
BEGIN:VEVENT
UID:choir
SEQUENCE:1
DTSTART;TZID=Europe/Berlin:20251013T090000
RRULE:FREQ=WEEKLY;UNTIL=20251117T080000Z
EXDATE;TZID=Europe/Berlin:20251013T090000
EXDATE;VALUE=DATE:20251103
RDATE:20251122T120000Z
BEGIN:VALARM
SUMMARY:Reminder
END:VALARM
SUMMARY;ALTREP="cid:a":Choir\\; altos\\, bas
 ses\\nC:\\\\notes
END:VEVENT
BEGIN:VEVENT
UID:choir
SEQUENCE:0
DTSTART:20251001T090000Z
END:VEVENT
BEGIN:VEVENT
UID:choir
RECURRENCE-ID:20251110T080000Z
DTSTART;TZID="Europe/Berlin":20251111T100000
STATUS:TENTATIVE
END:VEVENT
BEGIN:VEVENT
UID:floating
DTSTART:20251020T090000
X-TRAVEL-MINUTES:15
END:VEVENT
BEGIN:VEVENT
UID:birthday
DTSTART;VALUE=DATE:19901001
RRULE:FREQ=YEARLY
END:VEVENT
BEGIN:VEVENT
UID:outside the range
DTSTART:20260101T000000Z
END:VEVENT
BEGIN:VEVENT
UID:hourly
DTSTART:20251020T090000Z
RRULE:FREQ=HOURLY
END:VEVENT
BEGIN:VEVENT
UID:unknown zone
DTSTART;TZID=Somewhere Standard Time:20251020T090000
END:VEVENT
BEGIN:VEVENT
UID:no such day
DTSTART:20250230T090000
END:VEVENT
END:VCALENDAR
"""


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    (export_dir / "7.ics").write_text(ICS_EXPORT, newline="\r\n")
    (export_dir / "7_copy.ics").write_text(ICS_EXPORT)
    (export_dir / "8.ics").write_text("not a calendar")
    profiles_df = make_df(
        spark, "user_profiles", [{"user_id": 7, "location_name": "Ash"}]
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    start_date = date(2025, 10, 1)
    end_date = date(2025, 11, 30)
    locations_df = places(spark, Ash="Asia/Tokyo")
    assert load_exports(warehouse, read_export_files(spark, str(export_dir))) == 1
    return expand_calendars(warehouse, profiles_df, locations_df, start_date, end_date)


def test_recurring_event_preserves_wall_clock_time_and_applies_exceptions(imported):
    title = "Choir; altos, basses\nC:\\notes"
    assert collect_sorted_rows(
        imported.entries.filter("uid = 'choir'"), "starts_at", "status", "title"
    ) == [
        (datetime(2025, 10, 20, 7), None, title),
        (datetime(2025, 10, 27, 8), None, title),
        (datetime(2025, 11, 11, 9), "tentative", None),
        (datetime(2025, 11, 17, 8), None, title),
        (datetime(2025, 11, 22, 12), None, title),
    ]


def test_all_day_and_floating_events_use_owner_timezone(imported):
    entries_df = imported.entries.filter("uid != 'choir'")
    assert collect_sorted_rows(
        entries_df, "uid", "user_id", "starts_at", "all_day", "travel_minutes"
    ) == [
        ("birthday", 7, datetime(2025, 9, 30, 15), True, None),
        ("floating", 7, datetime(2025, 10, 20, 0), False, 15),
    ]


def test_invalid_and_unsupported_events_are_rejected(imported):
    assert dict(collect_sorted_rows(imported.rejected, "uid", "problem")) == {
        "hourly": "unsupported_rule",
        "no such day": "bad_time",
        "unknown zone": "bad_time",
    }


def calendar(*events: str) -> str:
    blocks = [f"BEGIN:VEVENT\n{event}\nEND:VEVENT\n" for event in events]
    return f"BEGIN:VCALENDAR\n{''.join(blocks)}END:VCALENDAR\n"


MINIMAL_EVENT = "UID:u\nDTSTART:20251021T090000"
VALIDATION_CASES = {
    "uid:u\ndtstart;tzid=Asia/Tokyo:20251021t090000\nrrule:freq=monthly;byday=+01tu": None,
    f"{MINIMAL_EVENT}\nDTSTART:soon\nRRULE:FREQ=DAILY\nRRULE:FREQ=HOURLY": None,
    "DTSTART:soon": "no_uid",
    "UID:\nUID:second": "no_uid",
    "UID:u\nRRULE:FREQ=HOURLY": "bad_time",
    "UID:u\nDTSTART:20251021T240000": "bad_time",
    f"{MINIMAL_EVENT}\nEXDATE:20251022\nEXDATE:20251023,20251032": "bad_time",
    f"{MINIMAL_EVENT}\nRECURRENCE-ID;TZID=Harbour Time:20251021T090000": "bad_time",
    **{
        f"{MINIMAL_EVENT}\nRRULE:{rule}": "unsupported_rule"
        for rule in (
            "",
            "FREQ=DAILY;COUNT=2;UNTIL=20251030T000000",
            "FREQ=DAILY;UNTIL=20251332T000000",
            "FREQ=DAILY;INTERVAL=0",
            "FREQ=DAILY;BYHOUR=8",
            "FREQ=WEEKLY;BYDAY=2TU",
            "FREQ=WEEKLY;BYMONTHDAY=2",
            "FREQ=MONTHLY;BYMONTHDAY=32",
            "FREQ=MONTHLY;BYSETPOS=1",
            "FREQ=YEARLY;BYMONTH=13",
            "FREQ=YEARLY;BYYEARDAY=300",
        )
    },
}


def parse_calendar_bodies(spark, bodies) -> list:
    exports_df = make_df(
        spark, "calendar_exports", [(n, n, NOW, text) for n, text in enumerate(bodies)]
    )
    return [row.events for row in sorted(parse_exports(exports_df).collect())]


def test_reports_first_validation_error_per_event(spark):
    [events] = parse_calendar_bodies(spark, [calendar(*VALIDATION_CASES)])
    assert (
        dict(zip(VALIDATION_CASES, [event.problem for event in events], strict=True))
        == VALIDATION_CASES
    )


def test_parses_only_complete_and_properly_nested_calendars(spark):
    # Build intentionally malformed bodies.
    valid_body = calendar(MINIMAL_EVENT)
    malformed_bodies = [
        None,
        "",
        valid_body[:-5],
        f"<p>\n{valid_body}",
        valid_body.replace("END:VEVENT", "END:VTODO"),
    ]
    malformed_bodies += [
        calendar(f"{MINIMAL_EVENT}\nBEGIN:VALARM"),
        f"{valid_body}END:VCALENDAR",
    ]
    nested_body = calendar(
        "BEGIN:VALARM\nUID:alarm\nEND:VALARM\nUID: a\\,b\nSEQUENCE:1.5\nSTATUS:X"
    )
    *unreadable, empty, [event] = parse_calendar_bodies(
        spark, [*malformed_bodies, f"\r\n{calendar().lower()}\n", nested_body]
    )
    assert unreadable == [None] * len(malformed_bodies) and empty == []
    assert (event.uid, event.title, event.status, event.sequence) == (
        " a,b",
        None,
        "x",
        0,
    )


def test_latest_valid_export_replaces_calendar_regardless_of_load_order(
    spark, tmp_path
):
    exports = [
        (1, 7, NOW, calendar("UID:old", "UID:older")),
        (2, 7, NOW, calendar("UID:new")),
        (3, 7, NOW + DAY, "BEGIN:VCALENDAR"),
        (4, 8, NOW + DAY, calendar()),
        (5, 8, NOW, calendar("UID:gone")),
    ]
    batches = [exports[::2], exports[1::2] + exports[:1]]
    for name, ordered_batches in {
        "forwards": batches,
        "backwards": batches[::-1],
    }.items():
        warehouse = Warehouse(spark, str(tmp_path / name))
        assert (
            sum(
                load_exports(warehouse, make_df(spark, "calendar_exports", batch))
                for batch in ordered_batches
            )
            == 1
        )
        assert collect_sorted_rows(
            read_calendar_events(warehouse), "user_id", "position", "uid"
        ) == [(7, 1, "new")]
        assert collect_sorted_rows(warehouse.table(EXPORT_ARCHIVE).read()) == exports
        failed_runs_df = read_ledger(warehouse).filter("status != 'success'")
        assert collect_sorted_rows(failed_runs_df, "run_id", "status") == [
            ("calendar-3", "failed")
        ]

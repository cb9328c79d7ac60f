"""Command-line interface. Exit code 3 means a command completed but found issues to review."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daymart.functions.clock import utc_now
from daymart.jobs import (
    audit,
    build,
    calendars,
    fetch,
    ingest,
    refresh,
    repair,
    replay,
    serve,
)
from daymart.jobs.inspection import inspect_warehouse
from daymart.models.payloads import parse_runs, parse_runs_mended
from daymart.models.serving import get_brief_dates
from daymart.plans.catalog import discover_queries
from daymart.session import build_session
from daymart.settings import WEATHER_SOURCE
from daymart.sources.calendar_export import read_export_files
from daymart.sources.forecast_service import HttpTransport
from daymart.sources.inputs import read_input
from daymart.sources.warehouse import Warehouse
from daymart.streaming import air, forecasts, runs, transit
from daymart.streaming.runner import BATCH_BYTES, stream_input

# Lets a scheduler distinguish failed checks from a crash (1) or a usage error (2).
EXIT_CHECKS_FAILED = 3

# Stream name -> (input table, function that starts the streaming job).
STREAMS = {
    "ingest": ("forecast_payloads", forecasts.start_ingest),
    "mart": ("forecast_versions", forecasts.start_mart_updates),
    "quality": ("forecast_versions", forecasts.start_quality_monitor),
    "overdue": ("run_events", runs.start_overdue_watch),
    "incidents": ("run_events", runs.start_incident_watch),
    "air": ("air_quality_readings", air.start_hourly_air),
    "stops": ("transit_updates", transit.start_stop_board),
    "routes": ("transit_updates", transit.start_route_windows),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("daymart").setLevel(logging.INFO)
    return 0 if args.run(args) else EXIT_CHECKS_FAILED


def _refresh(args: Namespace) -> bool:
    """Run the daily refresh: ingest, build, check, and publish today's verdicts."""
    warehouse = _open_warehouse(args)
    payloads = _load_payloads(warehouse, args)
    result = refresh.refresh(
        warehouse, _read_input(args, "locations"), payloads, args.as_of
    )
    return not (result.ingest.failed_runs or result.quality.refused_locations)


def _ingest(args: Namespace) -> bool:
    """Load recorded or live payloads into the hourly table."""
    warehouse = _open_warehouse(args)
    return not ingest.ingest(warehouse, _load_payloads(warehouse, args)).failed_runs


def _resume(args: Namespace) -> bool:
    """Load only the payloads whose runs have not succeeded yet."""
    warehouse = _open_warehouse(args)
    outcomes = ingest.resume(warehouse, _load_payloads(warehouse, args))
    return outcomes.filter(col("outcome") == "failed").isEmpty()


def _create(args: Namespace) -> bool:
    """Create an empty warehouse with hash-bucketed daily partitions."""
    Warehouse(build_session(), args.warehouse, args.buckets)
    return True


def _adopt(args: Namespace) -> bool:
    """Seed a new warehouse from the hourly input table."""
    _open_warehouse(args).hourly.seed(_read_input(args, "raw_weather_hourly"))
    return True


def _build(args: Namespace) -> bool:
    """Rebuild the whole daily mart from the hourly table."""
    build.build_models(_open_warehouse(args))
    return True


def _check(args: Namespace) -> bool:
    """Run the data quality checks and show a sample of the failures."""
    warehouse = _open_warehouse(args)
    locations = _read_input(args, "locations")
    result = serve.check_quality(
        warehouse, locations, warehouse.hourly.read(), args.as_of
    )
    failed_checks = result.report.filter(~col("passed"))
    failed_checks.select("status", "check_name", "detail", "location_name").show(
        truncate=70
    )
    return not result.refused_locations


def _brief(args: Namespace) -> bool:
    """Publish briefs for all locations, or print the brief for a single location."""
    warehouse = _open_warehouse(args)
    locations = _read_input(args, "locations")
    if args.location is None:
        mart = warehouse.mart.read(get_brief_dates(args.as_of, args.dates))
        tables = (locations, warehouse.hourly.read(), mart)
        brief = serve.publish_brief(warehouse, *tables, args.as_of, args.dates)
        return brief.filter(col("status") == "refused").isEmpty()

    brief = serve.get_location_brief(
        warehouse, locations, args.location, args.as_of, args.dates
    )
    days = sorted(brief.collect())
    for day in days:
        lines_by_status = {
            "ok": [day.summary, day.bike_line, day.run_line],
            "missing": ["No forecast yet."],
            "refused": [f"No verdict: a blocking check failed ({day.failed_checks})."],
        }
        print(day.heading, *lines_by_status[day.status], sep="\n  ", end="\n\n")
    if not days:
        print(f"{args.location!r} is not a listed location.")
    return bool(days) and days[0].status == "ok"


def _inspect(args: Namespace) -> bool:
    """Run a read-only audit of the stored tables and show sample rows for each failed check."""
    result = inspect_warehouse(
        _open_warehouse(args), _read_input(args, "locations"), args.expect_rows
    )
    totals = result.findings.agg(
        *[F.sum(name).alias(name) for name in result.details]
    ).first()
    for name, detail_df in result.details.items():
        if totals[name]:
            print(f"{name}: {totals[name]}")
            detail_df.show(truncate=40)
    print(
        f"{result.stored_rows} hourly row(s); the audit {'passed' if result.passed else 'FAILED'}"
    )
    return result.passed


def _replay(args: Namespace) -> bool:
    """Overwrite the hourly table by replaying the archive, then rebuild the mart."""
    warehouse = _open_warehouse(args)
    result = replay.replay(warehouse, parse_runs_mended if args.mended else parse_runs)
    build.build_models(warehouse)
    return result.rejected.isEmpty()


def _backfill(args: Namespace) -> bool:
    """Backfill a date range from the archive without overwriting newer forecasts."""
    merge_stats = replay.backfill(_open_warehouse(args), args.first, args.last)
    print(f"{merge_stats.rows} hourly row(s) backfilled")
    return True


def _repair(args: Namespace) -> bool:
    """Quarantine out-of-range and surplus hourly rows, then update the mart."""
    warehouse = _open_warehouse(args)
    print(f"{repair.repair_hourly(warehouse).rows} row(s) moved into quarantine")
    build.update_mart(warehouse)
    return True


def _audit(args: Namespace) -> bool:
    """Check idempotency by loading the recorded payloads twice into a scratch warehouse."""
    result = audit.audit_double_load(
        Warehouse(build_session()), _read_input(args, "forecast_payloads")
    )
    print("loading is idempotent" if result.passed else "loading is NOT idempotent")
    return result.passed


def _follow(args: Namespace) -> bool:
    """Run a streaming job on an input directory until it catches up or is stopped."""
    table, start_job = STREAMS[args.stream]
    warehouse = _open_warehouse(args)
    stream = stream_input(warehouse, args.data, table, args.batch_bytes)
    start_job(warehouse, stream, args.every).awaitTermination()
    return True


def _calendars(args: Namespace) -> bool:
    """Load calendar exports and expand their events into occurrences over a date range."""
    warehouse = _open_warehouse(args)
    if args.folder is None:
        exports = _read_input(args, "calendar_exports")
    else:
        exports = read_export_files(warehouse.spark, args.folder)
    unreadable = calendars.load_exports(warehouse, exports)
    lookup_tables = [_read_input(args, "user_profiles"), _read_input(args, "locations")]
    result = calendars.expand_calendars(
        warehouse, *lookup_tables, args.first, args.last
    )
    return not unreadable and result.rejected.isEmpty()


def _query(args: Namespace) -> bool:
    """Run a named query and show its first rows or write the full result."""
    query = discover_queries()[args.name]
    options = {"as_of": args.as_of, "warehouse_dir": args.warehouse}
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    result_df = query(build_session(), args.data, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return True


def _list(args: Namespace) -> bool:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {_docstring_summary(query)}")
    return True


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _read_input(args: Namespace, name: str) -> DataFrame:
    return read_input(build_session(), args.data, name)


def _load_payloads(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.live is None:
        return _read_input(args, "forecast_payloads").filter(
            col("source") == args.source
        )
    locations = _read_input(args, "locations")
    transport = HttpTransport(args.live)
    return fetch.fetch_payloads(
        warehouse, locations, transport, args.as_of, args.source
    )


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    def option(name: str, **kwargs: object) -> ArgumentParser:
        parent_parser = ArgumentParser(add_help=False)
        parent_parser.add_argument(name, **kwargs)
        return parent_parser

    parse_datetime = datetime.fromisoformat
    parse_date = date.fromisoformat
    data_opt = option("--data", required=True, help="the folder of the input tables")
    warehouse_opt = option(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    as_of_opt = option(
        "--as-of",
        type=parse_datetime,
        default=utc_now(),
        help="in UTC; by default, now",
    )
    load_opts = [
        option(
            "--source",
            default=WEATHER_SOURCE,
            help="the source whose payloads are loaded",
        ),
        option(
            "--live", metavar="URL", help="fetch from this service, not from the inputs"
        ),
    ]
    date_range_opts = [
        option("first", type=parse_date),
        option("last", type=parse_date),
    ]
    commands = {
        _refresh: [data_opt, warehouse_opt, as_of_opt, *load_opts],
        _ingest: [data_opt, warehouse_opt, as_of_opt, *load_opts],
        _resume: [data_opt, warehouse_opt, as_of_opt, *load_opts],
        _create: [
            warehouse_opt,
            option("--buckets", type=int, required=True, help="buckets per day"),
        ],
        _adopt: [data_opt, warehouse_opt],
        _build: [warehouse_opt],
        _check: [data_opt, warehouse_opt, as_of_opt],
        _brief: [
            data_opt,
            warehouse_opt,
            as_of_opt,
            option("--location", help="the location whose brief is printed"),
            option(
                "--dates",
                type=parse_date,
                nargs="+",
                help="by default, today and two more",
            ),
        ],
        _inspect: [
            data_opt,
            warehouse_opt,
            option("--expect-rows", type=int, help="hourly rows in all"),
        ],
        _replay: [
            warehouse_opt,
            option("--mended", action="store_true", help="use the mended parser"),
        ],
        _backfill: [warehouse_opt, *date_range_opts],
        _repair: [warehouse_opt],
        _audit: [data_opt],
        _follow: [
            option("stream", choices=STREAMS),
            data_opt,
            warehouse_opt,
            option(
                "--every", help="keep polling at this interval, such as '30 seconds'"
            ),
            option(
                "--batch-bytes",
                type=int,
                default=BATCH_BYTES,
                help="input per batch at most",
            ),
        ],
        _calendars: [
            *date_range_opts,
            data_opt,
            warehouse_opt,
            option("--folder", help="read .ics files, not the table"),
        ],
        _query: [
            option("name", choices=discover_queries(), metavar="name"),
            data_opt,
            option("--warehouse", help="by default, a new scratch warehouse"),
            option(
                "--as-of",
                type=parse_datetime,
                help="in UTC; by default, the query's own instant",
            ),
            option("--output", help="a new folder for the result, as Parquet"),
        ],
        _list: [],
    }
    parser = ArgumentParser(prog="daymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in commands.items():
        summary = _docstring_summary(handler)
        subparser = subparsers.add_parser(
            handler.__name__[1:], parents=options, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
    return parser

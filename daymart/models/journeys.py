"""Find the latest transit departure that reaches an appointment on time, given live delays.

The search runs backwards from the appointment, one leg per round, following RAPTOR
(Delling, Pajor and Werneck, 2012). Each round is a join that processes all searches at once. Wait
time, journey length and transfers are unbounded. Two exact pruning rules limit the search space:

* A trip is dominated if a later one with the same stops is never earlier and also arrives in time.
* A candidate is pruned if it departs too early to improve on its search's best journey so far.

Trips with the same stops form a line. The timetable is materialized once, bucketed by line, so each
round shuffles only the active searches to join against it.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    lead,
    lit,
    map_from_entries,
    map_values,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from daymart.functions.clock import DAY, MINUTE, date_of, to_local
from daymart.models.appointments import default_departure_time
from daymart.operators import spread
from daymart.operators.joins import skew_aware_join
from daymart.operators.merge import latest_per_key
from daymart.session import materialize, materialize_in_buckets

TRANSFER_TIME = timedelta(minutes=2)
DEFAULT_WALK_MINUTES = 10

# Number of subsequent trips on a line to check for dominance. A trip is kept if none dominates it.
_MAX_COMPETING_TRIPS = 3
_WEEK = 7 * DAY


def walks(
    stations: DataFrame, key_col: str, default_minutes: int = DEFAULT_WALK_MINUTES
) -> DataFrame:
    """Build a ``walks`` map of station to minutes per ``key_col``, using the default if unknown."""
    minutes = col("walk_minutes")
    return (
        stations.groupBy(key_col, "station_id")
        .agg(
            F.min(when(minutes >= 0, minutes).otherwise(default_minutes)).alias(
                "minutes"
            )
        )
        .groupBy(key_col)
        .agg(
            map_from_entries(collect_list(struct("station_id", "minutes"))).alias(
                "walks"
            )
        )
    )


def find_latest_journeys(
    searches: DataFrame, stop_times: DataFrame, transfer_time: timedelta = TRANSFER_TIME
) -> DataFrame:
    """Return the journey with the latest departure from home for each search that has one.

    Each search has an ``entry_id``, a ``starts_at`` time and the ``walks`` maps ``from_home`` and
    ``to_entry``. ``stop_times`` is a live timetable. Each journey has ``leave_at`` (from home),
    ``departs_at`` (from the first station), ``arrives_at`` (at the appointment) and ``legs``, which
    is empty if the journey is just two walks via the same station.
    """
    trips = materialize(_build_trips(stop_times))
    stop_count = trips.agg(F.sum(size("stations"))).first()[0] or 0
    buckets = spread.estimate_num_partitions(trips, stop_count)
    services = materialize_in_buckets(
        _build_line_services(trips, buckets), "line", buckets
    )
    lines_by_station = materialize(_get_lines_by_exit_station(services))
    home_walks = searches.select("entry_id", "from_home")
    candidates = searches.select(
        "*", explode("to_entry").alias("station_id", "walk")
    ).select(
        "entry_id",
        "station_id",
        (col("starts_at") - col("walk") * MINUTE).alias("departs_at"),
        col("starts_at").alias("arrives_at"),
        array().cast("array<string>").alias("legs"),
    )
    for num_legs in count():
        pruned = materialize(
            _prune_candidates(
                spread.repartition_by_hash(candidates, ["entry_id"], stop_count),
                home_walks,
                num_legs,
            )
        )
        frontier = pruned.filter("is_open")
        if frontier.isEmpty():
            break
        ready_by = col("departs_at") - transfer_time * min(num_legs, 1)
        new_candidates = _find_previous_boardings(
            frontier.withColumn("ready_by", ready_by), lines_by_station, services
        )
        candidates = pruned.select(*candidates.columns).unionByName(new_candidates)
    return pruned.filter("is_best").select(
        "entry_id", "leave_at", "departs_at", "arrives_at", "legs"
    )


def compute_transit_departure_times(
    appointments: DataFrame,
    home_stations: DataFrame,
    entry_stations: DataFrame,
    stop_times: DataFrame,
) -> DataFrame:
    """Compute transit departure times for first appointments on days unsuitable for biking.

    ``plan`` is 'transit', or 'walk' if walking via a station is no slower. For 'no_stations' and
    'no_connection', the departure time falls back to the entry's own travel time.
    """
    from_home = walks(home_stations, "user_id").withColumnRenamed("walks", "from_home")
    to_entry = walks(entry_stations, "entry_id").withColumnRenamed("walks", "to_entry")
    non_bikeable = appointments.filter(~col("bike_answer"))
    searches = materialize(
        skew_aware_join(non_bikeable, from_home, ["user_id"]).join(
            to_entry, "entry_id", "left"
        )
    )
    has_stations = col("from_home").isNotNull() & col("to_entry").isNotNull()
    num_legs = array_size("legs")
    plan = (
        when(~has_stations, "no_stations")
        .when(num_legs.isNull(), "no_connection")
        .when(num_legs == 0, "walk")
        .otherwise("transit")
    )
    return searches.join(
        find_latest_journeys(searches.filter(has_stations), stop_times),
        "entry_id",
        "left",
    ).select(
        "user_id",
        "local_date",
        "entry_id",
        to_local("starts_at").alias("starts_at_local"),
        plan.alias("plan"),
        to_local(coalesce("leave_at", default_departure_time())).alias(
            "leave_by_local"
        ),
        when(num_legs > 0, to_local("departs_at")).alias("departs_at_local"),
        to_local("arrives_at").alias("arrives_at_local"),
        when(num_legs > 0, num_legs - 1).alias("transfers"),
        when(num_legs > 0, array_join("legs", ", then ")).alias("itinerary"),
    )


def _build_trips(stop_times: DataFrame) -> DataFrame:
    """Build one row per trip with its ``route`` and ordered ``stations`` and ``times`` arrays."""
    stops = sort_array(
        collect_list(struct("stop_sequence", "station_id", "expected_at"))
    )
    return (
        stop_times.groupBy("trip_id")
        .agg(F.min("route_name").alias("route"), stops.alias("stops"))
        .select("trip_id", "route", "stops.station_id", "stops.expected_at")
        .toDF("trip_id", "route", "stations", "times")
    )


def _build_line_services(trips: DataFrame, buckets: int) -> DataFrame:
    """Group candidate ``trips`` by ``line`` and ``day``, partitioned by line.

    A trip is a candidate until a dominating trip (``better``) arrives, and is listed under each day
    up to then. If that period is open-ended or over a week, it is listed once with a null ``day``.
    """
    times = col("times")
    dominating_times = col("better")
    line_window = Window.partitionBy("line", "stations").orderBy(times, "trip_id")
    competing_times = [
        lead(times, i + 1).over(line_window) for i in range(_MAX_COMPETING_TRIPS)
    ]

    def dominates(other_times: Column) -> Column:
        return array_min(
            zip_with(other_times, times, lambda other, current: other >= current)
        )

    start = array_min(times)
    end = array_max(dominating_times)
    days = when(end - start <= _WEEK, sequence(date_of(start), date_of(end)))
    return (
        trips.withColumn("line", xxhash64("stations"))
        .repartition(buckets, "line")
        .withColumn("rivals", array(*competing_times))
        .withColumn("better", get(F.filter("rivals", dominates), 0))
        .withColumn("day", explode_outer(days))
        .groupBy("line", "stations", "day")
        .agg(collect_set(struct("route", times, dominating_times)).alias("trips"))
    )


def _get_lines_by_exit_station(services: DataFrame) -> DataFrame:
    """Return the ``lines`` a passenger can exit at each station."""
    later_stops = F.slice("stations", 2, size("stations"))
    return (
        services.select("line", "stations")
        .distinct()
        .select("line", explode(later_stops).alias("station_id"))
        .groupBy("station_id")
        .agg(collect_set("line").alias("lines"))
    )


def _find_previous_boardings(
    frontier: DataFrame, lines_by_station: DataFrame, services: DataFrame
) -> DataFrame:
    """Find all boardings of the latest trips that reach a frontier station by its ``ready_by``.

    Boardings at or before ``to_beat`` cannot improve on the best journey and are dropped.
    """
    ready_by = col("ready_by")
    day = col("day")
    position = col("position")
    exit_at = col("times")[position]
    departs_at = col("times")[col("stop")]
    is_latest_feasible = (exit_at <= ready_by) & coalesce(
        get("better", position) > ready_by, lit(True)
    )
    matched_trips = (
        skew_aware_join(frontier, lines_by_station, ["station_id"], "inner")
        .withColumn("line", explode("lines"))
        # Avoid a broadcast join: both sides expand to many times their stored size.
        .join(services.hint("merge"), "line")
        .filter(day.isNull() | (day == date_of(ready_by)))
        .select("*", posexplode("stations").alias("position", "exit"))
        .filter((position > 0) & col("exit").eqNullSafe(col("station_id")))
        .select("*", inline("trips"))
        .filter(is_latest_feasible)
    )
    boardings = posexplode(F.slice("stations", 1, position)).alias("stop", "boarding")
    route = coalesce("route", lit("?"))
    leg = concat_ws(" ", route, lit("from"), "boarding", lit("to"), "station_id")
    # Only the final leg determines how early a journey arrives.
    arrival_slack = when(size("legs") == 0, ready_by - exit_at).otherwise(timedelta())
    return (
        matched_trips.select("*", boardings)
        .filter(coalesce(departs_at > col("to_beat"), lit(True)))
        .select(
            "entry_id",
            col("boarding").alias("station_id"),
            departs_at.alias("departs_at"),
            (col("arrives_at") - arrival_slack).alias("arrives_at"),
            array_prepend("legs", leg).alias("legs"),
        )
    )


def _prune_candidates(
    candidates: DataFrame, home_walks: DataFrame, num_legs: int
) -> DataFrame:
    """Keep the latest candidate per search and station, if it can still affect the result.

    ``is_best`` flags a search's best journey so far. ``is_open`` flags new candidates (those with
    ``num_legs`` legs) that could improve on it, which requires departing after ``to_beat``.
    A search with no open candidates keeps only its best journey.
    """
    search_window = Window.partitionBy("entry_id")
    departs_at = col("departs_at")
    scored = candidates.withColumn("ease", -size("legs"))
    latest = latest_per_key(scored, ["entry_id", "station_id"], ["departs_at", "ease"])
    walk_minutes = try_element_at("from_home", "station_id")
    shortest_walk = array_min(map_values("from_home")) * MINUTE
    rank = row_number().over(
        search_window.orderBy(desc("leave_at"), desc("ease"), "station_id")
    )
    return (
        latest.join(home_walks, "entry_id")
        .withColumn("leave_at", departs_at - walk_minutes * MINUTE)
        .withColumn("is_best", walk_minutes.isNotNull() & (rank == 1))
        .withColumn("to_beat", F.max("leave_at").over(search_window) + shortest_walk)
        .withColumn("may_win", coalesce(departs_at > col("to_beat"), lit(True)))
        .withColumn("is_open", col("may_win") & (size("legs") == num_legs))
        .withColumn(
            "is_needed", col("may_win") & bool_or("is_open").over(search_window)
        )
        .filter(col("is_best") | col("is_needed"))
        .select(*candidates.columns, "leave_at", "to_beat", "is_best", "is_open")
    )

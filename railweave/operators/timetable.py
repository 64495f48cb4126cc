"""Clean stop times into *calls*, and derive hops and trip metrics from each trip's ordered calls.

A call is one visit of a trip to a station, with times in seconds from the start of the service
day. A *hop* is the trip segment between two consecutive calls at different stations.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.functions.geo import distance_to
from railweave.functions.times import parse_gtfs_time, format_gtfs_time
from railweave.operators.calendars import SERVICE_KEY
from railweave.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_lead,
    with_row_number,
    with_running_aggregates,
)
from railweave.parallel import PARTITION_COLUMN, SharedPartitioning
from railweave.storage.workspace import materialize

TRIP_KEY = ["feed", "trip_id"]
CALL_KEY = [*TRIP_KEY, "stop_sequence"]
TRIP_ORDERING = Ordering(keys=("trip_id", "feed"), by="stop_sequence")

# Timetables have one-minute resolution, so shorter run times do not give a meaningful speed.
MIN_RUN_TIME_S = 60
MAX_SPEED_KMH = 250.0


def with_seconds(stop_times: DataFrame) -> DataFrame:
    """Add ``arrival`` and ``departure`` in seconds to trimmed stop times. Invalid times become null."""
    return stop_times.withColumns(
        {name: parse_gtfs_time(f"{name}_time") for name in ("arrival", "departure")}
    )


def timed_calls(
    stop_times: DataFrame, trips: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return one row per call in the merged timetable that has a station, a sequence number and a time.

    If only one of arrival and departure is valid, it is used for both. Conflicting rows are deduplicated by
    keeping the earliest. Stop times are shuffled once, by feed and trip, and stations and trips are co-partitioned
    with them. The output is clustered by trip, so it compresses well when stored or shuffled again.
    """
    return _build_partitioned_calls(stop_times, trips, crosswalk).drop(PARTITION_COLUMN)


def placed_calls(
    stop_times: DataFrame,
    trips: DataFrame,
    crosswalk: DataFrame,
    only: DataFrame | None = None,
) -> tuple[DataFrame, Ordering]:
    """Return :func:`timed_calls` for a single pass, with a per-trip ordering that needs no further shuffle.

    The calls retain their partition column, which is one of the ordering's keys. If a trip is too large for one
    task, they are materialized instead. ``only`` filters to the given trips, routes or services by feed and id.
    """
    calls = _build_partitioned_calls(stop_times, trips, crosswalk, only)
    if PARTITION_COLUMN in calls.columns:
        return calls, replace(
            TRIP_ORDERING, keys=(*TRIP_ORDERING.keys, PARTITION_COLUMN), is_short=True
        )
    calls = materialize(calls)
    return calls, TRIP_ORDERING.checked(calls)


def _build_partitioned_calls(
    stop_times: DataFrame,
    trips: DataFrame,
    crosswalk: DataFrame,
    only: DataFrame | None = None,
) -> DataFrame:
    # Drop untimed rows after the aggregation: filtering first would parse each time value twice.
    earliest_call = F.expr(
        """min(CASE WHEN coalesce(departure, arrival) IS NOT NULL THEN (
                   coalesce(departure, arrival) AS departure_s, coalesce(arrival, departure) AS arrival_s, station_id
               ) END) AS call"""
    )
    parsed = with_seconds(stop_times.filter("stop_sequence IS NOT NULL"))
    partitioning = SharedPartitioning(parsed, *TRIP_KEY)
    trip_keys = [*TRIP_ORDERING.keys, *partitioning.keys]
    calls = (
        with_stations(
            parsed.select(*CALL_KEY, "stop_id", "arrival", "departure"),
            crosswalk,
            partitioning,
        )
        .groupBy(*trip_keys, "stop_sequence")
        .agg(earliest_call)
        .filter("call IS NOT NULL")
    )
    route_and_service = F.expr(
        "min((route_id, service_id IS NULL AS no_service, service_id)) AS run"
    )
    unique_trips = (
        trips.groupBy(*TRIP_KEY)
        .agg(route_and_service)
        .select(*TRIP_KEY, "run.route_id", "run.service_id")
    )
    unique_trips = partitioning.place(
        unique_trips
        if only is None
        else unique_trips.join(only, only.columns, "left_semi")
    )
    return calls.join(unique_trips.hint("shuffle_hash"), trip_keys).select(
        *CALL_KEY,
        "call.station_id",
        "route_id",
        "service_id",
        "call.arrival_s",
        "call.departure_s",
        *partitioning.keys,
    )


def with_stations(
    stop_times: DataFrame, crosswalk: DataFrame, partitioning: SharedPartitioning
) -> DataFrame:
    """Partition stop times and inner-join their ``station_id``. Each partition receives only the stops it needs."""
    return partitioning.look_up(
        stop_times, crosswalk.select("stop_id", "station_id"), "stop_id"
    )


def build_hops(calls: DataFrame, ordering: Ordering = TRIP_ORDERING) -> DataFrame:
    """Return hops keyed by their first call, with ``from_station``, ``to_station`` and ``run_s`` (may be negative)."""
    return (
        with_lead(calls, ordering, "station_id", "arrival_s")
        .filter("next_station_id <> station_id")
        .selectExpr(
            *CALL_KEY,
            "route_id",
            "service_id",
            "station_id AS from_station",
            "next_station_id AS to_station",
            "departure_s",
            "next_arrival_s - departure_s AS run_s",
        )
    )


def with_distance(links: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the straight-line ``distance_m`` between ``from_station`` and ``to_station``."""
    return (
        links.join(
            positions.selectExpr("station_id AS from_station", "x", "y"), "from_station"
        )
        .join(
            positions.selectExpr("station_id AS to_station", "x AS to_x", "y AS to_y"),
            "to_station",
        )
        .select(*links.columns, distance_to("to_x", "to_y").alias("distance_m"))
    )


def speed_kmh() -> Column:
    """Compute a hop's speed in km/h from ``distance_m`` and ``run_s``."""
    return F.expr(f"3.6D * distance_m / greatest(run_s, {MIN_RUN_TIME_S})")


def get_trip_endpoints(calls: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each trip's route, service, call count, ``first`` and ``last`` call, and any extra aggregates."""
    return calls.groupBy(*TRIP_ORDERING.keys, "route_id", "service_id").agg(
        F.count("*").alias("n_calls"),
        F.min(F.struct("stop_sequence", "station_id", "departure_s")).alias("first"),
        F.max(F.struct("stop_sequence", "station_id", "arrival_s")).alias("last"),
        *extra_aggs,
    )


def compute_trip_lengths(calls: DataFrame, positions: DataFrame) -> DataFrame:
    """Return :func:`get_trip_endpoints` with ``length_m``, the total straight-line distance from call to call."""
    legs = with_lead(calls.join(positions, "station_id"), TRIP_ORDERING, "x", "y")
    return get_trip_endpoints(
        legs,
        F.coalesce(F.sum(distance_to("next_x", "next_y")), F.lit(0.0)).alias(
            "length_m"
        ),
    )


def trip_summaries(calls: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each trip's endpoints, duration, length and average speed. Speed is null unless duration is positive."""
    return (
        compute_trip_lengths(calls, positions)
        .withColumn("duration_s", F.expr("last.arrival_s - first.departure_s"))
        .selectExpr(
            *TRIP_KEY,
            "route_id",
            "n_calls",
            "first.station_id AS origin_id",
            "last.station_id AS destination_id",
            "first.departure_s AS start_s",
            "last.arrival_s AS end_s",
            "duration_s",
            "length_m",
            "if(duration_s > 0, 3.6D * length_m / duration_s, NULL) AS speed_kmh",
        )
    )


def daily_train_km(
    calls: DataFrame, positions: DataFrame, service_days: DataFrame
) -> DataFrame:
    """Sum trips and train-kilometres per feed and service day, pre-aggregating by service to limit join fan-out."""
    service_totals = (
        compute_trip_lengths(calls, positions)
        .groupBy(*SERVICE_KEY)
        .agg(F.count("*").alias("n_trips"), F.sum("length_m").alias("length_m"))
    )
    # Without the hint, Spark would broadcast the service days: it estimates their size from the unexpanded calendars.
    return (
        service_days.join(service_totals.hint("shuffle_hash"), SERVICE_KEY)
        .groupBy("feed", "service_date")
        .agg(
            F.sum("n_trips").alias("n_trips"),
            (F.sum("length_m") / 1000).alias("train_km"),
        )
    )


def implausible_speeds(
    calls: DataFrame, positions: DataFrame, limit_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return hops faster than ``limit_kmh``, which indicate incorrect coordinates, times or clustering."""
    return (
        with_distance(build_hops(calls).filter("run_s >= 0"), positions)
        .withColumn("speed_kmh", speed_kmh())
        .filter(F.col("speed_kmh") > limit_kmh)
        .select(
            *CALL_KEY, "from_station", "to_station", "run_s", "distance_m", "speed_kmh"
        )
    )


def approx_run_time_quantiles(calls: DataFrame) -> DataFrame:
    """Return each feed's hop count and approximate median, 90th and 99th percentile run times."""
    return (
        build_hops(calls)
        .filter("run_s >= 0")
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_hops"),
            F.percentile_approx("run_s", [0.5, 0.9, 0.99], 2000).alias("run_s"),
        )
        .selectExpr(
            "feed",
            "n_hops",
            "run_s[0] AS p50_s",
            "run_s[1] AS p90_s",
            "run_s[2] AS p99_s",
        )
    )


def collapse_repeated_calls(
    calls: DataFrame, ordering: Ordering = TRIP_ORDERING, carried: Sequence[str] = ()
) -> DataFrame:
    """Merge consecutive calls at the same station into a single call, and renumber the calls.

    ``carried`` lists pass-through columns; each must be constant within a trip.
    """
    ordering, trip_cols = ordering.checked(calls), list(
        dict.fromkeys([*ordering.keys, *carried])
    )
    station_change = F.expr("int(next_station_id <> station_id)")
    selected = calls.select(
        *trip_cols, "stop_sequence", "station_id", "arrival_s", "departure_s"
    )
    with_next = with_lead(selected, ordering, "station_id")
    return (
        with_running_aggregates(
            with_next if ordering.is_short else materialize(with_next),
            ordering,
            moves=RunningAggregate(F.sum, station_change),
        )
        .groupBy(
            *trip_cols,
            F.expr("int(coalesce(moves, 0) + 1) AS call_number"),
            "station_id",
        )
        .agg(
            F.min_by("arrival_s", "stop_sequence").alias("arrival_s"),
            F.max_by("departure_s", "stop_sequence").alias("departure_s"),
            F.count("*").alias("n_calls"),
        )
        .select(
            *dict.fromkeys(
                [
                    *TRIP_KEY,
                    "call_number",
                    "station_id",
                    "arrival_s",
                    "departure_s",
                    "n_calls",
                    *carried,
                ]
            )
        )
    )


def interpolate_stop_times(stop_times: DataFrame) -> DataFrame:
    """Interpolate missing times in trimmed stop times, spacing them evenly between the surrounding timed calls.

    The estimate is null if the next arrival precedes the previous departure. Only trips with an untimed row
    are shuffled.
    """
    parsed = with_seconds(stop_times.dropna(subset=CALL_KEY))
    trips_with_gaps = materialize(
        parsed.filter("arrival IS NULL AND departure IS NULL")
        .select(*TRIP_KEY)
        .distinct()
    )
    calls = (
        parsed.join(trips_with_gaps, TRIP_KEY, "left_semi")
        .groupBy(*CALL_KEY)
        .agg(
            F.expr("coalesce(min(arrival), min(departure)) AS arrival"),
            F.expr("coalesce(min(departure), min(arrival)) AS departure"),
        )
    )
    timed_call = F.expr("if(arrival IS NULL, NULL, (position, arrival, departure))")
    with_bounds = with_running_aggregates(
        with_row_number(materialize(calls), TRIP_ORDERING),
        TRIP_ORDERING,
        earlier=RunningAggregate(F.max, timed_call),
        later=RunningAggregate(F.min, timed_call, ahead=True),
    )
    span = "(later.arrival - earlier.departure)"
    estimate = f"earlier.departure + {span} * (position - earlier.position) div (later.position - earlier.position)"
    return (
        with_bounds.filter(
            "arrival IS NULL AND earlier IS NOT NULL AND later IS NOT NULL"
        )
        .selectExpr(*CALL_KEY, f"int(if({span} >= 0, {estimate}, NULL)) AS time_s")
        .withColumn("time_text", format_gtfs_time("time_s"))
    )

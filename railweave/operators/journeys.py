"""Find all Pareto-optimal journeys of one day from the given origins, including their legs.

A journey is *Pareto-optimal* if no other to the same station starts as late, arrives as early and uses as few
trains. The algorithm is range RAPTOR (Delling, Pajor and Werneck, 2012) expressed as joins, adding one train
per round. All start times share a round: each call only tracks the latest start time from which it is
reachable, so a round costs one row per origin and call, regardless of how many trains leave the origin.
The timetable is shuffled once. After that a round shuffles only journeys, and only for the stations it reaches.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railweave.feeds import union_all
from railweave.operators.ordered import RunningAggregate, with_running_aggregates
from railweave.operators.proximity import pairs_within
from railweave.operators.routing import PlacedCalls
from railweave.operators.service import MIN_TRANSFER_S
from railweave.operators.timetable import TRIP_ORDERING, TRIP_KEY
from railweave.storage.workspace import materialize, release_tables

MAX_WALK_M = 800.0
WALKING_M_PER_S = 1.1

_ORIGIN_STATION_KEY = ["origin_id", "station_id"]
_JOURNEY_COLUMNS = [*_ORIGIN_STATION_KEY, "start_s", "arrival_s", "n_trains"]
_LEG_TYPE = "struct<feed string, trip_id string, from_station string, to_station string, departure_s int, arrival_s int>"


def search_journeys(
    calls: DataFrame, positions: DataFrame, origins: DataFrame
) -> DataFrame:
    """Return all Pareto-optimal journeys over one day's calls from each ``station_id`` in ``origins``.

    The number of trains is unlimited. A leg without a trip is a walk; one is allowed before, between and after
    trains. Calls at which a trip's times decrease are ignored, and journeys no faster than walking are excluded.
    """
    walks = materialize(_compute_walk_times(positions))
    origin_walks = materialize(
        walks.join(origins, "station_id", "left_semi").toDF(
            *_ORIGIN_STATION_KEY, "walk_s"
        )
    )

    rounds = []
    with PlacedCalls(_filter_valid_calls(calls)) as timetable:
        candidate_calls = timetable.onward(origin_walks, F.lit(True), ["origin_id"])
        candidate_calls = candidate_calls.withColumn(
            "start_s", F.expr("departure_s - walk_s")
        )
        for n_trains in itertools.count(1):
            ride_arrivals = materialize(
                _compute_ride_arrivals(candidate_calls, timetable)
            )
            new_journeys = _extend_with_walks(
                ride_arrivals, walks, origin_walks
            ).withColumn("n_trains", F.lit(n_trains))
            prior_journeys = (
                [_get_prior_journeys(rounds, ride_arrivals, walks)] if rounds else []
            )
            rounds.append(
                materialize(
                    _filter_pareto_optimal(
                        union_all([new_journeys, *prior_journeys])
                    ).filter(f"n_trains = {n_trains}")
                )
            )
            release_tables(ride_arrivals)
            if rounds[-1].isEmpty():
                break
            candidate_calls = _find_catchable_trips(rounds[-1], timetable)
    release_tables(walks, origin_walks)
    return _with_legs(rounds)


def _filter_valid_calls(calls: DataFrame) -> DataFrame:
    return (
        with_running_aggregates(
            calls,
            TRIP_ORDERING,
            latest_s=RunningAggregate(F.max, F.greatest("arrival_s", "departure_s")),
        )
        .filter("arrival_s BETWEEN coalesce(latest_s, 0) AND departure_s")
        .select(*TRIP_KEY, "stop_sequence", "station_id", "arrival_s", "departure_s")
    )


def _compute_walk_times(positions: DataFrame) -> DataFrame:
    """Return the walking time in seconds from each station to nearby stations, including 0 to itself."""
    destinations = positions.withColumnRenamed("station_id", "walk_to")
    return pairs_within(positions, destinations, MAX_WALK_M).selectExpr(
        "station_id", "walk_to", f"int(ceil(distance_m / {WALKING_M_PER_S}D)) AS walk_s"
    )


def _find_catchable_trips(journeys: DataFrame, timetable: PlacedCalls) -> DataFrame:
    """Return the calls of catchable trips, each with the latest ``start_s`` that makes the transfer, if any.

    Arrival times at a station are distinct, so even at a hub the collected list is bounded by the seconds in a day.
    """
    ready_sql = f"arrival_s + {MIN_TRANSFER_S}"
    station_arrivals = journeys.groupBy(*_ORIGIN_STATION_KEY).agg(
        F.expr(f"collect_list(({ready_sql} AS ready_s, start_s)) AS arrivals"),
        F.expr(f"min({ready_sql}) AS ready_s"),
    )
    latest_start_sql = "array_max(transform(arrivals, came -> if(came.ready_s <= departure_s, came.start_s, NULL)))"
    catchable_calls = timetable.onward(
        station_arrivals, F.expr("departure_s >= ready_s"), ["origin_id"]
    )
    return catchable_calls.withColumn("start_s", F.expr(latest_start_sql)).drop(
        "arrivals"
    )


def _compute_ride_arrivals(
    candidate_calls: DataFrame, timetable: PlacedCalls
) -> DataFrame:
    """Match each call to the boarding call with the latest start, and keep the earliest arrival per start time."""
    boarding_option = F.expr(
        "if(start_s IS NULL, NULL, (start_s, -departure_s AS earliness, station_id, departure_s))"
    )
    ride_sql = f"CAST((feed, trip_id, boarded.station_id, station_id, boarded.departure_s, arrival_s) AS {_LEG_TYPE}) AS ride"
    return (
        with_running_aggregates(
            candidate_calls,
            timetable.along_trip(["origin_id"]),
            boarded=RunningAggregate(F.max, boarding_option),
        )
        .filter("boarded IS NOT NULL")
        .selectExpr(*_ORIGIN_STATION_KEY, "boarded.start_s", "arrival_s", ride_sql)
        .groupBy("station_id", "start_s", "origin_id")
        .agg(F.expr("min((arrival_s, ride)).ride AS ride"))
    )


def _get_prior_journeys(
    rounds: list[DataFrame], ride_arrivals: DataFrame, walks: DataFrame
) -> DataFrame:
    """Return the journey times from earlier rounds for the stations reached in this round."""
    reached_stations = (
        ride_arrivals.select(*_ORIGIN_STATION_KEY)
        .distinct()
        .join(walks, "station_id")
        .select("origin_id", "walk_to")
        .toDF(*_ORIGIN_STATION_KEY)
    )
    return union_all(journeys.select(*_JOURNEY_COLUMNS) for journeys in rounds).join(
        reached_stations.distinct().hint("shuffle_hash"), _ORIGIN_STATION_KEY
    )


def _extend_with_walks(
    ride_arrivals: DataFrame, walks: DataFrame, origin_walks: DataFrame
) -> DataFrame:
    return (
        ride_arrivals.join(walks.hint("shuffle_hash"), "station_id")
        .selectExpr(
            "origin_id",
            "walk_to AS station_id",
            "start_s",
            "ride.arrival_s + walk_s AS arrival_s",
            "ride",
        )
        .join(origin_walks, _ORIGIN_STATION_KEY, "left")
        .filter("walk_s IS NULL OR arrival_s - start_s < walk_s")
        .drop("walk_s")
    )


def _filter_pareto_optimal(journeys: DataFrame) -> DataFrame:
    """Keep journeys that arrive before every later-starting journey, breaking ties by fewest trains."""
    sort_columns = F.desc("start_s"), "arrival_s", "n_trains", "ride"
    preceding_window = (
        Window.partitionBy("station_id", "origin_id")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        journeys.withColumn("rival_s", F.min("arrival_s").over(preceding_window))
        .filter("rival_s IS NULL OR arrival_s < rival_s")
        .drop("rival_s")
    )


def _with_legs(rounds: list[DataFrame]) -> DataFrame:
    """Build legs by extending the previous round's journey that has the same start and ends at the boarding station."""

    def build_walk_sql(source: str, target: str, start: str, end: str) -> str:
        return f"if({source} <> {target}, CAST((NULL, NULL, {source}, {target}, {start}, {end}) AS {_LEG_TYPE}), NULL)"

    first_walk = build_walk_sql(
        "origin_id", "ride.from_station", "start_s", "ride.departure_s"
    )
    last_walk = build_walk_sql(
        "ride.to_station", "station_id", "ride.arrival_s", "arrival_s"
    )
    results = []
    for journeys in rounds[:-1] or rounds:
        if results:
            previous = results[-1].selectExpr(
                "origin_id",
                "destination_id AS boarded_at",
                "departure_s AS start_s",
                "legs",
            )
            journeys = journeys.withColumn("boarded_at", F.col("ride.from_station"))
            journeys = journeys.join(previous.hint("merge"), previous.columns[:3])
        else:
            journeys = journeys.withColumn("legs", F.expr(f"array({first_walk})"))
        output_columns = [
            "origin_id",
            "station_id AS destination_id",
            "start_s AS departure_s",
            "arrival_s",
            "n_trains",
        ]
        results.append(
            materialize(
                journeys.selectExpr(
                    *output_columns,
                    f"array_compact(legs || array(ride, {last_walk})) AS legs",
                )
            )
        )
    release_tables(*rounds)
    return union_all(results)

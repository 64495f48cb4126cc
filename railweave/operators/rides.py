"""Find the fastest ride between any two stations of a trip, without a full self-join of its calls.

Each trip is split into small chunks (the ``stretch`` column), and calls are self-joined within each chunk.
The chunks are bisected recursively, so every longer ride crosses the *cut* between exactly one pair of halves.
Across a cut only times matter: an arrival's best boarding at a station is the latest departure at or before it,
found by an as-of join using a running maximum. The cost is O(calls x stations x log(calls)), even if a trip
contains loops or its times are out of order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.feeds import union_all
from railweave.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_running_aggregates,
)
from railweave.operators.timetable import TRIP_ORDERING, TRIP_KEY
from railweave.parallel import (
    SharedPartitioning,
    join_salted,
    skew_join,
    hash_repartition,
)
from railweave.storage.workspace import materialize

_CALLS_PER_CHUNK = 32

# A cut is identified by the index of the chunk after it. A call's cuts are the nearest multiples of each
# power of two on either side of its chunk.
_CUT_POINTS_TEMPLATE = "array_distinct(transform(sequence(0, 31), bit -> shiftleft(shiftright(stretch, bit) + {up}, bit)))"
_NEXT_CUTS_SQL = f"explode(filter({_CUT_POINTS_TEMPLATE.format(up=1)}, cut -> cut <= last_stretch)) AS cut"
_PREVIOUS_CUTS_SQL = (
    f"explode(filter({_CUT_POINTS_TEMPLATE.format(up=0)}, cut -> cut > 0)) AS cut"
)


def find_fastest_rides(calls: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return the minimum ``ride_s`` from a call to any later call, per trip, ``from_station`` and ``to_station``.

    Same-station rides and negative durations are ignored. ``carried`` columns are passed through to the
    output and must be non-null and constant within a trip.
    """
    trip_key, one = [*TRIP_KEY, *carried], F.lit(1)
    chunked_calls = materialize(
        with_running_aggregates(
            calls,
            TRIP_ORDERING,
            place=RunningAggregate(F.sum, one),
            n_ahead=RunningAggregate(F.sum, one, ahead=True),
        )
        .fillna({"place": 0, "n_ahead": 0})
        .withColumn("stretch", F.expr(f"place div {_CALLS_PER_CHUNK}"))
        .withColumn("last_stretch", F.expr(f"(place + n_ahead) div {_CALLS_PER_CHUNK}"))
        .select(
            *trip_key,
            "station_id",
            "arrival_s",
            "departure_s",
            "place",
            "stretch",
            "last_stretch",
        )
    )
    # Single-chunk trips are joined and aggregated within their partition, so their call pairs are never shuffled.
    short_trips = chunked_calls.filter("last_stretch = 0")
    long_trips = chunked_calls.filter("last_stretch > 0")
    partitioning = SharedPartitioning(short_trips, *TRIP_KEY)
    chunk_key = [*trip_key, "stretch"]
    short_trip_rides = _aggregate_min_ride_time(
        _pair_calls_within_chunks(
            partitioning.place(short_trips), [*trip_key, *partitioning.keys]
        ),
        [*trip_key, *partitioning.keys],
    )
    long_trip_rides = _aggregate_min_ride_time(
        union_all(
            [
                _pair_calls_within_chunks(
                    hash_repartition(long_trips, *chunk_key), chunk_key
                ),
                _pair_calls_across_cuts(long_trips, trip_key),
            ]
        ),
        trip_key,
    )
    return long_trip_rides.unionByName(short_trip_rides.drop(*partitioning.keys))


def _aggregate_min_ride_time(rides: DataFrame, trip_key: list[str]) -> DataFrame:
    return (
        rides.filter("from_station <> to_station AND departure_s <= arrival_s")
        .groupBy(*trip_key, "from_station", "to_station")
        .agg(F.expr("min(arrival_s - departure_s) AS ride_s"))
    )


def _pair_calls_within_chunks(
    chunked_calls: DataFrame, chunk_key: list[str]
) -> DataFrame:
    boardings = chunked_calls.selectExpr(
        *chunk_key, "station_id AS from_station", "departure_s", "place AS boarded"
    )
    alightings = chunked_calls.selectExpr(
        *chunk_key, "station_id AS to_station", "arrival_s", "place"
    )
    return boardings.join(alightings.hint("merge"), chunk_key).filter("boarded < place")


def _pair_calls_across_cuts(chunked_calls: DataFrame, trip_key: list[str]) -> DataFrame:
    """Match the arrivals after each cut to the latest feasible ``departure_s`` from each station before the cut."""
    cut_key = [*trip_key, "cut"]
    departures = materialize(
        chunked_calls.filter("stretch < last_stretch")
        .selectExpr(
            *trip_key, _NEXT_CUTS_SQL, "station_id AS from_station", "departure_s"
        )
        .distinct()
    )
    first_departure = F.min("departure_s").alias("first_s")
    last_departure = F.max("departure_s").alias("last_s")
    # Keep only a station's earliest arrival after the last departure; later ones cannot give a faster ride.
    arrivals = materialize(
        chunked_calls.filter("stretch > 0")
        .selectExpr(
            *trip_key, _PREVIOUS_CUTS_SQL, "station_id AS to_station", "arrival_s"
        )
        .transform(
            join_salted,
            departures.groupBy(*cut_key).agg(last_departure),
            cut_key,
            "to_station, arrival_s",
        )
        .groupBy(*cut_key, "to_station", F.least("arrival_s", "last_s").alias("by_s"))
        .agg(F.min("arrival_s").alias("arrival_s"))
        .drop("by_s")
    )
    departure_bounds = departures.groupBy(*cut_key, "from_station").agg(
        first_departure, last_departure
    )
    candidates = skew_join(arrivals, departure_bounds, cut_key)
    after_last_departure = candidates.filter("arrival_s >= last_s").withColumnRenamed(
        "last_s", "departure_s"
    )
    between_departures = candidates.filter(
        "arrival_s >= first_s AND arrival_s < last_s"
    ).drop("first_s", "last_s")
    return union_all(
        [
            after_last_departure,
            _join_departure_asof(
                between_departures, departures, [*cut_key, "from_station"]
            ),
        ]
    )


def _join_departure_asof(
    arrivals: DataFrame, departures: DataFrame, join_keys: list[str]
) -> DataFrame:
    """As-of join each arrival to the latest ``departure_s`` at or before it with the same ``join_keys``."""
    departure_events = departures.selectExpr(
        "*", "2L * departure_s AS tick", "from_station AS to_station"
    )
    events = materialize(
        union_all(
            [departure_events, arrivals.selectExpr("*", "2L * arrival_s + 1 AS tick")]
        )
    )
    time_ordering = Ordering(tuple(join_keys), "tick", ties=("to_station",))
    forward_filled = with_running_aggregates(
        events, time_ordering, left_s=RunningAggregate(F.max, F.col("departure_s"))
    )
    return forward_filled.filter("arrival_s IS NOT NULL").selectExpr(
        *arrivals.columns, "left_s AS departure_s"
    )

"""Round-based transit routing. Round ``k`` finds the stations reachable with ``k`` trains."""

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_running_aggregates,
)
from railweave.operators.patterns import trip_fingerprints
from railweave.operators.service import MIN_TRANSFER_S
from railweave.operators.timetable import TRIP_ORDERING, TRIP_KEY
from railweave.parallel import SharedPartitioning
from railweave.storage.workspace import (
    materialize,
    release_tables,
    replace_materialized,
)


class PlacedCalls:
    """Context manager that caches calls partitioned by trip, so each round shuffles only the frontier stations."""

    def __init__(self, calls: DataFrame):
        self._stored = materialize(calls)
        self._placement = SharedPartitioning(self._stored, *TRIP_KEY)
        self._along_trip = TRIP_ORDERING.checked(self._stored)
        self.calls = self._placement.place(self._stored).persist()
        self._served = materialize(
            self.calls.select("station_id", *self._placement.keys).distinct()
        )

    def __enter__(self) -> "PlacedCalls":
        return self

    def __exit__(self, *exc_info) -> None:
        self.calls.unpersist()
        release_tables(self._stored, self._served)

    def along_trip(self, search_keys: Sequence[str] = ()) -> Ordering:
        """Return the per-trip ordering for the rows produced by :meth:`onward`."""
        return replace(
            self._along_trip,
            keys=(*TRIP_ORDERING.keys, *search_keys, *self._placement.keys),
        )

    def onward(
        self, frontier: DataFrame, can_board: Column, search_keys: Sequence[str] = ()
    ) -> DataFrame:
        """For each search, return each trip's calls starting at the first one that satisfies ``can_board``.

        ``search_keys`` identify a search. ``frontier`` has one row per search and ``station_id``.
        Its other columns are left-joined to the result, so they are null at stations outside the frontier.
        """
        station_key = ["station_id", *self._placement.keys]
        trip_key = [*TRIP_KEY, *self._placement.keys]
        colocated_frontier = self._placement.move(
            frontier.join(self._served, "station_id")
        ).hint("shuffle_hash")
        boardable_calls = self.calls.join(colocated_frontier, station_key).filter(
            can_board
        )
        first_boardings = boardable_calls.groupBy(*search_keys, *trip_key).agg(
            F.min("stop_sequence").alias("first_chance")
        )
        onward_calls = self.calls.join(
            first_boardings.hint("shuffle_hash"), trip_key
        ).filter("stop_sequence >= first_chance")
        return onward_calls.join(
            colocated_frontier, [*search_keys, *station_key], "left"
        )


def find_busiest_station(calls: DataFrame) -> DataFrame:
    """Return the ``station_id`` with the most calls, breaking ties by the smallest id."""
    return (
        calls.groupBy("station_id")
        .count()
        .orderBy(F.desc("count"), "station_id")
        .limit(1)
        .drop("count")
    )


def compute_fewest_trains(calls: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the fewest trains from any of ``origins`` to each station, ignoring times; null if unreachable."""
    representative_trips = (
        trip_fingerprints(calls, "station_id")
        .groupBy("pattern")
        .agg(F.min(F.struct(*TRIP_KEY)).alias("trip"))
    )
    pattern_calls = materialize(
        calls.join(representative_trips.select("trip.*"), TRIP_KEY).select(
            *TRIP_KEY, "stop_sequence", "station_id"
        )
    )

    reached = materialize(origins.withColumn("n_trains", F.lit(0)))
    with PlacedCalls(pattern_calls) as partitioned_calls:
        for n_trains in itertools.count(1):
            frontier = reached.filter(f"n_trains = {n_trains - 1}").select("station_id")
            onward_calls = partitioned_calls.onward(frontier, F.lit(True)).filter(
                "stop_sequence > first_chance"
            )
            candidates = reached.unionByName(
                onward_calls.selectExpr("station_id", f"{n_trains} AS n_trains")
            )
            reached = replace_materialized(
                reached,
                candidates.groupBy("station_id").agg(
                    F.min("n_trains").alias("n_trains")
                ),
            )
            if reached.filter(f"n_trains = {n_trains}").isEmpty():
                return (
                    pattern_calls.select("station_id")
                    .distinct()
                    .join(reached, "station_id", "left")
                )


def compute_earliest_arrivals(
    calls: DataFrame, origins: DataFrame, start_s: int, transfer_s: int = MIN_TRANSFER_S
) -> DataFrame:
    """Compute the earliest arrival at each station reachable from ``origins``, and the fewest trains that achieve it.

    ``calls`` covers one day. Times may be out of order within a trip, so a call is reachable only if the
    trip can be boarded at an earlier call that departs no later than this call's arrival.
    """
    best_arrivals = materialize(
        origins.selectExpr("station_id", f"{start_s} AS arrival_s", "0 AS n_trains")
    )
    with PlacedCalls(calls.drop("route_id", "service_id")) as partitioned_calls:
        for n_trains in itertools.count(1):
            frontier = best_arrivals.filter(f"n_trains = {n_trains - 1}").selectExpr(
                "station_id",
                f"arrival_s + if(n_trains = 0, 0, {transfer_s}) AS ready_s",
            )
            earliest_boarding = RunningAggregate(
                F.min, F.expr("if(departure_s >= ready_s, departure_s, NULL)")
            )
            onward_calls = partitioned_calls.onward(
                frontier, F.expr("departure_s >= ready_s")
            )
            arrivals = (
                with_running_aggregates(
                    onward_calls,
                    partitioned_calls.along_trip(),
                    boarded_s=earliest_boarding,
                )
                .filter("boarded_s <= arrival_s")
                .groupBy("station_id")
                .agg(
                    F.min("arrival_s").alias("arrival_s"),
                    F.lit(n_trains).alias("n_trains"),
                )
            )
            earliest_journey = F.min(F.struct("arrival_s", "n_trains")).alias("journey")
            merged_arrivals = (
                best_arrivals.unionByName(arrivals)
                .groupBy("station_id")
                .agg(earliest_journey)
            )
            best_arrivals = replace_materialized(
                best_arrivals, merged_arrivals.select("station_id", "journey.*")
            )
            if best_arrivals.filter(f"n_trains = {n_trains}").isEmpty():
                return best_arrivals

"""Rail service coverage per grid cell, based on departures from nearby stations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.functions.aggregates import fingerprint
from railweave.functions.geo import distance_to
from railweave.operators.ordered import with_lead
from railweave.operators.proximity import CELL_KEY, buffer_points
from railweave.operators.timetable import TRIP_ORDERING, TRIP_KEY
from railweave.parallel import estimate_num_partitions
from railweave.storage.workspace import materialize


def coverage_grid(
    calls: DataFrame,
    positions: DataFrame,
    cell_size_m: float = 1000.0,
    radius_m: float = 3000.0,
) -> DataFrame:
    """Count nearby stations and one day's departing trips per cell with a station within ``radius_m`` of its centre.

    Trips departing from the same set of stations are pre-aggregated before being exploded to cells. The partition
    count is sized for the exploded rows, and each trip's rows are counted in the task that generates them.
    """
    cell_centre = [f"(({axis} + 0.5D) * {cell_size_m!r}D)" for axis in CELL_KEY]

    def explode_to_cells(points: DataFrame) -> DataFrame:
        return buffer_points(points, radius_m, cell_size_m).filter(
            distance_to(*cell_centre) <= radius_m
        )

    station_cells = explode_to_cells(positions).select("station_id", *CELL_KEY)
    departures = materialize(
        with_lead(calls, TRIP_ORDERING, "stop_sequence")
        .filter("next_stop_sequence IS NOT NULL")
        .groupBy(*TRIP_KEY, "station_id")
        .agg(
            F.min("departure_s").alias("first_s"), F.max("departure_s").alias("last_s")
        )
    )
    time_range_aggs = F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s")
    station_stats = (
        station_cells.join(
            departures.groupBy("station_id").agg(*time_range_aggs), "station_id", "left"
        )
        .groupBy(*CELL_KEY)
        .agg(F.count("*").alias("n_stations"), *time_range_aggs)
    )
    trip_groups = (
        departures.groupBy(*TRIP_KEY)
        .agg(fingerprint("station_id").alias("stations"))
        .groupBy("feed", "stations")
        .agg(F.min("trip_id").alias("trip_id"), F.count("*").alias("n_trips"))
    )
    departure_points = materialize(
        departures.join(trip_groups, TRIP_KEY)
        .join(positions, "station_id")
        .select(*TRIP_KEY, "n_trips", "x", "y")
    )
    n_partitions = estimate_num_partitions(
        departure_points,
        departure_points.count() * math.ceil(math.pi * (radius_m / cell_size_m) ** 2),
    )
    # Range partitioning co-locates a feed's trips, so most rows are partially aggregated before the next shuffle.
    trip_counts = (
        explode_to_cells(departure_points.repartitionByRange(n_partitions, *TRIP_KEY))
        .select(*CELL_KEY, *TRIP_KEY, "n_trips")
        .distinct()
        .groupBy(*CELL_KEY)
        .agg(
            F.sum("n_trips").alias("n_trips"), F.count_distinct("feed").alias("n_feeds")
        )
    )
    return (
        station_stats.join(trip_counts, CELL_KEY, "left")
        .fillna({"n_trips": 0, "n_feeds": 0})
        .select(
            *(F.col(axis).cast("int") for axis in CELL_KEY),
            "n_stations",
            "n_trips",
            "n_feeds",
            "first_s",
            "last_s",
        )
    )

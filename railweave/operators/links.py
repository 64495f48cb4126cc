"""Derive the rail network from the timetable: station connectivity and travel times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.functions.aggregates import lower_median
from railweave.operators.graph import connected_components
from railweave.operators.ordered import Ordering
from railweave.operators.patterns import distinct_runs
from railweave.operators.reach import count_reachable_stations
from railweave.operators.rides import find_fastest_rides
from railweave.operators.timetable import TRIP_ORDERING, build_hops
from railweave.storage.workspace import materialize

LINK_KEY = ["from_station", "to_station"]


def station_links(calls: DataFrame, ordering: Ordering = TRIP_ORDERING) -> DataFrame:
    """Return directed links between consecutive stations, with traffic counts and exact run time statistics."""
    return (
        build_hops(calls, ordering)
        .filter("run_s >= 0")
        .groupBy(*LINK_KEY)
        .agg(
            F.count("*").alias("n_hops"),
            F.count_distinct("feed").alias("n_feeds"),
            F.min("run_s").alias("min_run_s"),
            lower_median("run_s").alias("median_run_s"),
            F.max("run_s").alias("max_run_s"),
        )
    )


def as_edges(links: DataFrame, weight_column: str | None = None) -> DataFrame:
    """Convert links to the edge schema used by the graph algorithms."""
    weight_exprs = [f"{weight_column} AS weight"] if weight_column else []
    return links.selectExpr(
        "from_station AS source", "to_station AS target", *weight_exprs
    )


def direct_connections(calls: DataFrame) -> DataFrame:
    """Return every ordered station pair connected without a transfer, with its trip count and fastest ride time.

    Trips that differ only in their start time are deduplicated before the search.
    """
    return (
        find_fastest_rides(materialize(distinct_runs(calls)), carried=["n_trips"])
        .groupBy(*LINK_KEY)
        .agg(
            F.sum("n_trips").alias("n_trips"),
            F.count_distinct("feed").alias("n_feeds"),
            F.min("ride_s").alias("fastest_s"),
        )
    )


def network_islands(links: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Return each station's connected component, the component's size, and whether it is the largest."""
    components = connected_components(as_edges(links)).withColumnRenamed(
        "node", "station_id"
    )
    members = station_ids.join(components, "station_id", "left").selectExpr(
        "station_id", "coalesce(component, station_id) AS island_id"
    )
    sizes = members.groupBy("island_id").agg(F.count("*").alias("n_stations"))
    largest_island_id = sizes.agg(
        F.min_by("island_id", F.struct(-F.col("n_stations"), "island_id"))
    ).scalar()
    return members.join(sizes, "island_id").select(
        "station_id",
        "island_id",
        "n_stations",
        (F.col("island_id") == largest_island_id).alias("is_main"),
    )


def station_accessibility(
    links: DataFrame, station_ids: DataFrame, positions: DataFrame | None = None
) -> DataFrame:
    """Count the other stations reachable within 15 and 30 minutes at median run times, and sum their travel times.

    Approximate ``positions`` make this much cheaper on a large network, as nearby stations are searched together.
    """
    edges = materialize(as_edges(links, "median_run_s"))
    stations = (
        edges.selectExpr("explode(array(source, target)) AS station_id")
        .dropna()
        .distinct()
    )
    if positions is not None:
        coordinates = positions.groupBy("station_id").agg(
            F.min("x").alias("x"), F.min("y").alias("y")
        )
        stations = stations.join(coordinates, "station_id", "left").fillna(0.0)
    reachable_counts = count_reachable_stations(
        edges, stations, near=15 * 60, limit=30 * 60
    )
    accessibility = reachable_counts.toDF(
        "station_id", "n_within_15", "n_within_30", "total_s"
    )
    return station_ids.join(accessibility, "station_id", "left").fillna(0)

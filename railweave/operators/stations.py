"""Cluster nearby stops from all feeds into shared stations.

Two stops are neighbours if their catchments intersect. Each stop is labelled with the minimum id in
its neighbourhood, and each label defines a station. Labels propagate only one hop, so a long chain of
stops produces several overlapping stations rather than one oversized cluster. A station's *support* is
the union of its stops' neighbourhoods. The station takes the lexicographically smallest name in its
support and is located at the centroid of the union of the support's catchments.

Sparse grid cells use a pairwise join. Dense cells are searched using aggregates instead, which gives
the same result without enumerating their pairs or slowing down other cells.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.config import DEFAULTS, Settings
from railweave.feeds import FeedSet
from railweave.functions.geo import is_within_bounds
from railweave.functions.text import station_id, title_case
from railweave.operators.footprints import (
    drop_interior_discs,
    compute_footprint_centroids,
)
from railweave.operators.projection import (
    project_valid_points,
    rename_to_lat_lon,
    unproject_points,
)
from railweave.operators.proximity import (
    CELL_CAPACITY,
    DenseCells,
    distinct_within,
    min_within,
    pairs_within,
)
from railweave.storage.workspace import materialize


class Stations:
    """Stations derived from a merged stops table. Each view is computed once, on first access."""

    def __init__(self, stops: DataFrame, settings: Settings = DEFAULTS):
        self.source = stops
        self.settings = settings

    @cached_property
    def points(self) -> DataFrame:
        """Projected stops with valid coordinates: ``feed``, ``stop_id``, ``stop_name``, ``x``, ``y``."""
        points = project_valid_points(self.source, grid=self.settings.grid)
        return materialize(points.select("feed", "stop_id", "stop_name", "x", "y"))

    @property
    def unlocated(self) -> DataFrame:
        """Stops excluded because their coordinates are missing or out of bounds."""
        return self.source.filter(~is_within_bounds("stop_lat", "stop_lon"))

    @cached_property
    def heaps(self) -> DenseCells:
        """Dense grid cells, where a stop has too many neighbours to enumerate."""
        return DenseCells(self.points, self.settings.reach_m)

    @cached_property
    def labels(self) -> DataFrame:
        """Each ``stop_id`` with the ``station_id`` derived from its cluster label."""
        labels = label_neighbourhoods(self.points, [self.settings.reach_m], self.heaps)
        station_id_col = station_id(F.col("label"), self.settings.station_prefix)
        return materialize(labels.select("stop_id", station_id_col.alias("station_id")))

    @cached_property
    def support(self) -> DataFrame:
        """The distinct positions ``x``, ``y`` in the support of each ``station_id``."""
        return materialize(dissolve_clusters(self.points, self.labels, self.heaps))

    @cached_property
    def candidates(self) -> DataFrame:
        """Each ``stop_id`` with every ``station_id`` whose footprint intersects its catchment."""
        return materialize(
            find_candidate_clusters(self.points, self.support, self.heaps)
        )

    @cached_property
    def crosswalk(self) -> DataFrame:
        """Mapping from each ``stop_id`` to the single ``station_id`` that replaces it in the timetable."""
        if self.settings.prefer == "own":
            return self.labels
        return materialize(
            self.candidates.groupBy("stop_id").agg(
                F.min("station_id").alias("station_id")
            )
        )

    @property
    def ids(self) -> DataFrame:
        """One row per ``station_id``."""
        return self.labels.select("station_id").distinct()

    @cached_property
    def footprints(self) -> DataFrame:
        """Each ``station_id`` with the ``area_m2`` and centroid ``x``, ``y`` of its footprint."""
        radius = self.settings.radius_m
        discs = self.support
        if self.heaps.exist:
            large_stations = (
                discs.groupBy("station_id").count().filter(f"count > {CELL_CAPACITY}")
            )
            boundary_discs = drop_interior_discs(
                materialize(discs.join(large_stations, "station_id", "left_semi")),
                "station_id",
                radius,
            )
            discs = discs.join(large_stations, "station_id", "left_anti").unionByName(
                boundary_discs
            )
        return materialize(compute_footprint_centroids(discs, "station_id", radius))

    @property
    def positions(self) -> DataFrame:
        """Each ``station_id`` with its ``x`` and ``y``."""
        return self.footprints.drop("area_m2")

    @property
    def names(self) -> DataFrame:
        """Each ``station_id`` with its ``stop_name``."""
        return name_stations(self.points, self.support)

    def as_stops(self) -> DataFrame:
        """Return the stations in the schema of a GTFS stops table."""
        lat_lon = rename_to_lat_lon(
            unproject_points(self.positions, self.settings.grid)
        )
        return lat_lon.join(self.names, "station_id").selectExpr(
            "station_id AS stop_id", "stop_name", "stop_lat", "stop_lon"
        )


def consolidate_stops(merged_feeds: FeedSet, settings: Settings = DEFAULTS) -> FeedSet:
    """Replace stops with stations in the merged ``stops`` and ``stop_times`` tables. Stations have a null ``feed``."""
    stations = Stations(merged_feeds["stops"], settings)
    remapped = merged_feeds.replace(
        stop_times=remap_stop_times(merged_feeds["stop_times"], stations.crosswalk)
    )

    def build_table(table: str) -> DataFrame:
        return (
            stations.as_stops().selectExpr("string(NULL) AS feed", "*")
            if table == "stops"
            else remapped[table]
        )

    return FeedSet(build_table)


def label_neighbourhoods(
    points: DataFrame,
    max_distances: Sequence[float],
    dense_cells: DenseCells | None = None,
) -> DataFrame:
    """For each distance threshold (``reach``), label each stop with the minimum id in range of any of its positions."""

    def search_sparse(pairs: DataFrame) -> DataFrame:
        exploded = pairs.withColumn("reach", F.explode(F.lit(list(max_distances))))
        return exploded.filter("distance_m <= reach").select(
            "stop_id", "reach", "label"
        )

    def search_dense(query_points: DataFrame, targets: DataFrame) -> DataFrame:
        return query_points.join(
            min_within(query_points, targets, max_distances, "label"), ["x", "y"]
        ).select("stop_id", "reach", "label")

    dense_cells = dense_cells or DenseCells(points, max(max_distances))
    nearby = dense_cells.search(
        points,
        points.selectExpr("x", "y", "stop_id AS label"),
        search_sparse,
        search_dense,
    )
    return nearby.groupBy("stop_id", "reach").agg(F.min("label").alias("label"))


def dissolve_clusters(
    points: DataFrame, labels: DataFrame, dense_cells: DenseCells
) -> DataFrame:
    """Return the positions within the distance threshold of each station's member stops."""
    members = points.join(labels, "stop_id").select("x", "y", "station_id")
    return _stations_within(points, members, dense_cells)


def find_candidate_clusters(
    points: DataFrame, support: DataFrame, dense_cells: DenseCells
) -> DataFrame:
    """Return distinct stop-station pairs where the stop is within the distance threshold of the station's support."""
    nearby_stations = _stations_within(points, support, dense_cells)
    return (
        points.join(nearby_stations, ["x", "y"])
        .select("stop_id", "station_id")
        .distinct()
    )


def name_stations(points: DataFrame, support: DataFrame) -> DataFrame:
    """Select the smallest name by code point in each station's support, then convert it to title case."""
    names = points.groupBy("x", "y").agg(F.min("stop_name").alias("stop_name"))
    return (
        support.join(names, ["x", "y"])
        .groupBy("station_id")
        .agg(title_case(F.min("stop_name")).alias("stop_name"))
    )


def remap_stop_times(stop_times: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Replace stop ids with station ids. Rows with no matching station are kept with a null id."""
    return (
        stop_times.join(crosswalk, "stop_id", "left")
        .withColumn("stop_id", F.col("station_id"))
        .select(*stop_times.columns)
    )


def proximity_pairs(points: DataFrame, max_distance: float) -> DataFrame:
    """Return all ordered stop id pairs within ``max_distance``, including self-pairs, with their minimum distance.

    The output is quadratic in the number of co-located stops, so no other step depends on it. The join
    is tiled by each cell's pair count to distribute the output across all tasks.
    """
    positions = points.select("stop_id", "x", "y").distinct()
    neighbours = positions.withColumnRenamed("stop_id", "neighbour_id")
    return (
        pairs_within(positions, neighbours, max_distance, tiled=True)
        .groupBy("stop_id", "neighbour_id")
        .agg(F.min("distance_m").alias("distance_m"))
    )


def _stations_within(
    points: DataFrame, station_points: DataFrame, dense_cells: DenseCells
) -> DataFrame:
    return dense_cells.search(
        points,
        station_points,
        lambda pairs: pairs.select("x", "y", "station_id"),
        lambda query_points, targets: distinct_within(
            query_points, targets, [dense_cells.reach], "station_id"
        ).drop("reach"),
    ).distinct()

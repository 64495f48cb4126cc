"""Diagnostic views of station clustering quality and of how other stops relate to the stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railweave.feeds import union_all
from railweave.functions.aggregates import fingerprint
from railweave.functions.geo import (
    MILLIMETRE,
    distance_to,
    is_within_bounds,
    snap_to_zero,
)
from railweave.functions.text import normalize_name, prefixed_id
from railweave.operators.graph import connected_components
from railweave.operators.nearest import join_nearest_points
from railweave.operators.projection import project_valid_points
from railweave.operators.proximity import (
    distinct_within,
    pairs_within,
    sum_within,
    with_cell,
)
from railweave.operators.stations import Stations, label_neighbourhoods
from railweave.storage.workspace import materialize


def station_footprints(stations: Stations) -> DataFrame:
    """Return each station's member stop count, support stop and feed counts, and footprint area and centroid."""
    member_counts = stations.labels.groupBy("station_id").agg(
        F.count("*").alias("n_stops")
    )
    support_counts = (
        stations.support.join(stations.points, ["x", "y"])
        .groupBy("station_id")
        .agg(
            F.count_distinct("stop_id").alias("n_support"),
            F.count_distinct("feed").alias("n_feeds"),
        )
    )
    return member_counts.join(support_counts, "station_id").join(
        stations.footprints, "station_id"
    )


def station_candidates(stations: Stations) -> DataFrame:
    """Return each stop's candidate stations and their count, flagging the assigned station as ``chosen``."""
    counts = stations.candidates.groupBy("stop_id").agg(
        F.count("*").alias("n_candidates")
    )
    return (
        stations.candidates.join(counts, "stop_id")
        .join(stations.crosswalk.withColumnRenamed("station_id", "assigned"), "stop_id")
        .selectExpr(
            "stop_id", "station_id", "station_id = assigned AS chosen", "n_candidates"
        )
    )


def radius_sweep(points: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Compute clustering statistics for each catchment radius, evaluating all radii in a single pass."""
    max_distances = [2.0 * radius for radius in radii]
    feeds = points.groupBy("stop_id").agg(
        F.min("feed").alias("first_feed"), F.max("feed").alias("last_feed")
    )
    cluster_stats = (
        label_neighbourhoods(points, max_distances)
        .join(feeds, "stop_id")
        .groupBy("label", "reach")
        .agg(
            F.count("*").alias("n_stops"),
            F.expr("min(first_feed) <> max(last_feed) AS shared"),
        )
        .groupBy("reach")
        .agg(
            F.count("*").alias("n_stations"),
            F.expr("count_if(n_stops = 1) AS n_single"),
            F.count_if("shared").alias("n_shared"),
            F.max("n_stops").alias("max_stops"),
        )
    )
    radii_df = points.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(radii))).alias("radius_m")
    )
    return (
        radii_df.withColumn("reach", F.col("radius_m") * 2.0)
        .join(count_neighbour_pairs(points, max_distances), "reach", "left")
        .join(cluster_stats, "reach", "left")
        .drop("reach")
        .fillna(0)
    )


def count_neighbour_pairs(points: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count unordered pairs of distinct stop ids within each distance threshold (``reach``) without enumerating them.

    Ids with identical positions form one weighted group (``placement``), whose most shared position is its
    ``anchor``. A weighted neighbourhood sum counts the pairs whose anchors are within the threshold, which covers
    all stops concentrated at placeholder coordinates. Only pairs that match solely through a non-anchor position
    are enumerated.
    """
    positions = points.select("stop_id", "x", "y").distinct()
    stop_hashes = positions.groupBy("stop_id").agg(
        fingerprint("x", "y").alias("placement")
    )
    groups = (
        positions.join(stop_hashes, "stop_id")
        .groupBy("placement", "x", "y")
        .agg(F.count("*").alias("n_ids"))
    )
    groups = materialize(groups.join(positions.groupBy("x", "y").count(), ["x", "y"]))
    anchors = groups.groupBy("placement").agg(F.expr("max((count, x, y)) AS anchor"))
    group_expr = "(placement, n_ids, anchor) AS own"
    group_points = materialize(
        groups.join(anchors, "placement").selectExpr("x", "y", group_expr)
    )
    is_anchor = F.expr("x = own.anchor.x AND y = own.anchor.y")

    anchor_points = group_points.filter(is_anchor)
    sums = sum_within(
        anchor_points,
        anchor_points.selectExpr("x", "y", "own.n_ids AS n_near"),
        thresholds,
        "n_near",
    )
    anchor_pairs = anchor_points.join(sums, ["x", "y"]).selectExpr(
        "reach", "own.n_ids * (n_near - 1) AS ordered_pairs"
    )
    non_anchor_points = group_points.filter(~is_anchor).withColumnRenamed(
        "own", "partner"
    )
    other_pairs = (
        group_points.join(
            distinct_within(group_points, non_anchor_points, thresholds, "partner"),
            ["x", "y"],
        )
        .withColumns({axis: F.col(f"own.anchor.{axis}") for axis in "xy"})
        .filter(distance_to("partner.anchor.x", "partner.anchor.y") > F.col("reach"))
        .selectExpr(
            "reach", "least(own, partner) AS one", "greatest(own, partner) AS other"
        )
        .distinct()
        .selectExpr("reach", "2 * one.n_ids * other.n_ids AS ordered_pairs")
    )
    return (
        union_all([anchor_pairs, other_pairs])
        .groupBy("reach")
        .agg(F.expr("sum(ordered_pairs) div 2 AS n_pairs"))
    )


def get_surveyed_stops(survey: DataFrame, stations: Stations) -> DataFrame:
    """Return merged stops with exactly one ``site_id`` in a trimmed survey, and whether any entry is ``held_out``."""
    return (
        survey.withColumn(
            "stop_id",
            prefixed_id(
                F.col("feed"), F.col("stop_id"), stations.settings.id_separator
            ),
        )
        .groupBy("feed", "stop_id")
        .agg(
            *map(
                F.expr,
                [
                    "min(site_id) AS site_id",
                    "max(site_id) AS last",
                    "any(held_out IS TRUE) AS held_out",
                ],
            )
        )
        .filter("site_id = last")
        .join(stations.source, ["feed", "stop_id"], "left_semi")
        .drop("last")
    )


def fusion_errors(survey: DataFrame, stations: Stations) -> DataFrame:
    """Classify the clustering of each site in a trimmed survey as ``lost``, ``mixed``, ``split`` or ``right``."""
    surveyed = get_surveyed_stops(survey, stations)
    counts = materialize(
        surveyed.join(stations.crosswalk, "stop_id", "left")
        .groupBy("site_id", "station_id")
        .count()
    )
    finding = """CASE WHEN n_stations = 0 THEN 'lost' WHEN n_foreign > 0 THEN 'mixed'
                      WHEN n_stations > 1 THEN 'split' ELSE 'right' END"""
    return (
        counts.join(
            counts.groupBy("station_id").agg(F.sum("count").alias("n_surveyed")),
            "station_id",
            "left",
        )
        .groupBy("site_id")
        .agg(
            F.sum("count").alias("n_stops"),
            F.expr("sum(if(station_id IS NULL, count, 0)) AS n_unplaced"),
            F.count("station_id").alias("n_stations"),
            F.expr("sum(coalesce(n_surveyed - count, 0)) AS n_foreign"),
        )
        .withColumn("finding", F.expr(finding))
    )


def nearest_station(stops: DataFrame, stations: Stations) -> DataFrame:
    """Find the nearest station, with no distance limit, for each trimmed feed stop that is not part of a station."""
    merged_id = prefixed_id(
        F.col("feed"), F.col("stop_id"), stations.settings.id_separator
    )
    unmatched_stops = (
        stops.filter(
            F.col("stop_id").isNotNull() & is_within_bounds("stop_lat", "stop_lon")
        )
        .withColumn("merged_id", merged_id)
        .join(
            stations.points.selectExpr("feed", "stop_id AS merged_id"),
            ["feed", "merged_id"],
            "left_anti",
        )
        .groupBy("feed", "stop_id")
        .agg(F.min(F.struct("stop_lat", "stop_lon")).alias("place"))
        .select("feed", "stop_id", "place.*")
    )
    query_points = materialize(
        project_valid_points(unmatched_stops, grid=stations.settings.grid)
    )
    nearest = (
        join_nearest_points(query_points, stations.positions)
        .groupBy("x", "y")
        .agg(
            F.min("station_id").alias("station_id"),
            snap_to_zero(F.min("distance_m")).alias("distance_m"),
        )
    )
    return query_points.join(nearest, ["x", "y"], "left").select(
        "feed", "stop_id", "station_id", "distance_m"
    )


def assign_to_stations(
    points: DataFrame, positions: DataFrame, max_distance: float
) -> DataFrame:
    """Add each point's nearest ``station_id`` within ``max_distance``, if any, and the in-range count ``n_nearby``."""
    min_distance = F.min("distance_m").over(Window.partitionBy("x", "y"))
    nearby = (
        pairs_within(points.select("x", "y").distinct(), positions, max_distance)
        .withColumn("nearest", F.col("distance_m") <= min_distance + MILLIMETRE)
        .groupBy("x", "y")
        .agg(
            F.expr("min(if(nearest, station_id, NULL)) AS station_id"),
            F.count("*").alias("n_nearby"),
        )
    )
    return points.join(nearby, ["x", "y"], "left").fillna({"n_nearby": 0})


def station_name_variants(stations: Stations) -> DataFrame:
    """For stations with multiple normalized stop names, return each variant with its stop count and an example."""
    variants = (
        stations.points.withColumn("folded_name", normalize_name(F.col("stop_name")))
        .filter("folded_name <> ''")
        .join(stations.crosswalk, "stop_id")
        .groupBy("station_id", "folded_name")
        .agg(
            F.count_distinct("stop_id").alias("n_stops"),
            F.min("stop_name").alias("example"),
        )
    )
    return variants.join(
        variants.groupBy("station_id").count().filter("count > 1"),
        "station_id",
        "left_semi",
    )


def missed_station_merges(
    stations: Stations, within_m: float = 1000.0, max_edits: int = 2
) -> DataFrame:
    """Find pairs of nearby stations whose lowercased names have a Levenshtein distance of at most ``max_edits``."""
    names = stations.names.filter("stop_name IS NOT NULL").selectExpr(
        "station_id", "lower(stop_name) AS name"
    )
    named_stations = stations.positions.join(names, "station_id")
    other_stations = named_stations.withColumnsRenamed(
        {"station_id": "other_id", "name": "other_name"}
    )
    return (
        pairs_within(named_stations, other_stations, within_m)
        .filter("station_id < other_id")
        .withColumn("name_edits", F.levenshtein("name", "other_name", max_edits))
        .filter(F.col("name_edits").between(0, max_edits))
        .select(
            "station_id",
            "other_id",
            "name_edits",
            snap_to_zero(F.col("distance_m")).alias("distance_m"),
        )
    )


def stop_components(stations: Stations) -> DataFrame:
    """Find connected components of neighbouring stops, and count the stations each component was split into.

    Stops in a grid cell whose diagonal is within the distance threshold are all neighbours, so each stop
    only needs an edge to the minimum id of each cell in which it has a neighbour. This bounds the number
    of edges per position and yields the same components as using all pairs.
    """
    max_distance = stations.settings.reach_m
    binned = with_cell(stations.points, max_distance / 1.5)
    min_ids = binned.groupBy("cell_x", "cell_y").agg(F.min("stop_id").alias("target"))
    targets = distinct_within(
        stations.points,
        binned.join(min_ids, ["cell_x", "cell_y"]),
        [max_distance],
        "target",
    )
    edges = stations.points.join(targets, ["x", "y"]).selectExpr(
        "stop_id AS source", "target"
    )

    components = connected_components(edges).withColumnRenamed("node", "stop_id")
    members = stations.crosswalk.join(components, "stop_id", "left").selectExpr(
        "stop_id", "station_id", "coalesce(component, stop_id) AS component_id"
    )
    sizes = members.groupBy("component_id").agg(
        F.count("*").alias("n_stops"),
        F.count_distinct("station_id").alias("n_stations"),
    )
    return members.join(sizes, "component_id").select(
        "stop_id", "component_id", "n_stops", "n_stations"
    )

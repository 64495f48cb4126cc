"""Impact analysis for a rebuild: which stations are added, removed, split or merged, and how trip counts change.

A station's id comes from its smallest stop id, so it is not a stable key across rebuilds. An old and a new
station are *linked* if they share a stop, and each connected component of linked stations is classified as one group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.feeds import union_with_label
from railweave.operators.graph import connected_components
from railweave.operators.timetable import TRIP_KEY
from railweave.storage.workspace import materialize

_CHANGE_TYPE_SQL = """CASE WHEN n_old = 0 THEN 'added'
                  WHEN n_new = 0 THEN 'removed'
                  WHEN n_old > 1 AND n_new > 1 THEN 'regrouped'
                  WHEN n_old > 1 THEN 'merged'
                  WHEN n_new > 1 THEN 'split'
                  WHEN ids_differ THEN 'rekeyed'
                  ELSE 'kept' END"""


def map_old_to_new_stations(
    old_crosswalk: DataFrame, new_crosswalk: DataFrame
) -> DataFrame:
    """Map ``old_station_id`` to ``new_station_id``, with the number of shared stops as ``n_stops``."""
    return (
        old_crosswalk.withColumnRenamed("station_id", "old_station_id")
        .join(
            new_crosswalk.withColumnRenamed("station_id", "new_station_id"), "stop_id"
        )
        .groupBy("old_station_id", "new_station_id")
        .agg(F.count("*").alias("n_stops"))
    )


def rebuild_impact(
    station_mapping: DataFrame,
    crosswalks: tuple[DataFrame, DataFrame],
    calls: tuple[DataFrame, DataFrame],
) -> DataFrame:
    """Return old and new station and trip counts and the ``change`` type per group, keyed by its smallest stop id.

    ``crosswalks`` and ``calls`` are (old, new) pairs. A trip is counted once per group, even with multiple calls.
    """
    node = F.concat("side", "station_id").alias("node")
    all_stops, all_calls = (
        union_with_label(dict(zip(("old", "new"), pair)), "side")
        for pair in (crosswalks, calls)
    )
    edges = station_mapping.selectExpr(
        "'old' || old_station_id AS source", "'new' || new_station_id AS target"
    )
    stations = materialize(
        all_stops.groupBy(node, "side", "station_id")
        .agg(F.min("stop_id").alias("stop_id"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    trip_counts = (
        all_calls.select(node, "side", *TRIP_KEY)
        .join(stations.select("node", "component"), "node")
        .select("component", "side", *TRIP_KEY)
        .distinct()
        .groupBy("component")
        .agg(
            F.expr("count_if(side = 'old') AS old_trips"),
            F.expr("count_if(side = 'new') AS new_trips"),
        )
    )
    component_stats = stations.groupBy("component").agg(
        F.min("stop_id").alias("first_stop_id"),
        F.expr("count_if(side = 'old') AS n_old"),
        F.expr("count_if(side = 'new') AS n_new"),
        F.expr("min(station_id) <> max(station_id) AS ids_differ"),
    )
    return (
        component_stats.join(trip_counts, "component", "left")
        .fillna(0)
        .selectExpr(
            "first_stop_id",
            "n_old",
            "n_new",
            f"{_CHANGE_TYPE_SQL} AS change",
            "old_trips",
            "new_trips",
        )
    )

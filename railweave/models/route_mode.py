"""Classify routes as rail or non-rail from vehicle movement, to detect missing or incorrect route types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.feeds import FeedSet
from railweave.functions.text import prefixed_id
from railweave.models.folds import ModelResult, classify, cross_validate
from railweave.operators.merge import namespace_ids
from railweave.operators.projection import project_valid_points
from railweave.operators.timetable import (
    MIN_RUN_TIME_S,
    build_hops,
    placed_calls,
    with_distance,
)
from railweave.schema import EXTENDED_RAIL_TYPES, RAIL_TYPE
from railweave.storage.workspace import materialize

# Feed codes are directory names, so they cannot contain this character.
_SEPARATOR = "/"

_FEATURES = (
    "spacing_m IS NULL",
    "coalesce(ln(1 + spacing_m[0]), 0)",
    "coalesce(ln(1 + spacing_m[1]), 0)",
    "coalesce(ln(1 + speed_ms[0]), 0)",
    "coalesce(ln(1 + speed_ms[1]), 0)",
    "coalesce(dwelling, 0)",
)


def route_mode_model(feeds: FeedSet) -> ModelResult:
    """Score each route with a model trained only on other feeds' route types. Expects trimmed feeds."""
    is_rail = (F.col("route_type") == RAIL_TYPE) | F.col("route_type").between(
        *EXTENDED_RAIL_TYPES
    )
    routes = (
        feeds["routes"]
        .filter("route_id IS NOT NULL")
        .groupBy("feed", "route_id")
        .agg(F.bool_or(is_rail).alias("is_rail"))
        .withColumn("line", prefixed_id(F.col("feed"), F.col("route_id"), _SEPARATOR))
        .join(_build_movement_features(feeds), "line", "left")
    )
    scored = cross_validate(
        routes,
        ["feed"],
        lambda train_df, test_df: classify(
            train_df, test_df, _FEATURES, "is_rail", F.lit(0.5)
        ),
    )
    predictions = materialize(
        scored.selectExpr(
            "feed",
            "route_id",
            "is_rail",
            "score AS rail_score",
            "score >= 0.5 AS predicted_rail",
        )
    )
    metrics = predictions.selectExpr(
        "count(is_rail) AS n_labelled",
        "avg(int(predicted_rail)) FILTER (WHERE is_rail) AS rail_recall",
        "avg(int(NOT predicted_rail)) FILTER (WHERE NOT is_rail) AS other_recall",
    )
    return ModelResult(
        predictions,
        metrics.withColumn(
            "balanced_accuracy", F.expr("(rail_recall + other_recall) / 2")
        ),
    )


def _build_movement_features(feeds: FeedSet) -> DataFrame:
    """Compute each ``line``'s share of calls with dwell time and outlier-robust quantiles of stop spacing and speed."""
    stops, trips, stop_times = (
        namespace_ids(feeds[table], _SEPARATOR)
        for table in ("stops", "trips", "stop_times")
    )
    positions = materialize(
        project_valid_points(stops)
        .groupBy("stop_id")
        .agg(F.min(F.struct("x", "y")).alias("place"))
        .selectExpr("stop_id", "stop_id AS station_id", "place.*")
    )
    calls, ordering = placed_calls(
        stop_times, trips.filter("route_id IS NOT NULL"), positions
    )
    hop_features = (
        with_distance(build_hops(calls, ordering).filter("run_s >= 0"), positions)
        .groupBy("route_id")
        .agg(
            F.expr("percentile_approx(distance_m, array(0.25, 0.5)) AS spacing_m"),
            F.expr(
                f"percentile_approx(distance_m / greatest(run_s, {MIN_RUN_TIME_S}), array(0.5, 0.75)) AS speed_ms"
            ),
        )
    )
    dwell_features = calls.groupBy("route_id").agg(
        F.expr("avg(int(departure_s > arrival_s)) AS dwelling")
    )
    return hop_features.join(dwell_features, "route_id").withColumnRenamed(
        "route_id", "line"
    )

"""Entity resolution for stops: match them into stations by distance, name similarity and shared neighbours.

Training labels come from a survey if available, and otherwise from heuristics on the feeds. A pair is a match
if the stops are co-located, regardless of name, or share a name anywhere within the search radius. It is
a non-match if a train runs directly from one stop to the other, or to a match of the other.
The model then scores the ambiguous pairs, such as a stop with an abbreviated name 400 m away.

Stops with the same name in the same small grid cell are certain matches and are deduplicated into one *site*.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.functions.text import normalize_name, station_id
from railweave.models.folds import ModelResult, classify, cross_validate
from railweave.operators.graph import connected_components, undirected
from railweave.operators.proximity import CELL_KEY, pairs_within, with_cell
from railweave.operators.station_review import get_surveyed_stops
from railweave.operators.stations import Stations
from railweave.operators.timetable import MIN_RUN_TIME_S, build_hops, placed_calls
from railweave.storage.workspace import materialize

SITE_DISTANCE_M = 100.0
SAME_LOCATION_M = 30.0
SEARCH_RADIUS_M = 1500.0

_FEATURES = (
    "distance_m / 1000",
    "name_similarity",
    "name_contained",
    "neighbour_overlap",
)
_PAIR_KEY = ["source", "target"]


def stop_match_model(
    stop_times: DataFrame,
    trips: DataFrame,
    stations: Stations,
    survey: DataFrame | None = None,
) -> ModelResult:
    """Assign a ``station_id`` to every rail stop with coordinates, based on the predicted matches.

    ``match_score`` is the probability of the stop's best match, or null if it has no candidates, and
    ``radius_station_id`` is its station under the fixed-radius baseline. Each pair is scored by a model
    trained on other regions. The metrics compare the model with the baseline on the labelled pairs and
    on pairs with a held-out entry in the trimmed ``survey``, whose labels are never used for training.
    """
    stop_sites = materialize(_assign_stops_to_sites(stations.points))
    sites = materialize(
        stop_sites.groupBy("site", "name").agg(
            F.avg("x").alias("x"), F.avg("y").alias("y")
        )
    )
    calls, ordering = placed_calls(
        stop_times, trips, stop_sites.selectExpr("stop_id", "site AS station_id")
    )
    hops = build_hops(calls, ordering).filter(f"run_s >= {MIN_RUN_TIME_S}")
    edges = materialize(
        undirected(hops.selectExpr("from_station AS source", "to_station AS target"))
    )

    pairs = materialize(
        _with_neighbour_overlap(find_candidate_pairs(sites), edges, sites)
    )
    within_radius = F.col("distance_m") <= stations.settings.reach_m
    scored = materialize(
        cross_validate(
            with_cell(
                _with_ground_truth(
                    _with_weak_labels(pairs, edges), stop_sites, survey, stations
                ),
                10 * SEARCH_RADIUS_M,
            ),
            CELL_KEY,
            lambda train_df, test_df: classify(
                train_df, test_df, _FEATURES, "same", within_radius.cast("double")
            ),
        )
    )

    components = connected_components(scored.filter("score >= 0.5")).withColumnRenamed(
        "node", "site"
    )
    site_scores = scored.selectExpr("explode(array(source, target)) AS site", "score")
    best_scores = site_scores.groupBy("site").agg(F.max("score").alias("score"))
    predictions = (
        stop_sites.join(components, "site", "left")
        .join(best_scores, "site", "left")
        .join(
            stations.crosswalk.withColumnRenamed("station_id", "radius_station_id"),
            "stop_id",
        )
        .select(
            "stop_id",
            station_id(
                F.coalesce("component", "site"), stations.settings.station_prefix
            ).alias("station_id"),
            F.expr("if(n_members > 1, 1D, score) AS match_score"),
            "radius_station_id",
        )
    )
    pair_predictions = scored.select(
        "same",
        "truth",
        (F.col("score") >= 0.5).alias("model"),
        within_radius.alias("radius"),
    )
    metrics = (
        pair_predictions.unpivot(["same", "truth"], None, "method", "matched")
        .groupBy("method")
        .agg(
            F.count("same").alias("n_labelled"),
            F.expr("avg(int(matched)) FILTER (WHERE same) AS same_recall"),
            F.expr("avg(int(NOT matched)) FILTER (WHERE NOT same) AS different_recall"),
            F.count("truth").alias("n_held_out"),
            F.expr("avg(int(matched)) FILTER (WHERE truth) AS held_out_same_recall"),
            F.expr(
                "avg(int(NOT matched)) FILTER (WHERE NOT truth) AS held_out_different_recall"
            ),
        )
    )
    return ModelResult(predictions, metrics)


def _assign_stops_to_sites(points: DataFrame) -> DataFrame:
    """Return one row per stop id with its normalized ``name`` and ``site``, the smallest stop id in its group."""
    name = F.coalesce(normalize_name(F.col("stop_name")), F.lit("")).alias("name")
    stops = (
        points.groupBy("stop_id")
        .agg(F.max(F.struct(name, "x", "y")).alias("stop"))
        .select("stop_id", "stop.*")
    )
    stop_cells = with_cell(stops, SITE_DISTANCE_M)
    sites = stop_cells.groupBy("name", *CELL_KEY).agg(
        F.min("stop_id").alias("site"), F.count("*").alias("n_members")
    )
    return stop_cells.join(sites, ["name", *CELL_KEY]).drop(*CELL_KEY)


def find_candidate_pairs(sites: DataFrame) -> DataFrame:
    """Return all site pairs within the search radius, with name similarity features and the smaller id as ``source``.

    The criterion does not depend on density. Pairs in dense cells are spread across tasks to limit skew.
    """
    targets = sites.withColumnsRenamed({"site": "target", "name": "other_name"})
    return (
        pairs_within(
            sites.withColumnRenamed("site", "source"),
            targets,
            SEARCH_RADIUS_M,
            tiled=True,
        )
        .filter("source < target")
        .withColumn("both_named", F.expr("name <> '' AND other_name <> ''"))
        .selectExpr(
            *_PAIR_KEY,
            "x",
            "y",
            "distance_m",
            """if(both_named, 1 - levenshtein(name, other_name) / greatest(length(name), length(other_name)), 0.5D)
               AS name_similarity""",
            "both_named AND (contains(name, other_name) OR contains(other_name, name)) AS name_contained",
        )
    )


def _with_neighbour_overlap(
    pairs: DataFrame, edges: DataFrame, sites: DataFrame
) -> DataFrame:
    """Add ``neighbour_overlap``, the overlap coefficient of the two sites' sets of adjacent stop names."""
    named_sites = sites.filter("name <> ''").selectExpr(
        "site AS target", "name AS next_name"
    )
    neighbours = (
        edges.join(named_sites, "target").select("source", "next_name").distinct()
    )
    neighbours = neighbours.join(
        neighbours.groupBy("source").agg(F.count("*").alias("degree")), "source"
    )
    overlap = (
        pairs.join(neighbours, "source")
        .join(
            neighbours.withColumnsRenamed(
                {"source": "target", "degree": "other_degree"}
            ),
            ["target", "next_name"],
        )
        .groupBy(*_PAIR_KEY)
        .agg(
            F.expr("count(*) / first(least(degree, other_degree)) AS neighbour_overlap")
        )
    )
    return pairs.join(overlap, _PAIR_KEY, "left").fillna({"neighbour_overlap": 0.0})


def _with_weak_labels(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the heuristic label ``same``: true or false for high-confidence pairs, otherwise null."""
    match_condition = f"distance_m <= {SAME_LOCATION_M} OR name_similarity = 1"
    adjacent_pairs = undirected(edges.join(pairs, _PAIR_KEY, "left_semi"))
    matches = undirected(pairs.filter(match_condition)).selectExpr(
        "source AS target", "target AS twin"
    )
    adjacent_via_match = adjacent_pairs.join(matches, "target").selectExpr(
        "source", "twin AS target"
    )
    non_matches = undirected(adjacent_pairs.unionByName(adjacent_via_match))
    return (
        pairs.join(non_matches.withColumn("apart", F.lit(True)), _PAIR_KEY, "left")
        .withColumn(
            "same",
            F.expr(f"CASE WHEN {match_condition} THEN true WHEN apart THEN false END"),
        )
        .drop("apart")
    )


def _with_ground_truth(
    pairs: DataFrame,
    stop_sites: DataFrame,
    survey: DataFrame | None,
    stations: Stations,
) -> DataFrame:
    """Replace ``same`` with survey labels, if available. Labels for held-out pairs go in ``truth`` instead."""
    if survey is None or survey.isEmpty():
        return pairs.withColumn("truth", F.lit(None).cast("boolean"))
    surveyed_sites = (
        stop_sites.join(get_surveyed_stops(survey, stations), "stop_id")
        .groupBy("site")
        .agg(
            F.expr(
                "if(min(site_id) = max(site_id), (min(site_id) AS id, any(held_out) AS held_out), NULL)"
            )
        )
    )
    is_match = F.expr("one.id = other.id")
    is_held_out = F.expr("one.held_out OR other.held_out")
    return (
        pairs.join(surveyed_sites.toDF("source", "one"), "source", "left")
        .join(surveyed_sites.toDF("target", "other"), "target", "left")
        .withColumns(
            {
                "same": F.when(~is_held_out, is_match),
                "truth": F.when(is_held_out, is_match),
            }
        )
        .drop("one", "other")
    )

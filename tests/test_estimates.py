"""Tests for sketch accuracy against exact results and for model quality on held-out data."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from railweave.feeds import FeedSet
from railweave.models.route_mode import route_mode_model
from railweave.models.run_time import run_time_model
from railweave.models.station_profiles import station_profile_clusters
from railweave.models.stop_match import find_candidate_pairs, stop_match_model
from railweave.network import RailNetwork
from railweave.operators.stations import Stations
from railweave.plans import models, quality, timetable
from railweave.plans.definitions import build_sql_definition
from railweave.sources.warehouse import read_trimmed_feeds
from tests.compare import assert_same_rows, run_sql
from tests.datasets import (
    CALLS_SCHEMA,
    make_df,
    make_random_calls,
    read_rows,
    collect_rows,
)


@pytest.fixture(scope="module")
def hops(medium_dir):
    return run_sql(build_sql_definition("timed_hops"), medium_dir).to_pandas()


def test_distinct_counts_are_within_five_percent(spark, medium_dir):
    calls = run_sql(build_sql_definition("clean_stop_times"), medium_dir).to_pandas()
    estimates = {
        row[0]: row[1:]
        for row in collect_rows(quality.approx_feed_counts(spark, medium_dir))
    }
    assert set(estimates) == set(calls.feed)
    for feed, feed_calls in calls.groupby("feed"):
        n_departures = len(
            feed_calls[["stop_id", "departure_time"]].dropna().drop_duplicates()
        )
        assert estimates[feed][0] == len(feed_calls)
        exact_counts = (
            feed_calls.trip_id.nunique(),
            feed_calls.stop_id.nunique(),
            n_departures,
        )
        assert estimates[feed][1:] == pytest.approx(exact_counts, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, medium_dir, hops):
    estimates = {
        row[0]: row[1:]
        for row in collect_rows(timetable.approx_run_time_quantiles(spark, medium_dir))
    }
    for feed, times in hops[hops.run_s >= 0].groupby("feed").run_s:
        assert estimates[feed][0] == len(times)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates[feed][1:]):
            assert value in set(times)
            assert (times < value).mean() <= quantile + 0.01 and (
                times <= value
            ).mean() >= quantile - 0.01


def test_route_mode_model_is_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = models.route_mode_model(spark, medium_dir, f"{tmp_path}/out")
    pdf = scores.toPandas()
    accuracy = np.mean(
        [
            (group.predicted_rail == label).mean()
            for label, group in pdf.groupby("is_rail")
        ]
    )
    assert accuracy >= 0.85 and pdf.rail_score.between(0, 1).all()
    assert read_rows(f"{tmp_path}/out", "quality")[0][
        "balanced_accuracy"
    ] == pytest.approx(accuracy)

    feeds = read_trimmed_feeds(spark, medium_dir)
    relabelled_routes = feeds["routes"].withColumn(
        "route_type", F.expr("if(feed = 'NRX', 3, route_type)")
    )
    refit_scores = route_mode_model(feeds.replace(routes=relabelled_routes)).predictions
    feed_scores = [
        collect_rows(df.where("feed = 'NRX'").select("route_id", "rail_score"))
        for df in (scores, refit_scores)
    ]
    assert_same_rows(*feed_scores)


def test_routes_get_neutral_score_with_single_feed(spark):
    routes = make_df(
        spark,
        "routes",
        [("F", "1", None, None, None, 2), ("F", "2", None, None, None, None)],
    )
    assert sorted(
        collect_rows(route_mode_model(FeedSet.of(spark, routes=routes)).predictions)
    ) == [
        ("F", "1", True, 0.5, True),
        ("F", "2", None, 0.5, True),
    ]


def test_run_time_model_beats_median_baseline_without_label_leakage(
    spark, medium_dir, hops, tmp_path
):
    predictions = models.run_time_model(spark, medium_dir, f"{tmp_path}/out")
    pdf = predictions.toPandas()
    mape = (abs(pdf.predicted_s - pdf.run_s) / pdf.run_s).mean()
    assert len(pdf) == (hops.run_s > 0).sum()
    assert mape <= 0.8 * (abs(pdf.run_s.median() - pdf.run_s) / pdf.run_s).mean()
    assert read_rows(f"{tmp_path}/out", "quality")[0]["model_error"] == pytest.approx(
        mape
    )

    route = hops.route_id.mode()[0]
    network = RailNetwork.open(spark, medium_dir)
    slowed_calls = network.calls.withColumns(
        {
            column: F.expr(f"{column} * if(route_id = '{route}', 3, 1)")
            for column in ("arrival_s", "departure_s")
        }
    )
    refit_predictions = run_time_model(
        slowed_calls, network.stations.positions
    ).predictions
    is_on_route = F.col("trip_id").isin(list(set(hops[hops.route_id == route].trip_id)))
    assert_same_rows(
        *(
            collect_rows(df.where(is_on_route).drop("run_s"))
            for df in (predictions, refit_predictions)
        ),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("n_routes", [1, 3])
def test_run_time_model_handles_minimal_training_data(spark, n_routes):
    calls = [
        ("F", f"t{route}", seq, f"s{seq}", f"r{route}", None, 60 * seq, 60 * seq)
        for route in range(n_routes)
        for seq in (1, 2)
    ]
    positions = make_df(
        spark,
        "station_id string, x double, y double",
        [("s1", 0.0, 0.0), ("s2", 900.0, 0.0)],
    )
    predicted = [
        row[-1]
        for row in collect_rows(
            run_time_model(make_df(spark, CALLS_SCHEMA, calls), positions).predictions
        )
    ]
    assert len(predicted) == n_routes and all(
        30 < seconds < 120 for seconds in predicted
    )


def lloyd_cost(profiles: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(profiles, 6, replace=False)
    for _ in range(100):
        sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                profiles[sq_distances.argmin(axis=1) == k].mean(axis=0)
                for k in set(sq_distances.argmin(axis=1))
            ]
        )
    return sq_distances.min(axis=1).sum()


def test_station_clustering_cost_is_close_to_k_means_with_restarts(spark, medium_dir):
    clusters = (
        models.station_profile_clusters(spark, medium_dir)
        .toPandas()
        .set_index("station_id")
        .sort_index()
    )
    calls = run_sql(build_sql_definition("timed_calls"), medium_dir).to_pandas()
    counts = (
        calls.groupby(["station_id", calls.departure_s // 3600 % 24])
        .size()
        .unstack(fill_value=0)
        .sort_index()
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    distances = np.linalg.norm(
        profiles - profiles.groupby(clusters.cluster_id).transform("mean"), axis=1
    )
    assert list(clusters.n_calls) == list(counts.sum(axis=1)) and set(
        clusters.cluster_id
    ) <= set(range(6))
    assert list(clusters.distance) == pytest.approx(list(distances))
    assert (distances**2).sum() <= 1.2 * min(
        lloyd_cost(profiles.to_numpy(), seed) for seed in range(10)
    )


def test_fewer_stations_than_clusters(spark):
    calls = make_df(spark, CALLS_SCHEMA, make_random_calls(seed=1, n_stations=2))
    assert [row[-1] for row in collect_rows(station_profile_clusters(calls))] == [
        0.0,
        0.0,
    ]


def test_stop_match_model_beats_radius_baseline_on_ground_truth(spark):
    # Synthetic lines published by three feeds, with closely spaced stations and per-feed coordinate and name noise.
    rng = np.random.default_rng(2)
    stops, stop_times, trips = [], [], []
    for line in range(30):
        eastings = np.cumsum(rng.choice([240, 700, 1200], 8))
        names = ["".join(rng.choice(list("abcdeiklmnoprstuwyz"), 9)) for _ in eastings]
        for feed, noise_std_m in {"A": 3, "B": 12, "C": 220}.items():
            trips.append((feed, "r", "d", f"{feed}{line}", None, None))
            for seq, name in enumerate(names):
                x, y = rng.normal([eastings[seq], line * 20_000], noise_std_m)
                name_variant = name + rng.choice(["", "", " st.", " peron 2"]) * (
                    feed != "A"
                )
                stops.append(
                    (
                        feed,
                        f"{feed}:{line}-{seq}",
                        name_variant,
                        48 + y / 111_200,
                        19 + x / 70_000,
                    )
                )
                stop_times.append(
                    (
                        feed,
                        f"{feed}{line}",
                        f"6:{2 * seq:02d}:00",
                        None,
                        stops[-1][1],
                        seq,
                    )
                )
    stations = Stations(make_df(spark, "stops", stops))
    result = stop_match_model(
        make_df(spark, "stop_times", stop_times),
        make_df(spark, "trips", trips),
        stations,
    )

    def compute_station_recall(column: str) -> float:
        groups = defaultdict(list)
        for stop_id, station in collect_rows(
            result.predictions.select("stop_id", column)
        ):
            groups[station].append(stop_id[2:])
        return sum(members == members[:1] * 3 for members in groups.values()) / (
            len(stops) / 3
        )

    assert compute_station_recall("station_id") >= 0.9
    assert compute_station_recall("radius_station_id") < 0.6


def test_stop_match_model_covers_all_stops_and_reports_quality(
    spark, medium_dir, tmp_path
):
    matches = models.stop_match_model(spark, medium_dir, f"{tmp_path}/out")
    crosswalk = RailNetwork.open(spark, medium_dir).stations.crosswalk
    assert_same_rows(
        collect_rows(matches.select("stop_id", "radius_station_id")),
        collect_rows(crosswalk),
    )
    rows = read_rows(f"{tmp_path}/out", "quality")
    scores = {
        row["method"]: row["same_recall"] + row["different_recall"] for row in rows
    }
    assert scores["model"] > scores["radius"]
    held_out_scores = {
        row["method"]: row["held_out_same_recall"] + row["held_out_different_recall"]
        for row in rows
    }
    assert held_out_scores["model"] > held_out_scores["radius"]


@pytest.mark.parametrize("n_sites", [256, 257, 600])
def test_no_candidate_pairs_are_dropped_in_dense_areas(spark, n_sites):
    sites = [
        ("a", "krakowglowny", 10.0, 10.0),
        ("b", "dworzeckrakowglowny", 15.0, 10.0),
    ]
    sites += [(f"w{i}", f"warszawa{i}", 20.0 + i, 20.0) for i in range(n_sites - 2)]
    pairs = find_candidate_pairs(
        make_df(spark, "site string, name string, x double, y double", sites)
    )
    actual = collect_rows(pairs.select("source", "target"))
    assert ("a", "b") in actual and len(actual) == len(set(actual)) == n_sites * (
        n_sites - 1
    ) // 2

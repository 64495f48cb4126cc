"""Tests for timetable shuffle counts and per-task memory usage. All rows are synthetic."""

import copy
import re
import tracemalloc
from zipfile import ZipFile

import pytest
from pyspark.sql import DataFrameWriter

from railweave import parallel
from railweave.feeds import FeedSet
from railweave.jobs.build import build_from_manifest
from railweave.models.route_mode import route_mode_model
from railweave.network import RailNetwork
from railweave.operators.service import cross_feed_transfers
from railweave.operators.timetable import collapse_repeated_calls, placed_calls
from railweave.plans.index import QUERIES
from railweave.sources.row_io import flat_map_rows
from tests.compare import assert_same_rows
from tests.datasets import CALLS_SCHEMA, CARRIER_FEED, RUN_TIME, make_df, collect_rows
from tests.test_physical_plans import plan_of

# Stops b and bb are two platforms of the same station, served by both feeds. Trip v has decreasing stop times.
STOPS = {"a": 51.9, "b": 52.1, "bb": 52.1001, "c": 52.2}
TRIPS = {
    ("F", "t"): [("a", "8:00:00"), ("b", "8:20:00"), ("bb", "8:22:00")],
    ("F", "v"): [("b", "7:20:00"), ("a", "7:00:00")],
    ("G", "u"): [("b", "8:30:00"), ("c", "8:40:00")],
}


@pytest.fixture(scope="module")
def fused(spark):
    calls = [
        (*trip, time, time, stop, n)
        for trip, stops in TRIPS.items()
        for n, (stop, time) in enumerate(stops, 1)
    ]
    tables = {
        "routes": [(feed, "r", None, "R", None, 2) for feed in "FG"],
        "trips": [(feed, "r", "d", trip, None, "s") for feed, trip in TRIPS],
        "stop_times": calls,
        "stops": [
            (feed, stop, stop, lat, 19.5)
            for feed in "FG"
            for stop, lat in STOPS.items()
        ],
        "calendar": [(feed, "d", *[1] * 7, "20250301", "20250331") for feed in "FG"],
        "shapes": [("G", "s", 52.1, 19.5, 1), ("G", "s", 52.2, 19.5, 2)],
    }
    feeds = FeedSet.of(
        spark, **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )
    network = RailNetwork(feeds, make_df(spark, "feed_files", []))
    assert network.stations.positions.count() == 3
    return network


@pytest.fixture
def run(spark, fused, tmp_path, monkeypatch):
    """Return a query runner for a network whose stations are already computed but whose calls are not."""
    monkeypatch.setattr(RailNetwork, "open", lambda *_: copy.copy(fused))
    return lambda name, **options: QUERIES[name](spark, str(tmp_path), **options)


@pytest.fixture
def plans(monkeypatch, nothing_is_small):
    """Capture the physical plan of each DataFrame written to Parquet."""
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans.append(plan_of(writer._df))
        write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def count_shuffles(column: str, *plans: str) -> int:
    """Count the shuffles in the given plans whose input includes the column."""
    return sum(
        len(re.findall(rf"\) Exchange\nInput.*\b{column}#", plan)) for plan in plans
    )


def test_repair_validates_trips_without_reshuffling_calls(spark, run, plans, tmp_path):
    outcomes = collect_rows(run("repair_merged_feed", out=f"{tmp_path}/out"))
    expected = [
        ("F", "Ft", "kept", 2, None),
        ("F", "Fv", "backwards", 2, None),
        ("G", "Gu", "kept", 2, "Gs"),
    ]
    assert_same_rows(outcomes, expected)
    stop_times = spark.read.parquet(f"{tmp_path}/out/stop_times.parquet").select(
        "trip_id", "stop_sequence"
    )
    assert_same_rows(
        collect_rows(stop_times), [("Ft", 1), ("Ft", 2), ("Gu", 1), ("Gu", 2)]
    )
    assert (
        count_shuffles("arrival_s", *(plan for plan in plans if "_mask" not in plan))
        == 0
    )


@pytest.mark.parametrize("n_words", [1, 1024])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(parallel, "SCREEN_WORDS", n_words)
    rows = [(key, value) for key in [None, *range(300)] for value in (1, 1, 2)]
    excluded_keys = make_df(
        spark, "key int", [(key,) for key in [None, 0, *range(0, 300, 3)]]
    )
    actual = parallel.bloom_anti_join(
        make_df(spark, "key int, value int", rows), excluded_keys, ["key"]
    )
    assert_same_rows(
        collect_rows(actual),
        [(key, value) for key, value in rows if key is None or key % 3],
    )


def test_run_time_model_shuffles_predictions_once(run, plans):
    predictions = run("run_time_model").filter("predicted_s > 0").drop("predicted_s")
    assert_same_rows(
        collect_rows(predictions), [("F", "Ft", 1, 1200), ("G", "Gu", 1, 600)]
    )
    assert (
        count_shuffles("arrival_s", *plans) == 0
        and count_shuffles("predicted_s", *plans) == 1
    )


def test_transfers_are_matched_without_shuffling_buckets(run, plans):
    transfers = run("cross_feed_transfers")
    assert count_shuffles("bucket", plan_of(transfers)) == 0
    assert count_shuffles("stop_sequence", plan_of(transfers), *plans) == 1
    assert_same_rows(collect_rows(transfers), [("n_Fb", "F", "G", 2, 480, 540.0)])


@pytest.mark.parametrize("rows_per_task", [8, 400, 40_000])
def test_hub_transfers_are_matched_across_time_partitions(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", rows_per_task)
    arrivals = range(0, 30_000, 150)
    departures = [200, 7499, 7500, 7500, 8999, 9000, *range(14_000, 30_000, 1100)]
    trips = [("F", time, ["a", "hub"]) for time in arrivals] + [
        ("G", time, ["hub", "c"]) for time in departures
    ]
    calls = [
        (feed, f"t{trip}", n, stop, "r", "d", time, time)
        for trip, (feed, time, stops) in enumerate(trips)
        for n, stop in enumerate(stops)
    ]
    waits_by_arrival = [
        [
            departure - arrival
            for departure in departures
            if 300 <= departure - arrival <= 1800
        ]
        for arrival in arrivals
    ]
    min_waits = [min(waits) for waits in waits_by_arrival if waits]
    actual = cross_feed_transfers(make_df(spark, CALLS_SCHEMA, calls))
    assert_same_rows(
        collect_rows(actual),
        [
            (
                "hub",
                "F",
                "G",
                len(min_waits),
                min(min_waits),
                sum(min_waits) / len(min_waits),
            )
        ],
    )


def test_build_reads_archives_with_one_python_worker_per_task(spark, plans, tmp_path):
    with ZipFile(tmp_path / "rail.zip", "w") as archive:
        for name, text in CARRIER_FEED.items():
            archive.writestr(name, text)
    manifest_schema = "entry_id bigint, feed string, source_type string, address string"
    build = build_from_manifest(
        make_df(spark, manifest_schema, [(1, "A", "F", "rail")]),
        str(tmp_path),
        f"{tmp_path}/o",
        RUN_TIME,
    )
    assert (
        dict(collect_rows(build.members.select("file_name", "n_rows")))[
            "stop_times.txt"
        ]
        == 3
    )
    assert (
        max(
            len(re.findall(r"\) MapInArrow", plan))
            for plan in plans
            if "withdrawn" in plan
        )
        == 1
    )


def test_route_mode_model_computes_hops_without_reshuffling_calls(fused, plans):
    predictions = route_mode_model(fused.feeds).predictions
    assert_same_rows(
        collect_rows(predictions), [(feed, "r", True, 0.5, True) for feed in "FG"]
    )
    assert count_shuffles("arrival_s", *plans) == 0


def test_stop_matching_shuffles_timetable_once(run, plans):
    station_by_stop = dict(
        collect_rows(run("stop_match_model").select("stop_id", "station_id"))
    )
    assert station_by_stop == {
        "Fa": "n_Fa",
        "Fb": "n_Fb",
        "Fbb": "n_Fb",
        "Gb": "n_Fb",
        "Gc": "n_Gc",
    }
    assert count_shuffles("stop_sequence", *plans) == 1


@pytest.mark.parametrize(("n_results", "n_bytes"), [(40, 1 << 20), (400_000, 0)])
def test_flat_map_rows_streams_results_in_bounded_memory(spark, n_results, n_bytes):
    def generate_rows(_):
        tracemalloc.start()
        for _ in range(n_results):
            yield bytes(n_bytes), tracemalloc.get_traced_memory()[0]
        tracemalloc.stop()

    results = flat_map_rows(
        spark.range(1, numPartitions=1),
        generate_rows,
        ["id"],
        "data binary, held bigint",
    )
    [(n_rows, peak_bytes)] = collect_rows(
        results.selectExpr("count(data)", "max(held)")
    )
    assert n_rows == n_results and peak_bytes < 8 << 20


def test_repeated_calls_are_collapsed_without_extra_shuffle(run, plans):
    collapsed = run("collapse_repeated_calls")
    assert not plans and count_shuffles("stop_sequence", plan_of(collapsed)) == 1
    expected = [
        ("F", "Ft", 1, "n_Fa", 28_800, 28_800, 1),
        ("F", "Ft", 2, "n_Fb", 30_000, 30_120, 2),
    ]
    assert_same_rows(collect_rows(collapsed.filter("trip_id = 'Ft'")), expected)


@pytest.mark.parametrize("rows_per_task", [8, 100])
def test_trip_is_split_only_if_it_exceeds_rows_per_task(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", rows_per_task)
    calls, ordering = placed_calls(
        make_df(
            spark,
            "stop_times",
            [
                ("F", "t", f"0:00:{n:02}", None, "ab"[n // 10], 9000 * n)
                for n in range(20)
            ],
        ),
        make_df(spark, "trips", [("F", "r", None, "t", None, None)]),
        make_df(spark, "stop_id string, station_id string", [("a", "A"), ("b", "B")]),
    )
    assert ordering.is_short == (rows_per_task == 100)
    expected = [("F", "t", 1, "A", 0, 9, 10), ("F", "t", 2, "B", 10, 19, 10)]
    assert_same_rows(collect_rows(collapse_repeated_calls(calls, ordering)), expected)

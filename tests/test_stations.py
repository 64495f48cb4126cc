"""Tests for clustering stops into stations."""

from dataclasses import replace

import pytest

from railweave.config import DEFAULTS, Settings
from railweave.operators.projection import rename_to_lat_lon, unproject_points
from railweave.operators.station_review import station_candidates, stop_components
from railweave.operators.stations import Stations, remap_stop_times
from tests.datasets import make_df, collect_rows

CHAINED_STOPS = [
    ("A", "delta", 0),
    ("B", "charlie", 200),
    ("C", "bravo", 400),
    ("D", "ALFA-ONE", 600),
]


def build_collinear_stations(spark, stops, settings=DEFAULTS):
    """Build stations from (stop ID, name, eastward offset in metres) tuples."""
    rows = [
        ("F", stop_id, name, 500_000.0 + offset_m, 460_000.0)
        for stop_id, name, offset_m in stops
    ]
    projected_df = make_df(
        spark, "feed string, stop_id string, stop_name string, x double, y double", rows
    )
    return Stations(rename_to_lat_lon(unproject_points(projected_df)), settings)


@pytest.fixture(scope="module")
def chain(spark):
    return build_collinear_stations(spark, CHAINED_STOPS + CHAINED_STOPS[:2])


def test_labels_propagate_only_one_hop(chain):
    assert dict(collect_rows(chain.crosswalk)) == {
        "A": "n_A",
        "B": "n_A",
        "C": "n_B",
        "D": "n_C",
    }


def test_name_and_position_are_derived_from_supporting_stops(chain):
    assert dict(collect_rows(chain.names)) == {
        "n_A": "Bravo",
        "n_B": "Alfa-One",
        "n_C": "Alfa-One",
    }
    offsets_m = {
        station_id: x - 500_000 for station_id, x, _ in collect_rows(chain.positions)
    }
    assert offsets_m == pytest.approx({"n_A": 200, "n_B": 400, "n_C": 500}, abs=1e-3)


def test_chained_stops_have_multiple_candidates_but_one_connected_component(chain):
    candidate_counts = dict(
        collect_rows(station_candidates(chain).select("stop_id", "n_candidates"))
    )
    assert candidate_counts == {"A": 2, "B": 3, "C": 3, "D": 3}
    assert {row[1:] for row in collect_rows(stop_components(chain))} == {("A", 4, 3)}


def test_min_id_preference_leaves_other_stations_unused(spark):
    stations = build_collinear_stations(
        spark, CHAINED_STOPS, replace(DEFAULTS, prefer="min_id")
    )
    assert set(dict(collect_rows(stations.crosswalk)).values()) == {"n_A"}
    assert stations.ids.count() == 3


@pytest.mark.parametrize(
    ("radius", "fused"), [(130.0, {"A9"}), (131.0, {"A9", "Ł"}), (100.0, set())]
)
def test_radius_controls_merging_and_ids_compare_by_code_point(spark, radius, fused):
    stops = [
        ("A9", None, 0),
        ("A10", None, 259.99),
        ("Ł", None, 5000),
        ("Z", None, 5260.01),
    ]
    crosswalk = collect_rows(
        build_collinear_stations(spark, stops, Settings(radius_m=radius)).crosswalk
    )
    assert {
        stop_id for stop_id, station_id in crosswalk if station_id != f"n_{stop_id}"
    } == fused


def test_stop_id_with_two_positions_maps_to_one_station(spark):
    stations = build_collinear_stations(
        spark, [("A", "a", 0), ("M", "m", 100), ("M", "m", 9000), ("Z", "z", 9100)]
    )
    assert sorted(collect_rows(stations.crosswalk)) == [
        ("A", "n_A"),
        ("M", "n_A"),
        ("Z", "n_M"),
    ]


def test_calls_at_unlocated_or_unknown_stops_have_null_station(spark):
    stops = [
        ("F", "ok", "a", 52.0, 19.0),
        ("F", "nan", "b", float("nan"), 19.0),
        ("F", "zero", "c", 0.0, 0.0),
    ]
    stations = Stations(make_df(spark, "stops", stops))
    calls = [
        ("F", "t", "25:10:00", None, stop_id, seq)
        for seq, stop_id in enumerate(["ok", "ok", "nan", "other", None])
    ]
    remapped_df = remap_stop_times(
        make_df(spark, "stop_times", calls), stations.crosswalk
    ).orderBy("stop_sequence")
    assert [row[4] for row in collect_rows(remapped_df)] == [
        "n_ok",
        "n_ok",
        None,
        None,
        None,
    ]
    assert {row[1] for row in collect_rows(stations.unlocated)} == {"nan", "zero"}


@pytest.mark.parametrize(
    "options", [{"radius_m": 0}, {"radius_m": float("nan")}, {"prefer": "first"}]
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        Settings(**options)

"""Test shape simplification, shape inference and snapping stations to shapes."""

import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from railweave.operators import along_shape
from railweave.operators.along_shape import snap_stations_to_line
from railweave.storage.workspace import materialize
from tests.datasets import collect_rows


def offset(point: complex, start: complex, end: complex) -> float:
    fraction = (
        np.clip(((point - start) / (end - start)).real, 0, 1) if start != end else 0
    )
    return abs(point - start - fraction * (end - start))


def douglas_peucker_size(line: list[complex]) -> int:
    errors = [offset(point, line[0], line[-1]) for point in line[1:-1]]
    if not errors or max(errors) <= 25:
        return min(len(line), 2)
    split_index = errors.index(max(errors)) + 1
    return (
        douglas_peucker_size(line[: split_index + 1])
        + douglas_peucker_size(line[split_index:])
        - 1
    )


@pytest.mark.parametrize("seed", range(20))
def test_snapping_is_monotonic_and_near_optimal_on_random_lines(seed):
    rng = np.random.default_rng(seed)
    line, stations = (
        rng.uniform(0, 2000, (size, 2)) @ [1, 1j] for size in (rng.integers(2, 9), 7)
    )
    line = np.repeat(line, 2)
    along_m, offsets = snap_stations_to_line(line, stations)

    vertex_distances = np.concatenate([[0], np.cumsum(np.abs(np.diff(line)))])
    samples = np.interp(
        np.arange(0, vertex_distances[-1], 0.05), vertex_distances, line
    )
    min_costs = 0
    for station in stations:
        min_costs = np.minimum.accumulate(min_costs + np.abs(samples - station))
    assert (
        0 <= along_m[0]
        and (np.diff(along_m) >= 0).all()
        and along_m[-1] <= vertex_distances[-1]
    )
    assert offsets == pytest.approx(
        np.abs(np.interp(along_m, vertex_distances, line) - stations)
    )
    assert offsets.sum() <= min_costs[-1] + len(stations)


@pytest.mark.parametrize("seed", range(10))
def test_snapping_does_not_depend_on_block_size(seed, monkeypatch):
    line, stations = np.random.default_rng(seed).uniform(0, 2000, (2, 30, 2)) @ [1, 1j]
    expected = snap_stations_to_line(line, stations)
    monkeypatch.setattr(along_shape, "_CELLS_AT_ONCE", 1)
    assert np.array_equal(snap_stations_to_line(line, stations), expected)


def test_snapping_long_trip_uses_bounded_memory():
    line = np.linspace(0, 100_000, 1001) + 0j
    expected_along_m = np.linspace(0, 100_000, 20_000)
    tracemalloc.start()
    try:
        along_m, offsets = snap_stations_to_line(line, expected_along_m + 5j)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.allclose(along_m, expected_along_m) and np.allclose(offsets, 5)
    assert peak_bytes < 64 << 20


def make_skewed_shape_tables(spark) -> tuple:
    """Build calls, positions, trips and points for 3,000 distinct 8-stop patterns, 30 m from one straight shape."""
    calls_df = spark.range(24_000).selectExpr(
        "'A' AS feed",
        "string(id div 8) AS trip_id",
        "int(id % 8) AS stop_sequence",
        "id div 8 + id % 8 AS station_id",
    )
    positions_df = spark.range(3007).selectExpr(
        "id AS station_id", "100D * id AS x", "30D AS y"
    )
    trips_df = spark.range(3000).selectExpr(
        "'A' AS feed", "string(id) AS trip_id", "'s' AS shape_id"
    )
    points_df = spark.range(32).selectExpr(
        "'A' AS feed",
        "'s' AS shape_id",
        "int(id) AS shape_pt_sequence",
        "10000D * id AS x",
        "0D AS y",
    )
    return tuple(map(materialize, (calls_df, positions_df, trips_df, points_df)))


def test_every_batch_of_skewed_shape_receives_all_shape_points(spark):
    located_df = along_shape.locate_calls_along_shapes(*make_skewed_shape_tables(spark))
    errors_df = located_df.selectExpr(
        "round(along_m - 100 * (int(trip_id) + stop_sequence), 6)",
        "round(offset_m - 30, 6)",
    )
    assert collect_rows(errors_df) == [(0, 0)] * 24_000


def test_stop_patterns_of_skewed_shape_are_balanced_across_tasks(
    spark, monkeypatch, nothing_is_small
):
    place_bundle = along_shape._place_bundle

    def replace_offset_with_partition_id(batch: pa.Table) -> pa.Table:
        located = place_bundle(batch).drop_columns("offset_m")
        partition_id = float(TaskContext.get().partitionId())
        return located.append_column("offset_m", pa.repeat(partition_id, len(located)))

    monkeypatch.setattr(along_shape, "_place_bundle", replace_offset_with_partition_id)
    located_df = along_shape.locate_calls_along_shapes(*make_skewed_shape_tables(spark))
    partition_sizes = [
        n_rows for _, n_rows in collect_rows(located_df.groupBy("offset_m").count())
    ]
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == 24_000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )

"""Compare spatial searches and disc unions with brute force, including dense clusters and cell boundary points."""

import math
import random

import numpy as np
import pytest

from railweave.operators.footprints import (
    drop_interior_discs,
    compute_footprint_centroids,
)
from railweave.operators.nearest import join_nearest_points, join_nearest_segments
from railweave.operators.proximity import (
    distinct_within,
    min_within,
    pairs_within,
    sum_within,
)
from tests.compare import assert_same_rows
from tests.datasets import make_df, collect_rows

SEARCH_RADII = [100.0, 260.0]


def make_random_points(seed: int) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    coords = [(rng.uniform(-2000, 2000), rng.uniform(-2000, 2000)) for _ in range(80)]
    coords += [(rng.gauss(0, 150), rng.gauss(0, 150)) for _ in range(250)]
    return coords + [(260.0 * i, 520.0) for i in range(-3, 4)] + [(5.0, 5.0)] * 20


POINTS = [
    (x, y, point_id, f"g{point_id % 7}")
    for point_id, (x, y) in enumerate(make_random_points(1))
]
EXPECTED_NEIGHBOURS = {
    (x, y, radius): [
        point for point in POINTS if math.dist((x, y), point[:2]) <= radius
    ]
    for x, y, _, _ in POINTS
    for radius in SEARCH_RADII
}


@pytest.fixture(scope="module")
def points(spark):
    return make_df(spark, "x double, y double, number int, team string", POINTS)


def test_pairs_within_radius(points):
    pairs_df = pairs_within(
        points, points.selectExpr("x", "y", "number AS other"), 260.0
    ).select("number", "other")
    expected = [
        (point_id, other[2])
        for x, y, point_id, _ in POINTS
        for other in EXPECTED_NEIGHBOURS[x, y, 260.0]
    ]
    assert_same_rows(collect_rows(pairs_df), expected)


@pytest.mark.parametrize("capacity", [6, 1000])
def test_min_within_radius(points, capacity):
    expected = [
        (*probe, min(point[2] for point in neighbours))
        for probe, neighbours in EXPECTED_NEIGHBOURS.items()
    ]
    assert_same_rows(
        collect_rows(
            min_within(points, points, SEARCH_RADII, "number", capacity=capacity)
        ),
        expected,
    )


@pytest.mark.parametrize("capacity", [6, 1000])
def test_sum_within_radius(points, capacity):
    expected = [
        (*probe, sum(point[2] for point in neighbours))
        for probe, neighbours in EXPECTED_NEIGHBOURS.items()
    ]
    assert_same_rows(
        collect_rows(sum_within(points, points, SEARCH_RADII, "number", capacity)),
        expected,
    )


@pytest.mark.parametrize("capacity", [2, 1000])
def test_distinct_values_within_radius(points, capacity):
    expected = {
        (*probe, point[3])
        for probe, neighbours in EXPECTED_NEIGHBOURS.items()
        for point in neighbours
    }
    assert_same_rows(
        collect_rows(distinct_within(points, points, SEARCH_RADII, "team", capacity)),
        list(expected),
    )


def test_nearest_point_join_handles_ties_and_distant_probes(spark, points):
    probes = [
        *make_random_points(2)[:120],
        (5.0, 5.0),
        (130.0, 520.0),
        (-1.2e6, 2.5e6),
        (3e5, -10.0),
    ]
    expected = []
    for probe in probes:
        min_dist = min(math.dist(probe, point[:2]) for point in POINTS)
        expected += [
            (*probe, point[2], min_dist)
            for point in POINTS
            if math.dist(probe, point[:2]) <= min_dist + 0.001
        ]
    result_df = join_nearest_points(
        make_df(spark, "x double, y double", probes), points, capacity=25
    )
    assert_same_rows(
        collect_rows(result_df.select("x", "y", "number", "distance_m")), expected
    )


def test_nearest_segment_may_start_far_from_the_probe(spark):
    segments = [("a", -9e4, 10.0, 9e4, 10.0), ("b", 3.0, 4.0, 3.0, 4.0)]
    segments += [("a", float(i), 50.0, i + 1.0, 50.0) for i in range(40)]
    result_df = join_nearest_segments(
        make_df(
            spark,
            "line string, x double, y double",
            [("a", 0.0, 0.0), ("b", 0.0, 0.0), ("none", 0.0, 0.0)],
        ),
        make_df(
            spark, "line string, x0 double, y0 double, x1 double, y1 double", segments
        ),
        on=["line"],
        capacity=32,
    )
    assert dict(collect_rows(result_df.select("line", "distance_m"))) == {
        "a": 10.0,
        "b": 5.0,
    }


def test_footprint_areas_and_centroids_match_known_values(spark):
    cases = {
        "one": ([(0, 0)], (53092.916, 0, 0)),
        "two": ([(0, 0), (100, 0)], (78436.856, 50, 0)),
        "touching": ([(0, 0), (260, 0)], (106185.832, 130, 0)),
        "apart": ([(0, 0), (0, 5000)], (106185.832, 0, 2500)),
        "not the mean": ([(0, 0), (10, 0), (200, 0)], (100250.449, 99.759, 0)),
        "corner": ([(0, 0), (200, 0), (0, 100)], (123816.687, 79.399, 31.081)),
        "chain": ([(0, 0), (200, 0), (400, 0)], (145647.633, 200, 0)),
        "ring with a hole": (
            [(0, 0), (250, 0), (250, 250), (0, 250), (10, 0)],
            (212150.635, 124.769, 123.978),
        ),
    }
    discs = [
        (name, 6e5 + x, 4e5 + y)
        for name, (centres, _) in cases.items()
        for x, y in centres
    ]
    actual = collect_rows(
        compute_footprint_centroids(
            make_df(spark, "name string, x double, y double", discs), "name", 130.0
        )
    )
    assert {name: (area, x - 6e5, y - 4e5) for name, area, x, y in actual} == {
        name: pytest.approx(expected, abs=0.001)
        for name, (_, expected) in cases.items()
    }


def test_dropping_interior_discs_preserves_area_and_centroid(spark):
    rng = random.Random(5)
    centres = [(rng.gauss(0, 40), rng.gauss(0, 40)) for _ in range(500)]
    centres += [
        (900 + 200 * math.cos(angle), 200 * math.sin(angle)) for angle in range(7)
    ] + [(900.0, 0.0)]
    discs_df = make_df(
        spark,
        "name string, x double, y double",
        [("heap", *centre) for centre in centres],
    )
    pruned_df = drop_interior_discs(discs_df, "name", 130.0, batch=40)
    assert pruned_df.count() < 200

    actual = collect_rows(compute_footprint_centroids(pruned_df, "name", 130.0))
    assert_same_rows(
        actual, collect_rows(compute_footprint_centroids(discs_df, "name", 130.0))
    )

    x, y = np.meshgrid(np.arange(-400, 1300, 2.0), np.arange(-400, 400, 2.0))
    covered = np.zeros(x.shape, dtype=bool)
    for cx, cy in centres:
        covered |= (x - cx) ** 2 + (y - cy) ** 2 <= 130**2
    assert actual[0][1] == pytest.approx(4 * covered.sum(), rel=0.002)
    assert actual[0][2:] == pytest.approx(
        (x[covered].mean(), y[covered].mean()), abs=0.3
    )

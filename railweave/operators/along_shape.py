"""Linear referencing of calls along their trip's shape, preserving call order even on looping or reversed shapes."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.operators.ordered import Ordering, with_row_number
from railweave.operators.patterns import trip_fingerprints
from railweave.operators.shapes import SHAPE, usable_shapes
from railweave.operators.timetable import TRIP_ORDERING, CALL_KEY, TRIP_KEY
from railweave.parallel import join_salted, hash_repartition
from railweave.storage.workspace import materialize

# Maximum amount, per call, by which a trip's total offset may exceed the optimum.
TOLERANCE_M = 0.9

# Target calls per bundle. Replicating the shape for each bundle is cheap compared with snapping this many calls.
_CALLS_PER_BUNDLE = 256

_PATTERN_KEY = [*SHAPE, "pattern"]
_BUNDLE_KEY = [*SHAPE, "bundle"]
_SPLIT_FACTOR = 4
_CELLS_AT_ONCE = 1 << 19


class _Segments(NamedTuple):
    """Segments of a polyline: start distances along the line, lengths, start points and unit direction vectors."""

    starts: np.ndarray
    lengths: np.ndarray
    origins: np.ndarray
    headings: np.ndarray

    def nearest(self, stations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Project each station onto each segment, returning the distance along the segment and the distance to it."""
        displacements = stations[:, None] - self.origins
        projections = np.clip(
            (displacements * self.headings.conj()).real, 0, self.lengths
        )
        return projections, np.abs(displacements - projections * self.headings)


def locate_calls_along_shapes(
    calls: DataFrame,
    positions: DataFrame,
    trips: DataFrame,
    points: DataFrame,
    ordering: Ordering = TRIP_ORDERING,
) -> DataFrame:
    """Return the ``shape_id``, distance ``along_m`` and station ``offset_m`` for each call of a trip with a shape.

    Trips with the same shape and station sequence share a *pattern*, which is snapped once. A shape's patterns are
    hashed into bundles of a few hundred calls, and its points are replicated to each bundle. Calls and points are
    shuffled as individual rows, and a task holds one bundle at a time. Each pattern takes O(calls * points) time
    but only O(calls + points * sqrt(calls)) memory.
    """
    points = materialize(points.select(*SHAPE, "shape_pt_sequence", "x", "y"))
    trip_shapes = (
        trips.join(usable_shapes(points), SHAPE)
        .groupBy(*TRIP_KEY)
        .agg(F.min("shape_id").alias("shape_id"))
    )
    numbered_calls = materialize(
        with_row_number(calls, ordering).select(*CALL_KEY, "position", "station_id")
    )
    fingerprints = trip_fingerprints(numbered_calls, "station_id", numbered=True).join(
        trip_shapes, TRIP_KEY
    )
    trip_patterns = materialize(
        fingerprints.select(*_PATTERN_KEY, "trip_id", "n_calls")
    )
    representative_trips = trip_patterns.groupBy(*_PATTERN_KEY, "n_calls").agg(
        F.min("trip_id").alias("trip_id")
    )
    n_bundles = F.least(
        F.count("*"), F.ceil(F.sum("n_calls") / _CALLS_PER_BUNDLE)
    ).alias("n_bundles")
    shape_stats = materialize(
        representative_trips.groupBy(*SHAPE).agg(
            F.count("*").alias("n_courses"), n_bundles
        )
    )

    pattern_calls = (
        numbered_calls.join(
            join_salted(
                representative_trips, shape_stats, SHAPE, "trip_id", "n_courses"
            ),
            TRIP_KEY,
        )
        .join(positions, "station_id")
        .selectExpr(
            *_PATTERN_KEY,
            "pmod(xxhash64(pattern), n_bundles) AS bundle",
            "trip_id",
            "position",
            "x",
            "y",
        )
    )
    bundle_points = points.join(shape_stats, SHAPE).selectExpr(
        *points.columns, "explode(sequence(0L, n_bundles - 1)) AS bundle"
    )
    bundles = hash_repartition(
        pattern_calls.unionByName(bundle_points, allowMissingColumns=True), *_BUNDLE_KEY
    )
    key_ddl = bundles.select(*_PATTERN_KEY, "position").schema.toDDL()
    locations = bundles.groupBy(*_BUNDLE_KEY).applyInArrow(
        _place_bundle, f"{key_ddl}, along_m double, offset_m double"
    )
    located_calls = numbered_calls.join(trip_patterns, TRIP_KEY).join(
        locations, [*_PATTERN_KEY, "position"]
    )
    return located_calls.select(*CALL_KEY, "shape_id", "along_m", "offset_m")


def _place_bundle(rows: pa.Table) -> pa.Table:
    """Snap a bundle's patterns to its shape. Rows with a ``position`` are calls; the rest are shape points."""
    is_point = pc.field("position").is_null()
    line = _to_complex(rows.filter(is_point).sort_by("shape_pt_sequence"))
    calls = rows.filter(~is_point).sort_by(
        [("trip_id", "ascending"), ("position", "ascending")]
    )
    patterns = np.split(
        _to_complex(calls), np.cumsum(calls["trip_id"].value_counts().field("counts"))
    )[:-1]
    along_m, offsets = np.hstack(
        [
            np.empty((2, 0)),
            *(snap_stations_to_line(line, stations) for stations in patterns),
        ]
    )
    return (
        calls.select([*_PATTERN_KEY, "position"])
        .append_column("along_m", [along_m])
        .append_column("offset_m", [offsets])
    )


def snap_stations_to_line(
    line: np.ndarray, stations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-decreasing distances along the line that minimize the total station offset, and the offsets.

    Points are complex numbers. Assigning calls to segments in order, each at its nearest point on the segment,
    gives a lower bound. Enforcing call order within each segment gives a feasible solution. Until the two are
    within tolerance, segments that could still improve the solution are subdivided and the rest are pruned.
    """
    vertex_distances = np.concatenate([[0], np.cumsum(np.abs(np.diff(line)))])
    starts = vertex_distances[:-1]
    lengths = np.diff(vertex_distances)
    while True:
        origins = np.interp(starts, vertex_distances, line)
        headings = (
            np.interp(starts + lengths, vertex_distances, line) - origins
        ) / np.maximum(lengths, 1e-9)
        along_m, lower_bounds = _assign_to_segments(
            _Segments(starts, lengths, origins, headings), stations
        )
        along_m = np.maximum.accumulate(np.minimum(along_m, vertex_distances[-1]))
        offsets = np.abs(np.interp(along_m, vertex_distances, line) - stations)
        if offsets.sum() <= lower_bounds.min() + TOLERANCE_M * len(stations):
            return along_m, offsets

        is_candidate = lower_bounds <= offsets.sum()
        lengths = lengths[is_candidate] / _SPLIT_FACTOR
        starts = (
            starts[is_candidate, None] + lengths[:, None] * np.arange(_SPLIT_FACTOR)
        ).ravel()
        lengths = np.repeat(lengths, _SPLIT_FACTOR)


def _assign_to_segments(
    segments: _Segments, stations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each call's location in the optimal ordered assignment, and the minimum total cost using each segment.

    The full calls-by-segments cost matrix is never held in memory. The forward pass checkpoints one row per
    block of calls, from which the backward pass recomputes the block.
    """
    n_segments = len(segments.starts)
    block_size = max(math.isqrt(len(stations)), _CELLS_AT_ONCE // n_segments)
    block_starts = range(0, len(stations), block_size)
    checkpoints = [np.zeros(n_segments)]
    for start in block_starts[:-1]:
        _, costs = segments.nearest(stations[start : start + block_size])
        checkpoints.append(_compute_cumulative_costs(costs, checkpoints[-1])[-1].copy())

    along_m = np.empty(len(stations))
    segment_idx = n_segments - 1
    suffix_costs = np.zeros(n_segments)
    min_costs = np.full(n_segments, np.inf)
    for start in reversed(block_starts):
        projections, costs = segments.nearest(stations[start : start + block_size])
        forward = _compute_cumulative_costs(costs, checkpoints.pop())
        backward = np.flip(
            _compute_cumulative_costs(np.flip(costs), np.flip(suffix_costs))
        )
        suffix_costs = backward[0]
        min_costs = np.minimum(min_costs, (forward + backward - costs).min(axis=0))
        for call_idx in reversed(range(len(costs))):
            segment_idx = forward[call_idx, : segment_idx + 1].argmin()
            along_m[start + call_idx] = (
                segments.starts[segment_idx] + projections[call_idx, segment_idx]
            )
    return along_m, min_costs


def _compute_cumulative_costs(costs: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Compute the minimum cumulative cost up to each call, for each segment that call could be assigned to.

    ``previous`` holds the cumulative costs of the call preceding the first row.
    """
    cumulative_costs = costs.copy()
    for row in cumulative_costs:
        row += np.minimum.accumulate(previous)
        previous = row
    return cumulative_costs


def _to_complex(points: pa.Table) -> np.ndarray:
    return points["x"].to_numpy() + 1j * points["y"].to_numpy()

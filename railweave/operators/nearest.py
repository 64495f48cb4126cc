"""Exact nearest-neighbour search with no distance limit.

Targets are indexed in a hierarchical grid, each cell summarised by its bounding box and one sample target.
Probes descend from the coarsest level, pruning cells whose bounding box is further away than the nearest
sample. A probe therefore visits only a few cells per level, regardless of its distance from the targets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railweave.feeds import union_all
from railweave.functions.geo import MILLIMETRE, distance_to_box, distance_to_segment
from railweave.operators.proximity import CELL_KEY, with_cell
from railweave.storage.workspace import materialize

SEGMENT_COLUMNS = ["x0", "y0", "x1", "y1"]

_SPLIT_FACTOR = 8
_LEAF_CAPACITY = 64
_PARENT_CELL_KEY = ["parent_x", "parent_y"]


def join_nearest_points(
    probes: DataFrame, targets: DataFrame, capacity: int = _LEAF_CAPACITY
) -> DataFrame:
    """Like :func:`join_nearest_segments`, for point targets with columns ``x``, ``y``."""
    segments = targets.selectExpr("*", "x AS x0", "y AS y0", "x AS x1", "y AS y1").drop(
        "x", "y"
    )
    return join_nearest_segments(probes, segments, capacity=capacity).drop(
        *SEGMENT_COLUMNS
    )


def join_nearest_segments(
    probes: DataFrame,
    segments: DataFrame,
    on: Sequence[str] = (),
    capacity: int = _LEAF_CAPACITY,
) -> DataFrame:
    """Join each distinct probe ``x``, ``y`` to its nearest segments among those matching the join keys ``on``.

    Returns all segments within a millimetre of the minimum distance, with that minimum as ``distance_m``.
    ``segments`` is read once per level, so it should be a materialised table.
    """
    probe_key = [*on, "x", "y"]
    min_distance = F.min(distance_to_segment()).over(Window.partitionBy(*probe_key))
    west, east, south, north = (
        segments.selectExpr("min(x0)", "max(x0)", "min(y0)", "max(y0)")
        .fillna(0)
        .first()
    )
    cell_size = 2.0 ** math.ceil(math.log2(max(east - west, north - south, 1)))
    probe_cells = probes.select(*probe_key).distinct()
    for axis, bounds in zip(CELL_KEY, [(west, east), (south, north)]):
        probe_cells = probe_cells.withColumn(
            axis,
            F.explode(
                F.lit(sorted({math.floor(bound / cell_size) for bound in bounds}))
            ),
        )

    candidate_pairs = []
    while True:
        cell_size /= _SPLIT_FACTOR
        indexed_segments = with_cell(segments, cell_size, "x0", "y0")
        should_descend = (F.col("n_segments") > capacity) & F.lit(
            cell_size > MILLIMETRE
        )
        candidate_cells = materialize(
            probe_cells.withColumnsRenamed(dict(zip(CELL_KEY, _PARENT_CELL_KEY)))
            .join(_summarise_cells(indexed_segments, on), [*on, *_PARENT_CELL_KEY])
            .withColumn("bound", min_distance)
            .filter(distance_to_box() <= F.col("bound") + MILLIMETRE)
            .select(*probe_key, *CELL_KEY, "bound", should_descend.alias("descend"))
        )
        candidate_pairs.append(
            candidate_cells.filter("NOT descend").join(
                indexed_segments, [*on, *CELL_KEY]
            )
        )
        probe_cells = candidate_cells.filter("descend").drop("descend")
        if probe_cells.isEmpty():
            break

    return (
        union_all(candidate_pairs)
        .filter(distance_to_segment() <= F.col("bound") + MILLIMETRE)
        .withColumn("distance_m", min_distance)
        .filter(distance_to_segment() <= F.col("distance_m") + MILLIMETRE)
        .drop(*CELL_KEY, "bound", "descend")
    )


def _summarise_cells(indexed_segments: DataFrame, on: Sequence[str]) -> DataFrame:
    parent_columns = [
        F.floor(F.col(axis) / _SPLIT_FACTOR).alias(parent)
        for axis, parent in zip(CELL_KEY, _PARENT_CELL_KEY)
    ]
    return (
        indexed_segments.groupBy(*on, *CELL_KEY)
        .agg(
            F.count("*").alias("n_segments"),
            F.expr("min(least(x0, x1)) AS west"),
            F.expr("max(greatest(x0, x1)) AS east"),
            F.expr("min(least(y0, y1)) AS south"),
            F.expr("max(greatest(y0, y1)) AS north"),
            *(
                F.min_by(column, F.xxhash64(*SEGMENT_COLUMNS)).alias(column)
                for column in SEGMENT_COLUMNS
            ),
        )
        .select("*", *parent_columns)
    )

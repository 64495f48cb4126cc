"""Fixed-radius searches between planar points, implemented as equi-joins on grid cells.

Points have ``x`` and ``y`` in metres, and the search radius ``reach`` is inclusive. The cell
size is twice the radius, so each probe is joined to four cells.

:func:`pairs_within` returns pairs. The other searches aggregate over each probe's neighbourhood without
enumerating pairs in dense cells: a cell over capacity is joined as one summary row, and only probes
that the summary leaves unresolved descend into the cell's quadrants. Their results are exact.
They accept several radii at once and return rows per probe position and ``reach``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railweave.feeds import union_all
from railweave.functions.geo import (
    MILLIMETRE,
    distance_to,
    distance_to_box,
    distance_to_far_corner,
)
from railweave.parallel import skew_join
from railweave.storage.workspace import materialize

CELL_KEY = ["cell_x", "cell_y"]
PROBE_KEY = ["x", "y", "reach"]

# Maximum number of targets in a cell for pairwise comparison with a probe.
CELL_CAPACITY = 256

_TARGET_RENAMES = {"x": "near_x", "y": "near_y"}
_BOUNDING_BOX_EXPRS = [
    "min(near_x) AS west",
    "max(near_x) AS east",
    "min(near_y) AS south",
    "max(near_y) AS north",
]


def with_cell(
    points: DataFrame, cell_size: float, x: str = "x", y: str = "y"
) -> DataFrame:
    """Add the grid cell that contains each point."""
    return points.withColumns(
        {
            cell_column: F.expr(f"floor({axis} / {cell_size!r}D)")
            for cell_column, axis in zip(CELL_KEY, (x, y))
        }
    )


def buffer_points(
    points: DataFrame, radius: float | str, cell_size: float
) -> DataFrame:
    """Explode each point into one row per grid cell that its buffer may overlap. ``radius`` may be a column name."""
    margin = f"({radius} + {MILLIMETRE}D)"
    for cell_column, axis in zip(CELL_KEY, ("x", "y")):
        cell_range_sql = f"sequence(floor(({axis} - {margin}) / {cell_size!r}D), floor(({axis} + {margin}) / {cell_size!r}D))"
        points = points.withColumn(cell_column, F.explode(F.expr(cell_range_sql)))
    return points


def pairs_within(
    probes: DataFrame,
    targets: DataFrame,
    reach: float,
    on: Sequence[str] = (),
    tiled: bool = False,
) -> DataFrame:
    """Join each probe to the targets within ``reach`` that match the join keys ``on``.

    Target coordinates are renamed to ``near_x``, ``near_y``, and ``distance_m`` is added. ``tiled`` enables a
    skew join, which counts rows per cell first and distributes the pairs of a dense cell across all tasks.
    """
    cell_size = 2.0 * reach
    probe_cells = buffer_points(probes, reach, cell_size)
    indexed_targets = with_cell(targets, cell_size).withColumnsRenamed(_TARGET_RENAMES)
    candidates = (
        skew_join(probe_cells, indexed_targets, [*on, *CELL_KEY])
        if tiled
        else probe_cells.join(indexed_targets, [*on, *CELL_KEY])
    )
    return (
        candidates.drop(*CELL_KEY)
        .withColumn("distance_m", distance_to("near_x", "near_y"))
        .filter(F.col("distance_m") <= reach)
    )


class DenseCells:
    """The grid cells of a materialised table that contain too many points for a pairwise join."""

    def __init__(self, points: DataFrame, reach: float, capacity: int = CELL_CAPACITY):
        self.reach = reach
        self.cells = (
            with_cell(points, 2.0 * reach)
            .groupBy(*CELL_KEY)
            .count()
            .filter(f"count > {capacity}")
        )
        self.exist = not self.cells.isEmpty()

    def search(
        self,
        probes: DataFrame,
        targets: DataFrame,
        pairwise_fn: Callable[[DataFrame], DataFrame],
        summary_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Search sparse and dense cells separately and union the results.

        ``pairwise_fn`` receives the :func:`pairs_within` result for targets in sparse cells. ``summary_fn``
        receives only the probes whose buffer overlaps a dense cell, and the targets in dense cells.
        """
        if not self.exist:
            return pairwise_fn(pairs_within(probes, targets, self.reach))
        indexed_targets = with_cell(targets, 2.0 * self.reach)
        probe_cells = buffer_points(probes, self.reach, 2.0 * self.reach)
        sparse_targets = indexed_targets.join(self.cells, CELL_KEY, "left_anti").drop(
            *CELL_KEY
        )
        dense_probes, dense_targets = (
            df.join(self.cells, CELL_KEY, "left_semi").drop(*CELL_KEY)
            for df in (probe_cells, indexed_targets)
        )
        return pairwise_fn(
            pairs_within(probes, sparse_targets, self.reach)
        ).unionByName(summary_fn(dense_probes, dense_targets))


def min_within(
    probes: DataFrame,
    targets: DataFrame,
    radii: Sequence[float],
    value_column: str,
    group_keys: Sequence[str] = (),
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return the minimum of ``value_column`` within each radius, per ``group_keys`` group with a target in range.

    A dense cell is summarised by its minimum-value target. A probe descends into the cell only while
    that target is out of range and its value is below the minimum found so far.
    """

    def evaluate_cells(candidate_cells: DataFrame) -> DataFrame:
        min_value = F.min(F.when(F.col("counts"), F.col(value_column))).over(
            Window.partitionBy(*PROBE_KEY, *group_keys)
        )
        return (
            candidate_cells.withColumn("counts", _is_within_reach())
            .withColumn("found", F.least("found", min_value))
            .withColumn("open", F.expr(f"found IS NULL OR `{value_column}` < found"))
        )

    summary = F.min(F.struct(value_column, "near_x", "near_y"))
    return _aggregate_within(
        probes,
        targets,
        radii,
        value_column,
        group_keys,
        F.min,
        summary,
        evaluate_cells,
        capacity,
    )


def distinct_within(
    probes: DataFrame,
    targets: DataFrame,
    radii: Sequence[float],
    group_column: str,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return the distinct values of ``group_column`` among the targets within each radius."""
    return min_within(
        probes,
        targets.withColumn("_any", F.lit(0)),
        radii,
        "_any",
        [group_column],
        capacity,
    ).drop("_any")


def sum_within(
    probes: DataFrame,
    targets: DataFrame,
    radii: Sequence[float],
    value_column: str,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Sum ``value_column`` over the targets within each radius. A dense cell fully in range contributes its subtotal."""

    def evaluate_cells(candidate_cells: DataFrame) -> DataFrame:
        is_contained = distance_to_far_corner() <= F.col("reach")
        return candidate_cells.withColumns(
            {"counts": is_contained, "open": ~is_contained}
        )

    return _aggregate_within(
        probes,
        targets,
        radii,
        value_column,
        (),
        F.sum,
        F.struct(F.sum(value_column).alias(value_column)),
        evaluate_cells,
        capacity,
    )


def _aggregate_within(
    probes: DataFrame,
    targets: DataFrame,
    radii: Sequence[float],
    value_column: str,
    group_keys: Sequence[str],
    agg_fn: Callable[[str], Column],
    summary: Column,
    evaluate_cells: Callable[[DataFrame], DataFrame],
    capacity: int,
) -> DataFrame:
    """Aggregate ``value_column`` over each probe's neighbourhood, halving the cell size until dense cells are resolved.

    ``evaluate_cells`` receives probes joined to the ``summary`` of dense cells. It sets ``counts`` (include the
    summary value) and ``open`` (subdivide the cell), and may record the best value so far in ``found``.
    """
    cell_size = 2.0 * max(radii)
    target_points = (
        targets.groupBy(*group_keys, "x", "y")
        .agg(agg_fn(value_column).alias(value_column))
        .withColumnsRenamed(_TARGET_RENAMES)
    )
    reach = F.explode(F.lit([float(radius) for radius in radii]))
    queries = (
        probes.select("x", "y")
        .distinct()
        .withColumn("reach", reach)
        .withColumn("found", F.lit(None))
    )
    probe_cells = buffer_points(queries, "reach", cell_size)
    join_key = CELL_KEY
    cell_group_key = [*CELL_KEY, *group_keys]
    matches = []
    while True:
        target_points = materialize(
            with_cell(target_points, cell_size, "near_x", "near_y")
        )
        dense_cells = materialize(
            target_points.groupBy(*cell_group_key)
            .agg(
                F.count("*").alias("n_sites"),
                summary.alias("summary"),
                *map(F.expr, _BOUNDING_BOX_EXPRS),
            )
            .filter(f"n_sites > {capacity}")
            .select("*", "summary.*")
        )
        if dense_cells.isEmpty():
            matches.append(
                probe_cells.join(target_points, join_key).filter(_is_within_reach())
            )
            break
        matches.append(
            probe_cells.join(
                target_points.join(dense_cells, cell_group_key, "left_anti"), join_key
            ).filter(_is_within_reach())
        )
        candidate_cells = probe_cells.join(dense_cells, join_key).filter(
            distance_to_box() <= F.col("reach")
        )
        evaluated_cells = materialize(evaluate_cells(candidate_cells))
        matches.append(evaluated_cells.filter("counts"))
        probe_cells = evaluated_cells.filter("open").select(
            *PROBE_KEY, "found", *cell_group_key
        )
        if probe_cells.isEmpty():
            break
        for axis in CELL_KEY:
            probe_cells = probe_cells.withColumn(
                axis, F.explode(F.expr(f"array(2 * {axis}, 2 * {axis} + 1)"))
            )
        target_points = target_points.join(dense_cells, cell_group_key, "left_semi")
        join_key = cell_group_key
        cell_size = cell_size / 2

    values = union_all(
        df.select(*PROBE_KEY, *group_keys, value_column) for df in matches
    )
    return values.groupBy(*PROBE_KEY, *group_keys).agg(
        agg_fn(value_column).alias(value_column)
    )


def _is_within_reach() -> Column:
    return distance_to("near_x", "near_y") <= F.col("reach")

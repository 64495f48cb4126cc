"""Exact area and centroid of unions of equal-radius discs, without building polygons.

The boundary of a union consists of the arcs not covered by any other disc. By Green's theorem the area
and its first moments are sums of closed-form terms over those arcs, even with holes or disconnected
components.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railweave.operators.proximity import CELL_KEY, pairs_within, with_cell
from railweave.parallel import hash_repartition
from railweave.storage.workspace import materialize

# Batch size for pairwise comparison of discs in a dense cluster.
DISCS_PER_BATCH = 128

# Antiderivatives along a circle of radius r around (u, v), at the angle t.
_INTEGRALS = {
    "area": "{r} * {t} + u * sin({t}) - v * cos({t})",
    "moment_x": (
        "u * u * sin({t}) + u * {r} * ({t} + sin({t}) * cos({t})) + {r} * {r} * (sin({t}) - pow(sin({t}), 3) / 3)"
    ),
    "moment_y": (
        "-v * v * cos({t}) + v * {r} * ({t} - sin({t}) * cos({t})) + {r} * {r} * (pow(cos({t}), 3) / 3 - cos({t}))"
    ),
}


def compute_footprint_centroids(discs: DataFrame, key: str, radius: float) -> DataFrame:
    """Compute ``area_m2`` and centroid ``x``, ``y`` of the union of discs per ``key``. Centres must be distinct.

    Each disc is joined to every disc it overlaps, so prune dense clusters with :func:`drop_interior_discs` first.
    """
    # Compute moments about a local origin, since grid coordinates are large enough to lose precision.
    origins = discs.groupBy(key).agg(
        F.min("x").alias("origin_x"), F.min("y").alias("origin_y")
    )
    radius_sql = f"{radius!r}D"
    integral_aggs = [
        F.expr(
            f"{radius_sql} / 2 * sum(({term.format(r=radius_sql, t='arc_to')}) - ({term.format(r=radius_sql, t='arc_from')})) AS {name}"
        )
        for name, term in _INTEGRALS.items()
    ]
    return (
        find_boundary_arcs(discs, [key], radius)
        .join(origins, key)
        .selectExpr("*", "x - origin_x AS u", "y - origin_y AS v")
        .groupBy(key, "origin_x", "origin_y")
        .agg(*integral_aggs)
        .selectExpr(
            key,
            "area AS area_m2",
            "origin_x + moment_x / area AS x",
            "origin_y + moment_y / area AS y",
        )
    )


def find_boundary_arcs(discs: DataFrame, keys: list[str], radius: float) -> DataFrame:
    """Find each circle's arcs, as angles ``arc_from`` to ``arc_to``, not covered by another disc in its group.

    Each neighbour covers an angular interval, which is split if it wraps around at +/-pi. The disc's match
    with itself adds an empty sentinel interval at pi, which closes the last gap.
    """
    covered_intervals = (
        pairs_within(discs, discs, 2.0 * radius, on=keys)
        .selectExpr(
            "*",
            "atan2(near_y - y, near_x - x) AS bearing",
            f"acos(distance_m / {2.0 * radius!r}D) AS half",
        )
        .selectExpr("*", "bearing - half AS low", "bearing + half AS high")
        .selectExpr(
            *keys,
            "x",
            "y",
            """inline(CASE WHEN distance_m = 0 THEN array((pi() AS low, pi() AS high))
                           WHEN low < -pi() THEN array((low + 2 * pi() AS low, pi() AS high), (-pi() AS low, high))
                           WHEN high > pi() THEN array((low, pi() AS high), (-pi() AS low, high - 2 * pi() AS high))
                           ELSE array((low, high)) END)""",
        )
    )
    preceding_window = (
        Window.partitionBy("x", "y", *keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        covered_intervals.withColumn(
            "arc_from", F.coalesce(F.max("high").over(preceding_window), -F.pi())
        )
        .filter("low > arc_from")
        .selectExpr(*keys, "x", "y", "arc_from", "low AS arc_to")
    )


def drop_interior_discs(
    discs: DataFrame, key: str, radius: float, batch: int = DISCS_PER_BATCH
) -> DataFrame:
    """Prune interior discs from dense clusters, leaving every union unchanged.

    Cells are small enough that each disc covers the centres of all others in its cell, so a disc whose
    circumference they cover is fully covered. Dense cells are pruned in batches of bounded size,
    rehashed on each pass, until a pass removes less than 25% of their discs.
    """
    cell_keys = [key, *CELL_KEY]
    cell_size = radius / 1.5
    gridded_discs = with_cell(discs, cell_size)
    dense_cells = (
        gridded_discs.groupBy(*cell_keys).count().filter(F.col("count") > batch)
    )
    if dense_cells.isEmpty():
        return discs

    dense_discs = materialize(gridded_discs.join(dense_cells, cell_keys, "left_semi"))
    batch_expr = f"(cell_x, cell_y, pmod(xxhash64(x, y, count), ceil(count / {batch})) AS share) AS batch"
    while True:
        batches = dense_discs.join(
            dense_discs.groupBy(*cell_keys).count(), cell_keys
        ).selectExpr(key, "x", "y", batch_expr)
        boundary_discs = (
            find_boundary_arcs(
                hash_repartition(batches, "x", "y"), [key, "batch"], radius
            )
            .select(key, "x", "y")
            .distinct()
        )
        n_before = dense_discs.count()
        dense_discs = materialize(with_cell(boundary_discs, cell_size))
        if dense_discs.count() > 0.75 * n_before:
            return materialize(
                gridded_discs.join(dense_cells, cell_keys, "left_anti")
                .unionByName(dense_discs)
                .drop(*CELL_KEY)
            )

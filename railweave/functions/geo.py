"""Expressions for geographic coordinates and planar distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounding box for valid coordinates, in degrees. Covers part of Europe.
LATITUDE_RANGE = (35, 70)
LONGITUDE_RANGE = (0, 40)

# Tolerance for distance comparisons, so that rounding errors never break a tie.
MILLIMETRE = 0.001


def is_within_bounds(lat: str, lon: str) -> Column:
    """Check whether coordinates are inside the bounding box. Returns false for null and NaN."""
    return F.expr(
        f"`{lat}` IS NOT NULL AND `{lat}` >= {LATITUDE_RANGE[0]} AND `{lat}` <= {LATITUDE_RANGE[1]} AND "
        f"`{lon}` IS NOT NULL AND `{lon}` >= {LONGITUDE_RANGE[0]} AND `{lon}` <= {LONGITUDE_RANGE[1]}"
    )


def distance_to(x: str, y: str) -> Column:
    """Return the distance in metres from the row's ``x``, ``y`` to the point in the given columns."""
    return F.expr(f"sqrt((x - {x}) * (x - {x}) + (y - {y}) * (y - {y}))")


def distance_to_box() -> Column:
    """Return the distance in metres from ``x``, ``y`` to the bounding box, or 0 for points inside it.

    The box is defined by the ``west``, ``east``, ``south`` and ``north`` columns.
    """
    return F.expr(
        "sqrt(pow(greatest(west - x, x - east, 0), 2) + pow(greatest(south - y, y - north, 0), 2))"
    )


def distance_to_far_corner() -> Column:
    """Return the distance in metres from ``x``, ``y`` to the furthest corner of the row's bounding box."""
    return F.expr(
        "sqrt(pow(greatest(x - west, east - x), 2) + pow(greatest(y - south, north - y), 2))"
    )


def segment_projection_fraction() -> Column:
    """Project ``x``, ``y`` onto the segment ``x0``, ``y0`` to ``x1``, ``y1``, as a fraction clamped to [0, 1]."""
    return F.expr(
        """least(1, greatest(0, try_divide((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0),
                                           (x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0))))"""
    )


def distance_to_segment() -> Column:
    """Return the distance in metres from ``x``, ``y`` to the segment from ``x0``, ``y0`` to ``x1``, ``y1``."""
    fraction = segment_projection_fraction()
    dx = F.expr("x - x0") - fraction * F.expr("x1 - x0")
    dy = F.expr("y - y0") - fraction * F.expr("y1 - y0")
    return F.sqrt(F.pow(dx, 2) + F.pow(dy, 2))


def snap_to_zero(distance: Column) -> Column:
    """Replace distances below one millimetre with 0."""
    return F.when(distance < MILLIMETRE, 0.0).otherwise(distance)

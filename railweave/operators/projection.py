"""Convert between geographic and projected Transverse Mercator coordinates.

The formulas are Krüger's series to the fourth order (Karney, "Transverse Mercator with an accuracy
of a few nanometers", J. Geodesy 85, 2011), which is accurate to a few micrometres within the supported
bounds. They are applied in stages, so that Spark evaluates each common subexpression once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.config import EPSG_2180, TransverseMercator
from railweave.functions.geo import is_within_bounds

# Row j holds the factors of n, n², n³ and n⁴ in a series' j-th coefficient; n is the third flattening.
_TO_PLANE = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_FROM_PLANE = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
_FROM_CONFORMAL_LATITUDE = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)


def make_points(
    df: DataFrame, lat: str = "stop_lat", lon: str = "stop_lon"
) -> DataFrame:
    """Add longitude as ``x`` and latitude as ``y``; both are null outside the supported bounds."""
    in_bounds = is_within_bounds(lat, lon)
    return df.withColumns(
        {"x": F.when(in_bounds, F.col(lon)), "y": F.when(in_bounds, F.col(lat))}
    )


def rename_to_lat_lon(
    points: DataFrame, lat: str = "stop_lat", lon: str = "stop_lon"
) -> DataFrame:
    """Rename ``x`` and ``y`` (in degrees) to the given longitude and latitude column names."""
    return points.withColumnsRenamed({"x": lon, "y": lat})


def project_valid_points(
    df: DataFrame,
    lat: str = "stop_lat",
    lon: str = "stop_lon",
    grid: TransverseMercator = EPSG_2180,
) -> DataFrame:
    """Keep the rows within the supported bounds and add their projected ``x`` and ``y`` in metres."""
    return project_points(
        make_points(df.filter(is_within_bounds(lat, lon)), lat, lon), grid
    )


def project_points(
    points: DataFrame, grid: TransverseMercator = EPSG_2180
) -> DataFrame:
    """Project ``x`` and ``y`` from degrees to easting and northing in metres."""
    n, radius = _ellipsoid_parameters(grid)
    eccentricity = f"{2 * math.sqrt(n) / (1 + n)!r}D"
    easting_series = _build_series_sql(
        _TO_PLANE, n, "cos({k} * _xi) * sinh({k} * _eta)"
    )
    northing_series = _build_series_sql(
        _TO_PLANE, n, "sin({k} * _xi) * cosh({k} * _eta)"
    )
    return _apply_stages(
        points,
        {"_sin": "sin(radians(y))", "_lon": f"radians(x - {grid.central_meridian!r}D)"},
        {"_tan": f"sinh(atanh(_sin) - {eccentricity} * atanh({eccentricity} * _sin))"},
        {
            "_xi": "atan2(_tan, cos(_lon))",
            "_eta": "atanh(sin(_lon) / sqrt(1 + _tan * _tan))",
        },
        {
            "x": f"{grid.false_easting!r}D + {radius!r}D * (_eta + {easting_series})",
            "y": f"{grid.false_northing!r}D + {radius!r}D * (_xi + {northing_series})",
        },
    )


def unproject_points(
    points: DataFrame, grid: TransverseMercator = EPSG_2180
) -> DataFrame:
    """Convert ``x`` and ``y`` from metres back to longitude and latitude."""
    n, radius = _ellipsoid_parameters(grid)
    return _apply_stages(
        points,
        {
            "_north": f"(y - {grid.false_northing!r}D) / {radius!r}D",
            "_east": f"(x - {grid.false_easting!r}D) / {radius!r}D",
        },
        {
            "_xi": "_north - "
            + _build_series_sql(
                _FROM_PLANE, n, "sin({k} * _north) * cosh({k} * _east)"
            ),
            "_eta": "_east - "
            + _build_series_sql(
                _FROM_PLANE, n, "cos({k} * _north) * sinh({k} * _east)"
            ),
        },
        {"_chi": "asin(sin(_xi) / cosh(_eta))"},
        {
            "x": f"{grid.central_meridian!r}D + degrees(atan2(sinh(_eta), cos(_xi)))",
            "y": "degrees(_chi + "
            + _build_series_sql(_FROM_CONFORMAL_LATITUDE, n, "sin({k} * _chi)")
            + ")",
        },
    )


def _ellipsoid_parameters(grid: TransverseMercator) -> tuple[float, float]:
    """Return the third flattening and the rectifying radius multiplied by the grid's scale factor."""
    n = 1 / (2 * grid.inverse_flattening - 1)
    return n, grid.scale * grid.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)


def _build_series_sql(
    factors: Sequence[Sequence[float]], n: float, term_template: str
) -> str:
    coefficients = [
        sum(factor * n**power for power, factor in enumerate(row, 1)) for row in factors
    ]
    return (
        "("
        + " + ".join(
            f"{value!r}D * {term_template.format(k=2 * j)}"
            for j, value in enumerate(coefficients, 1)
        )
        + ")"
    )


def _apply_stages(points: DataFrame, *stages: dict[str, str]) -> DataFrame:
    result = points
    for stage in stages:
        result = result.withColumns(
            {name: F.expr(formula) for name, formula in stage.items()}
        )
    return result.select(*points.columns)

"""Distances on a spherical Earth.

A ``Point`` is a (latitude, longitude) pair of column names. Both columns are in degrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, expr, floor, hypot

from ladle.functions import ColumnLike, as_column

# The Earth's mean radius, and the mile conversion factor used in the shop's reports.
EARTH_RADIUS_METRES = 6_371_000
METRES_PER_MILE = 1609

Point = tuple[str, str]


def haversine_metres(a: Point, b: Point) -> Column:
    """Return the haversine (great-circle) distance in metres; null if any coordinate is null."""
    return expr(_haversine_metres_sql(a, b))


def _haversine_metres_sql(a: Point, b: Point) -> str:
    (lat_a, lon_a), (lat_b, lon_b) = a, b
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}"
    )
    # Rounding error can push antipodal points past 1. ``least`` skips nulls, hence the null check.
    metres = f"2 * {EARTH_RADIUS_METRES} * asin(sqrt(least({haversine}, 1)))"
    return f"nvl2({lat_a} + {lon_a} + {lat_b} + {lon_b}, {metres}, NULL)"


def metres_to_miles(metres: ColumnLike) -> Column:
    """Convert metres to miles."""
    return as_column(metres) / METRES_PER_MILE


def haversine_miles(a: Point, b: Point) -> Column:
    """Return the great-circle distance in unrounded miles."""
    return metres_to_miles(haversine_metres(a, b))


def haversine_centimiles(a: Point, b: Point) -> Column:
    """Return the distance rounded to integer hundredths of a mile, so ties and sums are exact."""
    return _metres_to_centimiles(haversine_metres(a, b))


def min_distance_centimiles(points_a: str, a: Point, points_b: str, b: Point) -> Column:
    """Return the minimum ``haversine_centimiles`` between two arrays of point structs.

    ``a`` and ``b`` name the coordinate fields in ``points_a`` and ``points_b``, respectively.
    """

    def distance_sql(left: str, right: str) -> str:
        return _haversine_metres_sql(
            [f"{left}.{name}" for name in a], [f"{right}.{name}" for name in b]
        )

    pairwise_distances = f"transform({points_a}, _a -> transform({points_b}, _b -> {distance_sql('_a', '_b')}))"
    # Fast path: single-point arrays, by far the most common case, stay in codegen.
    single_distance = distance_sql(f"{points_a}[0]", f"{points_b}[0]")
    is_single_pair = f"size({points_a}) * size({points_b}) = 1"
    return _metres_to_centimiles(
        expr(
            f"IF({is_single_pair}, {single_distance}, array_min(flatten({pairwise_distances})))"
        )
    )


def _metres_to_centimiles(metres: Column) -> Column:
    return floor(metres_to_miles(metres) * 100 + 0.5)


def centimiles_to_miles(centimiles: ColumnLike = "centimiles") -> Column:
    """Convert hundredths of a mile to miles."""
    return as_column(centimiles) / 100


def has_coordinates(point: Point) -> Column:
    """Return whether both coordinates are non-null and finite. The result is never null."""
    lat, lon = point
    return expr(f"coalesce(abs({lat} + {lon}) < double('inf'), false)")


def to_unit_vector(point: Point) -> tuple[Column, Column, Column]:
    """Convert a point to a 3D unit vector, avoiding edge cases at the poles and antimeridian."""
    lat, lon = (f"radians({degrees})" for degrees in point)
    x = f"cos({lat}) * cos({lon})"
    y = f"cos({lat}) * sin({lon})"
    z = f"sin({lat})"
    return expr(x), expr(y), expr(z)


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a 3D vector of any magnitude to latitude and longitude."""
    return F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x))

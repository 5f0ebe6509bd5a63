"""Exact spherical distance joins, implemented as equi-joins on grid cells.

Points are converted to unit vectors and indexed in a hierarchical 3D grid whose cell width halves
at each level. An origin is only compared with sites in the few cells that its search radius
overlaps. *Origins* have the columns ``lat`` and ``lon``, *sites* have ``site_lat`` and
``site_lon``, and none may be null. Distances are in ``centimiles`` (hundredths of a mile).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from ladle.functions.geo import (
    EARTH_RADIUS_METRES,
    METRES_PER_MILE,
    Point,
    haversine_centimiles,
    vector_to_lat_lon,
    to_unit_vector,
)
from ladle.operators.ranking import top_k_distinct

ORIGIN = ("lat", "lon")
SITE_COLUMNS = ("site_lat", "site_lon")

# Level 0 is one cell of width 4 enclosing the globe; the finest cells are about eight miles wide.
_FINEST_LEVEL = 11
_ALL_LEVELS = f"sequence(0, {_FINEST_LEVEL})"
CELLS_PER_SITE = _FINEST_LEVEL + 1
_CENTIMILES_PER_RADIAN = f"{100 * EARTH_RADIUS_METRES / METRES_PER_MILE}D"
_AXES = ("_x", "_y", "_z")

# Applies a hint to the sites side of a join, e.g. a broadcast hint when its size is known.
JoinHint = Callable[[DataFrame], DataFrame]


def _no_join_hint(sites: DataFrame) -> DataFrame:
    return sites


def find_pairs_within_radius(
    origins: DataFrame,
    sites: DataFrame,
    radius: int | str,
    join_hint: JoinHint = _no_join_hint,
) -> DataFrame:
    """Return all origin-site pairs at most ``radius`` centimiles apart, with all their columns.

    ``radius`` is either a constant or the name of a column holding a per-origin radius.
    """
    # Chord length on the unit sphere, padded to allow for distance rounding, and the
    # finest grid level at which the search spans at most three cells per axis.
    chord = f"(2 * sin(least(({radius} + 1) / {_CENTIMILES_PER_RADIAN}, pi()) / 2))"
    level = f"int(least(floor(log2(4 / {chord})), {_FINEST_LEVEL}))"
    index = _explode_grid_cells(
        sites,
        SITE_COLUMNS,
        _ALL_LEVELS if isinstance(radius, str) else f"array({level})",
    )

    probes = _with_unit_vector(origins, ORIGIN).selectExpr(
        "*", f"{chord} AS _chord", f"{level} AS _level"
    )
    for axis in _AXES:
        low = _grid_index_sql(f"greatest({axis} - _chord, -1)")
        high = _grid_index_sql(f"least({axis} + _chord, 1)")
        probes = probes.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS {axis}_step"
        )
    centimiles = haversine_centimiles(ORIGIN, SITE_COLUMNS).alias("centimiles")
    return (
        probes.selectExpr("*", _cell_id_sql([f"{axis}_step" for axis in _AXES]))
        .join(join_hint(index.drop(*_AXES, "_level")), "_cell")
        .select(*origins.columns, *sites.columns, centimiles)
        .filter(f"centimiles <= {radius}")
    )


def find_nearest_sites(
    origins: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    site_id: str,
    k: int = 1,
    join_hint: JoinHint = _no_join_hint,
) -> DataFrame:
    """Return each origin's ``k`` nearest sites: ``keys``, ``site_id``, ``centimiles``, ``rank``.

    If an origin or site has several points, the minimum distance is used. Ties on the rounded
    distance are broken by site id.
    """
    pairs = find_pairs_within_radius(
        _with_search_radius(origins, sites, site_id, k, join_hint),
        sites,
        "_reach",
        join_hint,
    )
    return top_k_distinct(pairs, keys, site_id, "centimiles", k)


def compute_diameters(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum distance in ``centimiles`` between each group's distinct points.

    By the triangle inequality, two points are no farther apart than the sum of their distances
    from the centroid. Only outer points that could exceed a known lower bound are compared.
    """
    window = Window.partitionBy(*keys)
    lat, lon = vector_to_lat_lon(
        *[F.sum(component).over(window) for component in to_unit_vector(ORIGIN)]
    )
    candidates = (
        points.withColumns({"_centre_lat": lat, "_centre_lon": lon})
        .withColumn(
            "_radius", haversine_centimiles(ORIGIN, ("_centre_lat", "_centre_lon")) + 1
        )
        .withColumn("_outermost", F.max(struct("_radius", *ORIGIN)).over(window))
        .withColumn(
            "_across",
            haversine_centimiles(ORIGIN, ("_outermost.lat", "_outermost.lon")),
        )
        .withColumn("_known", F.max("_across").over(window))
        .filter("_radius + _outermost._radius >= _known")
        .select(*keys, *ORIGIN)
    )
    pairs = candidates.join(candidates.toDF(*keys, *SITE_COLUMNS), list(keys))
    return pairs.groupBy(*keys).agg(
        F.max(haversine_centimiles(ORIGIN, SITE_COLUMNS)).alias("centimiles")
    )


def _with_search_radius(
    origins: DataFrame, sites: DataFrame, site_id: str, k: int, join_hint: JoinHint
) -> DataFrame:
    """Return distinct origins with a radius, ``_reach``, that covers ``k`` sites if ``k`` exist.

    Any cell containing the origin and at least ``k`` sites gives an upper bound: the distance to
    the farthest corner of those sites' bounding box.
    """
    extents = [
        expr(f"{bound}({axis}) AS {axis}_{bound}")
        for axis in _AXES
        for bound in ("min", "max")
    ]
    site_count = count_distinct(site_id) if k > 1 else count(site_id)
    bounding_boxes = (
        _explode_grid_cells(sites, SITE_COLUMNS, _ALL_LEVELS)
        .groupBy("_cell")
        .agg(site_count.alias("_sites"), *extents)
        .filter(f"_sites >= {k}")
    )
    squared_offsets = [
        f"pow(greatest({axis} - {axis}_min, {axis}_max - {axis}), 2)" for axis in _AXES
    ]
    chord = f"least(sqrt(min({' + '.join(squared_offsets)})), 2)"
    return (
        _explode_grid_cells(origins, ORIGIN, _ALL_LEVELS)
        .join(join_hint(bounding_boxes), "_cell", "left")
        .groupBy(*origins.columns)
        .agg(expr(f"ceil(2 * asin({chord} / 2) * {_CENTIMILES_PER_RADIAN}) AS _reach"))
    )


def _with_unit_vector(points: DataFrame, point: Point) -> DataFrame:
    return points.withColumns(dict(zip(_AXES, to_unit_vector(point))))


def _explode_grid_cells(points: DataFrame, point: Point, levels: str) -> DataFrame:
    """Return one row per point and ``_level``, with the ``_cell`` that contains the point."""
    exploded = _with_unit_vector(points, point).selectExpr(
        "*", f"explode({levels}) AS _level"
    )
    return exploded.selectExpr(
        "*", _cell_id_sql([_grid_index_sql(axis) for axis in _AXES])
    )


def _grid_index_sql(coordinate: str) -> str:
    """Return SQL for the grid index of a coordinate in [-1, 1] at the row's ``_level``."""
    return f"floor(({coordinate} + 1) * shiftleft(1, _level) / 4)"


def _cell_id_sql(grid_indices: Sequence[str]) -> str:
    """Return SQL that packs the level and the three grid indices into a single cell id."""
    cell_id = "bigint(_level)"
    for grid_index in grid_indices:
        cell_id = f"shiftleft({cell_id}, {_FINEST_LEVEL}) + {grid_index}"
    return f"{cell_id} AS _cell"

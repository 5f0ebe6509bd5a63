"""Plan a round trip from each supplier through the address points nearest to it.

A route visits distinct points from the place lookup, so its stop count is bounded by the lookup
size, not the number of addresses. Routes are planned in parallel, each using O(stops) memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lower

from ladle.functions.geo import EARTH_RADIUS_METRES, METRES_PER_MILE, to_unit_vector
from ladle.operators.geocoding import (
    POINT_COLUMNS,
    Places,
    count_addresses_per_point,
    normalize_supplier_towns,
)
from ladle.operators.spatial import CELLS_PER_SITE, SITE_COLUMNS, find_nearest_sites
from ladle.session import small_table_tasks
from ladle.sources.scratch import materialise

_STOP_COLUMNS = ["stop_id", *POINT_COLUMNS, "addresses"]
_ROUTES_SCHEMA = (
    "stop_id bigint, lat double, lon double, addresses bigint, supplier_id bigint, "
    "stop_number bigint, leg_miles double, route_miles double"
)
_MIN_SAVING_MILES = 1e-4


def plan_routes(
    addresses: DataFrame, suppliers: DataFrame, places: Places
) -> DataFrame:
    """Return each stop with its supplier, ``stop_number``, inbound leg miles and total route miles.

    The initial tour is a preorder traversal of a minimum spanning tree, which is at most twice as
    long as the optimal tour. It is then refined with 2-opt until no segment reversal shortens it.
    """
    points = count_addresses_per_point(addresses, places)
    stops = materialise(points.withColumnRenamed("point_id", "stop_id"))
    depots = materialise(
        places.attach(normalize_supplier_towns(suppliers), places.lowest_points(lower))
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("supplier_id"))
        .toDF(*SITE_COLUMNS, "supplier_id")
    )
    assigned_stops = find_nearest_sites(
        stops,
        depots,
        _STOP_COLUMNS,
        "supplier_id",
        1,
        lambda df: places.join_side(df, CELLS_PER_SITE),
    ).join(places.join_side(depots), "supplier_id")

    def distance_miles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        angle = 2 * np.arctan2(
            np.linalg.norm(a - b, axis=-1), np.linalg.norm(a + b, axis=-1)
        )
        return angle * EARTH_RADIUS_METRES / METRES_PER_MILE

    def build_mst_tour(points: np.ndarray) -> np.ndarray:
        """Run Prim's algorithm, inserting each point right after its parent for depth-first order."""
        tour = [0]
        parents = np.zeros(len(points), int)
        min_distances = distance_miles(points, points[0])
        min_distances[0] = np.nan
        for _ in range(1, len(points)):
            nearest = np.nanargmin(min_distances)
            tour.insert(tour.index(parents[nearest]) + 1, int(nearest))
            min_distances[nearest], distances = np.nan, distance_miles(
                points, points[nearest]
            )
            is_closer = distances < min_distances
            parents[is_closer], min_distances[is_closer] = nearest, distances[is_closer]
        return np.array([*tour, 0])

    def run_two_opt_pass(points: np.ndarray, tour: np.ndarray) -> bool:
        """Apply the best segment reversal for each leg in place. Return whether the tour improved."""
        improved = False
        for leg in range(len(tour) - 3):
            start = points[tour[leg]]
            end = points[tour[leg + 1]]
            rest = points[tour[leg + 2 :]]
            savings = distance_miles(start, end) + distance_miles(rest[:-1], rest[1:])
            savings -= distance_miles(start, rest[:-1]) + distance_miles(end, rest[1:])
            if savings.max() > _MIN_SAVING_MILES:
                segment = slice(leg + 1, leg + 3 + savings.argmax())
                tour[segment], improved = tour[segment][::-1], True
        return improved

    def plan_supplier_route(table: pa.Table) -> pa.Table:
        table = table.sort_by("stop_id")
        points = np.array([table["depot"][0].as_py(), *table["point"].to_pylist()])
        tour = build_mst_tour(points)
        while run_two_opt_pass(points, tour):
            pass
        leg_miles = distance_miles(points[tour[:-1]], points[tour[1:]])
        return (
            table.drop_columns(["depot", "point"])
            .take(tour[1:-1] - 1)
            .append_column("stop_number", [np.arange(1, len(points))])
            .append_column("leg_miles", [leg_miles[:-1]])
            .append_column("route_miles", [np.full(len(table), leg_miles.sum())])
        )

    coordinate_columns = {"depot": SITE_COLUMNS, "point": POINT_COLUMNS}
    vectors = [
        array(*to_unit_vector(columns)).alias(name)
        for name, columns in coordinate_columns.items()
    ]
    return (
        assigned_stops.select(*_STOP_COLUMNS, "supplier_id", *vectors)
        .repartition(small_table_tasks(stops.sparkSession), "supplier_id")
        .groupBy("supplier_id")
        .applyInArrow(plan_supplier_route, _ROUTES_SCHEMA)
    )

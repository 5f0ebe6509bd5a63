"""Greedy site selection for new suppliers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit

from ladle.functions.geo import haversine_centimiles
from ladle.operators.geocoding import POINT_COLUMNS, Places, count_addresses_per_point
from ladle.operators.spatial import (
    CELLS_PER_SITE,
    SITE_COLUMNS,
    find_pairs_within_radius,
)
from ladle.operators.suppliers import find_nearest_to_points
from ladle.session import small_table_tasks
from ladle.sources.scratch import materialise
from ladle.sources.tables import create_literal_table

_RESULT_SCHEMA = "site_number bigint, lat double, lon double, miles_saved double, addresses_helped bigint"


def choose_sites(
    addresses: DataFrame, suppliers: DataFrame, places: Places, max_sites: int
) -> DataFrame:
    """Greedily select up to ``max_sites`` address points, each saving the most additional miles.

    A site only benefits addresses that are closer to it than to their current supplier. These
    point pairs are computed once, so each iteration is a single aggregation over them.
    """
    spark = addresses.sparkSession
    points = materialise(count_addresses_per_point(addresses, places))
    baseline = find_nearest_to_points(
        points, [*POINT_COLUMNS, "addresses"], suppliers, places
    )
    baseline = baseline.select(
        *POINT_COLUMNS, "addresses", col("centimiles").alias("cost")
    )
    candidate_pairs = materialise(
        find_pairs_within_radius(
            baseline.repartition(small_table_tasks(spark), *POINT_COLUMNS),
            points.select(*POINT_COLUMNS).toDF(*SITE_COLUMNS),
            "cost",
            partial(places.join_side, rows_per_place=CELLS_PER_SITE),
        )
    )

    selected = []
    for site_number in range(1, max_sites + 1):
        best = (
            candidate_pairs.filter("centimiles < cost")
            .groupBy(*SITE_COLUMNS)
            .agg(
                expr("sum((cost - centimiles) * addresses) AS saved"),
                F.sum("addresses").alias("helped"),
            )
            .orderBy(desc("saved"), *SITE_COLUMNS)
            .first()
        )
        if best is None:
            break
        selected.append(
            (site_number, best.site_lat, best.site_lon, best.saved / 100, best.helped)
        )
        new_site = {"new_lat": lit(best.site_lat), "new_lon": lit(best.site_lon)}
        distance = haversine_centimiles(POINT_COLUMNS, ("new_lat", "new_lon"))
        candidate_pairs = candidate_pairs.withColumns(new_site).withColumn(
            "cost", least("cost", distance)
        )
    return create_literal_table(spark, selected, _RESULT_SCHEMA)

"""Delivery network planning: site selection, load balancing, routing and contiguous zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ladle.functions.geo import centimiles_to_miles
from ladle.operators.assignment import assign_with_capacity
from ladle.operators.components import connected_components
from ladle.operators.geocoding import (
    POINT_COLUMNS,
    count_addresses_per_point,
    locate_addresses,
)
from ladle.operators.routing import plan_routes
from ladle.operators.site_selection import choose_sites
from ladle.operators.spatial import SITE_COLUMNS, find_pairs_within_radius
from ladle.plans.inputs import read_addresses, read_network
from ladle.sources.scratch import materialise
from ladle.sources.tables import Source


def new_supplier_sites(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Greedily select ``count`` new supplier sites to save the most delivery miles."""
    return choose_sites(*read_network(spark, source), count)


def capacity_assignment(
    spark: SparkSession, source: Source, headroom: float = 1.25
) -> DataFrame:
    """Assign addresses to nearby suppliers, capping each at ``headroom`` times the average load."""
    return assign_with_capacity(*read_network(spark, source), headroom).select(
        "address_id", "supplier_id", centimiles_to_miles().alias("distance_in_miles")
    )


def delivery_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Plan a short round trip for each supplier through the address points in its catchment."""
    return plan_routes(*read_network(spark, source))


def delivery_zones(
    spark: SparkSession, source: Source, hop_miles: int = 15
) -> DataFrame:
    """Group addresses into zones using connected components, with edges of at most ``hop_miles``."""
    addresses, places = read_addresses(spark, source)
    points = materialise(count_addresses_per_point(addresses, places))
    edges = find_pairs_within_radius(
        points.select(col("point_id").alias("a"), *POINT_COLUMNS),
        points.select("point_id", *POINT_COLUMNS).toDF("b", *SITE_COLUMNS),
        100 * hop_miles,
        places.join_side,
    )
    # Keep self-loops so that isolated points are also assigned a component.
    components = connected_components(edges.filter(col("a") <= col("b")))
    labelled_points = points.join(
        places.join_side(components), col("point_id") == col("node")
    )
    zones = labelled_points.groupBy("component").agg(
        F.min("point_id").alias("zone_id"),
        F.sum("addresses").alias("zone_addresses"),
        F.count("*").alias("zone_points"),
    )
    point_zones = labelled_points.join(places.join_side(zones), "component")
    return (
        locate_addresses(addresses, places)
        .join(places.join_side(point_zones), list(POINT_COLUMNS))
        .select("address_id", "zone_id", "zone_addresses", "zone_points")
    )

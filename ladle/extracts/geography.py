"""Extracts of address and supplier locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, struct

from ladle.functions.geo import has_coordinates, haversine_metres, metres_to_miles
from ladle.functions.numbers import round_to_integer
from ladle.operators.geocoding import (
    POINT_COLUMNS,
    Places,
    normalize_address_towns,
    is_in_towns,
    with_address_count,
)
from ladle.operators.reports import AFFECTED_TOWNS, ANCHOR_CITIES
from ladle.plans import places
from ladle.plans.inputs import read_addresses
from ladle.sources.tables import Source, SourceTables, create_literal_table


def addresses_with_towns(spark: SparkSession, source: Source) -> DataFrame:
    """Return all addresses with the normalized ``city`` and ``state`` join keys."""
    return normalize_address_towns(SourceTables(spark, source).read("customer_address"))


def addresses_typed_as(
    spark: SparkSession, source: Source, city: str = "Arlington", state: str = "TX"
) -> DataFrame:
    """Return addresses whose raw city and state exactly match the given values."""
    addresses = SourceTables(spark, source).read("customer_address")
    return addresses.filter(
        (col("customer_city") == city) & (col("customer_state") == state)
    )


def affected_town_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count addresses per affected town, including towns with none."""
    towns = create_literal_table(spark, AFFECTED_TOWNS, "city string, state string")
    return with_address_count(
        towns, SourceTables(spark, source).read("customer_address")
    )


def affected_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return suppliers located in an affected town."""
    suppliers = SourceTables(spark, source).read("supplier_info")
    return suppliers.filter(
        is_in_towns("supplier_city", "supplier_state", AFFECTED_TOWNS)
    )


def supplier_match_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lookup table rows for each matched supplier."""
    matches = places.geocode_suppliers(spark, source)
    return matches.groupBy("supplier_id").agg(count("*").alias("matches"))


def address_match_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct locations for each matched address."""
    matches = places.geocode_customers(spark, source)
    return matches.groupBy("address_id").agg(count("*").alias("matches"))


def address_locatability(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each address has a lookup match with both coordinates."""
    is_located = bool_or(has_coordinates(POINT_COLUMNS)).alias("is_located")
    return (
        places.geocode_keep_unmatched(spark, source)
        .groupBy("address_id")
        .agg(is_located)
    )


def supplier_routes(
    spark: SparkSession, source: Source, anchor: str = "chicago"
) -> DataFrame:
    """Pair each supplier location with an anchor city's coordinates, if it is in the lookup."""
    lookup = Places(SourceTables(spark, source).read("us_cities"))
    anchor_point = lookup.anchor(*ANCHOR_CITIES[anchor]).toDF(
        "anchor_lat", "anchor_lon"
    )
    return (
        places.geocode_suppliers(spark, source)
        .withColumn("end", anchor_point.select(struct("*")).scalar())
        .filter(isnotnull("end"))
        .select("supplier_id", *POINT_COLUMNS, "end.*")
    )


def route_metres(spark: SparkSession, source: Source) -> DataFrame:
    """Return the great-circle distance of each route in ``supplier_routes``, in metres."""
    return supplier_routes(spark, source).select(
        "supplier_id", _route_distance_metres().alias("metres")
    )


def route_miles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distance of each route in ``supplier_routes``, in unrounded miles."""
    return supplier_routes(spark, source).select(
        "supplier_id", metres_to_miles(_route_distance_metres()).alias("miles")
    )


def route_whole_miles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distance of each route in ``supplier_routes``, rounded to the nearest mile."""
    return route_miles(spark, source).withColumn("miles", round_to_integer("miles"))


def address_density(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct (address, point) pairs per 0.1-degree grid cell, for a heat map."""
    addresses, lookup = read_addresses(spark, source)
    points = lookup.attach(normalize_address_towns(addresses), lookup.points())
    grid_cell = [F.round(name, 1).alias(name) for name in POINT_COLUMNS]
    return points.groupBy(*grid_cell).agg(count("*").alias("addresses"))


def _route_distance_metres() -> Column:
    return haversine_metres(POINT_COLUMNS, ("anchor_lat", "anchor_lon"))

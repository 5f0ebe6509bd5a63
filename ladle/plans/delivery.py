"""Customer-to-supplier distance and coverage jobs, including outage scenarios."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, grouping, inline, size, struct, when

from ladle.functions.geo import centimiles_to_miles
from ladle.operators.geocoding import (
    TOWN_COLUMNS,
    Town,
    normalize_address_towns,
    is_in_towns,
)
from ladle.operators.joins import join_to_aggregate
from ladle.operators.medians import build_histogram, histogram_mean, histogram_median
from ladle.operators.ranking import first_per_group
from ladle.operators.reports import AFFECTED_TOWNS
from ladle.operators.spatial import SITE_COLUMNS, find_pairs_within_radius
from ladle.operators.suppliers import (
    SUPPLIER_TOWN_COLUMNS,
    find_best_matches,
    find_nearest_to_customers,
    find_nearest_to_towns,
    expand_to_supplier_sites,
    count_suppliers_per_town,
    compute_town_distances,
)
from ladle.plans.inputs import read_addresses, read_network
from ladle.sources.tables import Source, SourceTables


def distance_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distance in miles between every customer town and every supplier town."""
    return compute_town_distances(*read_network(spark, source)).select(
        col("city").alias("customer_city"),
        col("state").alias("customer_state"),
        *SUPPLIER_TOWN_COLUMNS,
        centimiles_to_miles().alias("distance_in_miles"),
    )


def nearest_facility(spark: SparkSession, source: Source) -> DataFrame:
    """Return the closest address-supplier pair for each customer, including deleted accounts."""
    return find_best_matches(*read_network(spark, source)).select(
        "customer_id",
        "address_id",
        "supplier_id",
        centimiles_to_miles().alias("distance_in_miles"),
    )


def backup_suppliers(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Rank each customer's ``k`` nearest suppliers as fallback options for orders."""
    return find_nearest_to_customers(*read_network(spark, source), k).select(
        "customer_id",
        col("rank").alias("supplier_rank"),
        "supplier_id",
        centimiles_to_miles().alias("distance_in_miles"),
    )


def suppliers_within_radius(
    spark: SparkSession, source: Source, radii: Sequence[int] = (25, 50, 100)
) -> DataFrame:
    """Count the distinct suppliers within each radius (in miles) of each customer."""
    addresses, suppliers, places = read_network(spark, source)
    sites = expand_to_supplier_sites(count_suppliers_per_town(suppliers), places).drop(
        *SUPPLIER_TOWN_COLUMNS
    )
    count_columns = [f"within_{miles}" for miles in radii]
    count_exprs = [
        F.sum(when(col("centimiles") <= 100 * miles, col("suppliers"))).alias(name)
        for name, miles in zip(count_columns, radii)
    ]

    def compute_min_distances(pairs: DataFrame, *keys: str) -> DataFrame:
        per_supplier_town = pairs.groupBy(*keys, "town_id", "suppliers")
        return per_supplier_town.agg(F.min("centimiles").alias("centimiles"))

    max_centimiles = 100 * max(radii)
    town_distances = compute_min_distances(
        find_pairs_within_radius(
            places.points_by_town(), sites, max_centimiles, places.join_side
        ),
        *TOWN_COLUMNS,
    )
    customer_addresses = normalize_address_towns(addresses.dropna(subset="customer_id"))
    customer_towns = (
        places.attach(customer_addresses, places.points(), "left_semi")
        .groupBy("customer_id")
        .agg(collect_set(struct(*TOWN_COLUMNS)).alias("towns"))
        .select(
            "customer_id", (size("towns") == 1).alias("has_one_town"), inline("towns")
        )
    )
    # Most customers have a single town and reuse its counts. For multi-town customers the
    # radii can overlap, so supplier towns are deduplicated before counting.
    town_counts = town_distances.groupBy(*TOWN_COLUMNS).agg(*count_exprs)
    single_town_counts = places.attach(
        customer_towns.filter("has_one_town"), town_counts, "left"
    )
    multi_town_pairs = join_to_aggregate(
        customer_towns.filter("NOT has_one_town"), town_distances, TOWN_COLUMNS, "left"
    )
    multi_town_counts = (
        compute_min_distances(multi_town_pairs, "customer_id")
        .groupBy("customer_id")
        .agg(*count_exprs)
    )
    return (
        single_town_counts.select("customer_id", *count_columns)
        .union(multi_town_counts)
        .fillna(0, count_columns)
    )


def supplier_catchments(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers by nearest supplier and compute counts and distance statistics."""
    addresses, suppliers, places = read_network(spark, source)
    nearest = find_nearest_to_customers(addresses, suppliers, places)
    catchments = (
        build_histogram(nearest, ["supplier_id"], "centimiles")
        .groupBy("supplier_id")
        .agg(
            F.sum("count").alias("customers"),
            centimiles_to_miles(histogram_mean("centimiles")).alias("mean_miles"),
            centimiles_to_miles(histogram_median("centimiles")).alias("median_miles"),
            centimiles_to_miles(F.max("centimiles")).alias("max_miles"),
        )
    )
    supplier_ids = suppliers.select("supplier_id")
    return supplier_ids.join(catchments, "supplier_id", "left").fillna(0, "customers")


def coverage_by_state(
    spark: SparkSession, source: Source, covered_miles: int = 50
) -> DataFrame:
    """Roll up address counts, supplier coverage and mean distance by town, state and overall."""
    addresses, suppliers, places = read_network(spark, source)
    matched_addresses = places.attach(
        normalize_address_towns(addresses), places.points(), "left_semi"
    )
    towns = places.attach(
        matched_addresses.groupBy(*TOWN_COLUMNS).count(),
        find_nearest_to_towns(suppliers, places),
        "left",
    )
    covered_count = when(
        col("centimiles") <= 100 * covered_miles, col("count")
    ).otherwise(0)
    level = when(grouping("state") == 1, "total").when(grouping("city") == 1, "state")
    return (
        towns.rollup("state", "city")
        .agg(
            level.otherwise("city").alias("area_level"),
            F.sum("count").alias("addresses"),
            F.sum(covered_count).alias("covered"),
            centimiles_to_miles(histogram_mean("centimiles")).alias("mean_miles"),
        )
        .select("area_level", "state", "city", "addresses", "covered", "mean_miles")
        .fillna("", ["state", "city"])
    )


def outage_reassignment(
    spark: SparkSession, source: Source, towns: Iterable[Town] = AFFECTED_TOWNS
) -> DataFrame:
    """Reassign customers whose nearest supplier is closed, and report the extra miles."""
    addresses, suppliers, places = read_network(spark, source)
    is_closed = is_in_towns("supplier_city", "supplier_state", towns)

    def find_nearest_suppliers(candidates: DataFrame, output_column: str) -> DataFrame:
        supplier_struct = struct("centimiles", "supplier_id")
        return find_nearest_to_towns(candidates, places).select(
            *TOWN_COLUMNS, supplier_struct.alias(output_column)
        )

    nearest_per_town = places.attach(
        find_nearest_suppliers(suppliers, "old"),
        find_nearest_suppliers(suppliers.filter(~is_closed), "new"),
        "left",
    )
    return (
        places.attach(
            normalize_address_towns(addresses.dropna(subset="customer_id")),
            nearest_per_town,
        )
        .groupBy("customer_id")
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
        # If the nearest supplier is still open, ``old`` equals ``new`` and no reassignment is needed.
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "customer_id",
            col("old.supplier_id").alias("old_supplier_id"),
            centimiles_to_miles("old.centimiles").alias("old_miles"),
            col("new.supplier_id").alias("new_supplier_id"),
            centimiles_to_miles("new.centimiles").alias("new_miles"),
            centimiles_to_miles(col("new.centimiles") - col("old.centimiles")).alias(
                "extra_miles"
            ),
        )
    )


def customers_near_affected_places(
    spark: SparkSession,
    source: Source,
    towns: Iterable[Town] = AFFECTED_TOWNS,
    miles: int = 50,
) -> DataFrame:
    """List customers to notify within ``miles`` of an affected town, with the nearest such town."""
    addresses, places = read_addresses(spark, source)
    affected_town_columns = ["affected_city", "affected_state"]
    sort_columns = ["centimiles", *affected_town_columns]

    affected_sites = (
        places.points()
        .filter(is_in_towns(*TOWN_COLUMNS, towns))
        .toDF(*affected_town_columns, *SITE_COLUMNS)
    )
    nearby_pairs = find_pairs_within_radius(
        places.points_by_town(), affected_sites, 100 * miles, places.join_side
    )
    nearest_per_town = first_per_group(nearby_pairs, TOWN_COLUMNS, sort_columns)
    customer_addresses = normalize_address_towns(addresses.dropna(subset="customer_id"))
    return (
        first_per_group(
            places.attach(customer_addresses, nearest_per_town),
            ["customer_id"],
            sort_columns,
        )
        .join(SourceTables(spark, source).read("customer_data"), "customer_id")
        .select(
            "customer_id",
            "email",
            *affected_town_columns,
            centimiles_to_miles().alias("distance_in_miles"),
        )
    )

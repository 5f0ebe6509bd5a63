"""Jobs that geocode addresses and suppliers and diagnose geocoding failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from ladle.functions.geo import centimiles_to_miles, has_coordinates
from ladle.functions.text import clean, clean_upper, is_blank
from ladle.operators import geocoding, reports
from ladle.operators.geocoding import (
    POINT_COLUMNS,
    TOWN_COLUMNS,
    Places,
    normalize_address_towns,
    geocode,
    locate_addresses,
    normalize_supplier_towns,
    with_address_count,
    with_town,
)
from ladle.operators.spatial import compute_diameters
from ladle.operators.spelling import suggest_cities
from ladle.plans.inputs import read_addresses, read_network, read_suppliers
from ladle.sources.stored import OutputFolder
from ladle.sources.tables import Source, SourceTables


def geocode_addresses(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write one point per address to ``located_addresses``, with null coordinates if none is found."""
    geocoded = locate_addresses(*read_addresses(spark, source), how="left")
    output_df = geocoded.select(
        "address_id", "customer_id", *POINT_COLUMNS, "candidate_points"
    )
    table = OutputFolder(spark, output_dir).table("located_addresses")
    return table.write(output_df.fillna(0, "candidate_points"))


def geocode_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Join suppliers to all matching lookup rows, dropping whitespace-padded and unknown towns."""
    suppliers, places = read_suppliers(spark, source)
    return geocode(suppliers, places, "supplier_city", "supplier_state", lower)


def geocode_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Join addresses to all distinct matching lookup rows, dropping unknown towns."""
    addresses, places = read_addresses(spark, source)
    return geocode(addresses, places, "customer_city", "customer_state", distinct=True)


def geocode_keep_unmatched(spark: SparkSession, source: Source) -> DataFrame:
    """Left join addresses to all matching lookup rows, with null coordinates for unknown towns."""
    addresses, places = read_addresses(spark, source)
    return geocode(
        addresses, places, "customer_city", "customer_state", clean_upper, "left"
    )


def unique_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated lookup rows with their original names and address counts.

    Rows with a null city or state are dropped.
    """
    addresses, places = read_addresses(spark, source)
    named_places = with_town(
        places.cities.distinct(), "city_name", "state_abbr"
    ).dropna(subset=TOWN_COLUMNS)
    places_with_counts = with_address_count(named_places, addresses)
    return places_with_counts.select(
        "city_name", "state_abbr", "geo_location.*", "addresses"
    )


def anchor_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the selected coordinates and the address count for each anchor city."""
    addresses, places = read_addresses(spark, source)
    chicago, gary = (
        places.anchor(city, state).select(
            lit(city.lower()), lit(state.lower()), *POINT_COLUMNS
        )
        for city, state in reports.ANCHOR_CITIES.values()
    )
    anchors = chicago.union(gary).toDF(*TOWN_COLUMNS, *POINT_COLUMNS)
    return with_address_count(anchors, addresses)


def customers_in_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with an address in an affected town, including those without preferences."""
    tables = SourceTables(spark, source)
    addresses = tables.read("customer_address")
    customers = tables.read("customer_data")
    return reports.customers_in_towns(addresses, customers).select(
        "customer_id", "customer_name", "customer_city", "customer_state"
    )


def anchor_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute address-to-anchor-city distances in whole miles, once per matching lookup row."""
    addresses, places = read_addresses(spark, source)
    return geocoding.with_anchor_distances(addresses, places, reports.ANCHOR_CITIES)


def geocode_audit(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count addresses and suppliers by geocoding outcome, using the reports' matching rules.

    Rows that geocoding would drop or duplicate are written to ``geocode_quarantine`` for repair.
    """
    addresses, suppliers, places = read_network(spark, source)
    point_counts = _count_lookup_entries(places).select(
        *TOWN_COLUMNS, "distinct_points"
    )

    def with_outcome(df: DataFrame, source_table: str) -> DataFrame:
        outcome = (
            when(is_blank("city") | is_blank("state"), "blank")
            .when(isnull("distinct_points"), "unknown")
            .when(isnull("matches_as_typed"), "padded")
            .when(col("distinct_points") == 0, "no_point")
            .when(col("distinct_points") > 1, "ambiguous")
            .otherwise("located")
        )
        return (
            places.attach(df, point_counts, "left")
            .withColumns({"source_table": lit(source_table), "outcome": outcome})
            .drop(*point_counts.columns, "matches_as_typed")
        )

    # Only suppliers must also match on the untrimmed join key.
    untrimmed_towns = (
        places.rows(lower)
        .select(*TOWN_COLUMNS, lit(True).alias("matches_as_typed"))
        .distinct()
    )
    suppliers = places.attach(
        normalize_supplier_towns(suppliers), untrimmed_towns, "left"
    )
    addresses = addresses.withColumn("matches_as_typed", lit(True))
    audit_df = with_outcome(
        normalize_address_towns(addresses), "customer_address"
    ).unionByName(
        with_outcome(normalize_supplier_towns(suppliers, clean), "supplier_info"),
        allowMissingColumns=True,
    )
    quarantine = OutputFolder(spark, output_dir).table("geocode_quarantine")
    quarantine.write(audit_df.filter(col("outcome") != "located"))

    outcome_counts = audit_df.groupBy("source_table", "outcome").agg(
        count("*").alias("row_count")
    )
    table_row_count = F.sum("row_count").over(Window.partitionBy("source_table"))
    return outcome_counts.withColumn("row_share", col("row_count") / table_row_count)


def ambiguous_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return towns with multiple lookup rows, with their spread in miles and address count."""
    addresses, places = read_addresses(spark, source)
    spreads = compute_diameters(places.points(), TOWN_COLUMNS).select(
        *TOWN_COLUMNS, centimiles_to_miles().alias("spread_miles")
    )
    duplicate_towns = places.attach(
        _count_lookup_entries(places).filter(col("lookup_rows") > 1), spreads, "left"
    )
    return with_address_count(duplicate_towns, addresses)


def city_spelling_repair(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest same-state city by edit distance for each address in an unknown town."""
    addresses, places = read_addresses(spark, source)
    return suggest_cities(
        normalize_address_towns(addresses), "address_id", places, max_edits
    )


def supplier_spelling_repair(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Suggest a known city for each supplier left unmatched because its town is misspelt."""
    suppliers, places = read_suppliers(spark, source)
    return suggest_cities(
        normalize_supplier_towns(suppliers, clean), "supplier_id", places, max_edits
    )


def _count_lookup_entries(places: Places) -> DataFrame:
    """Count ``lookup_rows`` and ``distinct_points`` (complete coordinates only) per town."""
    point = when(has_coordinates(POINT_COLUMNS), struct(*POINT_COLUMNS))
    return (
        places.rows()
        .groupBy(*TOWN_COLUMNS)
        .agg(
            count("*").alias("lookup_rows"),
            count_distinct(point).alias("distinct_points"),
        )
    )

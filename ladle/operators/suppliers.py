"""Distances between customers and suppliers.

Suppliers in the same town share a location and ties are broken by lowest id, so only each town's
``k`` lowest ids can be among the ``k`` nearest. The nearest-neighbour search therefore runs on
the lookup table's points, and its result is joined to the addresses in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    collect_list,
    count,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    struct,
)

from ladle.functions.geo import min_distance_centimiles
from ladle.operators.geocoding import (
    POINT_COLUMNS,
    TOWN_COLUMNS,
    Places,
    normalize_address_towns,
    normalize_supplier_towns,
)
from ladle.operators.joins import broadcast_if_small
from ladle.operators.ranking import first_per_group, top_k, top_k_distinct
from ladle.operators.spatial import CELLS_PER_SITE, SITE_COLUMNS, find_nearest_sites
from ladle.session import task_count
from ladle.sources.scratch import materialise

SUPPLIER_TOWN_COLUMNS = ("supplier_city", "supplier_state")
_PAIRS_PER_TASK = 5_000_000


def expand_to_supplier_sites(supplier_towns: DataFrame, places: Places) -> DataFrame:
    """Join supplier town rows to each of the town's points and rename to the site columns."""
    geocoded = places.attach(supplier_towns, places.points(lower))
    return geocoded.withColumnsRenamed(
        dict(
            zip(
                [*TOWN_COLUMNS, *POINT_COLUMNS], [*SUPPLIER_TOWN_COLUMNS, *SITE_COLUMNS]
            )
        )
    )


def count_suppliers_per_town(suppliers: DataFrame) -> DataFrame:
    """Return each town's supplier count as ``suppliers`` and lowest supplier id as ``town_id``."""
    return (
        normalize_supplier_towns(suppliers)
        .groupBy(*TOWN_COLUMNS)
        .agg(F.min("supplier_id").alias("town_id"), count("*").alias("suppliers"))
    )


def find_nearest_to_points(
    origins: DataFrame,
    keys: Sequence[str],
    suppliers: DataFrame,
    places: Places,
    k: int = 1,
) -> DataFrame:
    """Return the ``k`` nearest suppliers per group of points: ``supplier_id``, ``centimiles``."""
    candidates = top_k(
        normalize_supplier_towns(suppliers), TOWN_COLUMNS, ["supplier_id"], k
    )
    sites = expand_to_supplier_sites(
        candidates.select(*TOWN_COLUMNS, "supplier_id"), places
    )
    join_hint = partial(places.join_side, rows_per_place=k * CELLS_PER_SITE)
    nearest = find_nearest_sites(
        origins,
        sites.select("supplier_id", *SITE_COLUMNS),
        keys,
        "supplier_id",
        k,
        join_hint,
    )
    return nearest.drop("rank")


def find_nearest_to_towns(
    suppliers: DataFrame, places: Places, k: int = 1
) -> DataFrame:
    """Return the ``k`` nearest suppliers for every town that has coordinates."""
    return find_nearest_to_points(
        places.points_by_town(), TOWN_COLUMNS, suppliers, places, k
    )


def find_nearest_to_customers(
    addresses: DataFrame, suppliers: DataFrame, places: Places, k: int = 1
) -> DataFrame:
    """Return the ``k`` distinct suppliers nearest to any of a customer's addresses, with ``rank``.

    Customers and suppliers with missing coordinates are excluded.
    """
    customer_addresses = normalize_address_towns(addresses.dropna(subset="customer_id"))
    pairs = places.attach(
        customer_addresses,
        find_nearest_to_towns(suppliers, places, k),
        rows_per_place=k,
    )
    return top_k_distinct(pairs, ["customer_id"], "supplier_id", "centimiles", k)


def find_best_matches(
    addresses: DataFrame, suppliers: DataFrame, places: Places
) -> DataFrame:
    """Return each customer's closest address-supplier pair, with all columns and ``centimiles``.

    Places in the lookup table that lack coordinates are included with a null distance, which
    sorts last. Ties are broken by lowest supplier id, then lowest address id.
    """
    matched_suppliers = places.attach(
        normalize_supplier_towns(suppliers), places.rows(lower), "left_semi"
    )
    candidates = materialise(
        first_per_group(matched_suppliers, TOWN_COLUMNS, ["supplier_id"]).drop(
            *TOWN_COLUMNS
        )
    )
    min_supplier_id = candidates.agg(F.min("supplier_id")).scalar()
    customer_addresses = normalize_address_towns(addresses.dropna(subset="customer_id"))
    matched_addresses = places.attach(customer_addresses, places.rows(), "left_semi")
    pairs = places.attach(
        matched_addresses, find_nearest_to_towns(candidates, places), "left"
    ).drop(*TOWN_COLUMNS)
    best_matches = first_per_group(
        pairs.withColumn("supplier_id", coalesce("supplier_id", min_supplier_id)),
        ["customer_id"],
        [asc_nulls_last("centimiles"), "supplier_id", "address_id"],
    )
    return best_matches.join(broadcast_if_small(candidates), "supplier_id")


def compute_town_distances(
    addresses: DataFrame, suppliers: DataFrame, places: Places
) -> DataFrame:
    """Return the minimum ``centimiles`` between every customer town and every supplier town.

    The result is the cross join of two town lists, each bounded by the lookup table's size. Each
    town is one row with an array of its points. Customer towns are hashed into buckets, and
    supplier towns are replicated to every bucket.
    """

    def collect_points(
        df: DataFrame,
        town_columns: Sequence[str],
        point_columns: Sequence[str],
        alias: str,
    ):
        return materialise(
            df.groupBy(*town_columns).agg(
                collect_list(struct(*point_columns)).alias(alias)
            )
        )

    customer_towns = places.attach(
        normalize_address_towns(addresses).select(*TOWN_COLUMNS).distinct(),
        places.points(),
    )
    supplier_towns = expand_to_supplier_sites(
        normalize_supplier_towns(suppliers).select(*TOWN_COLUMNS).distinct(), places
    )
    customer_towns = collect_points(customer_towns, TOWN_COLUMNS, POINT_COLUMNS, "a")
    supplier_towns = collect_points(
        supplier_towns, SUPPLIER_TOWN_COLUMNS, SITE_COLUMNS, "b"
    )
    num_buckets = max(
        task_count(customer_towns.sparkSession),
        customer_towns.count() * supplier_towns.count() // _PAIRS_PER_TASK,
    )
    customer_towns = customer_towns.withColumn(
        "band", pmod(F.hash(*TOWN_COLUMNS), lit(num_buckets))
    )
    supplier_towns = supplier_towns.withColumn(
        "band", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    pairs = customer_towns.repartitionById(num_buckets, "band").join(
        supplier_towns.repartitionById(num_buckets, "band").hint("shuffle_hash"), "band"
    )
    min_distance = min_distance_centimiles("a", POINT_COLUMNS, "b", SITE_COLUMNS)
    return pairs.select(
        *TOWN_COLUMNS, *SUPPLIER_TOWN_COLUMNS, min_distance.alias("centimiles")
    )

"""Capacity-constrained assignment of addresses to nearby suppliers.

Allocating the shortest edges first gives a stable matching: no address has a closer supplier
that has spare capacity or serves a more distant address. Addresses at the same point are
interchangeable, as are suppliers in the same town, so edges connect lookup points and carry counts.

Edges are processed in passes of increasing radius, each covering the points with unmet demand.
Each pass runs deferred acceptance until convergence: points propose and towns accept, using windows
partitioned by point and by town. The result is equivalent to one greedy pass over all edges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from ladle.operators.geocoding import (
    POINT_COLUMNS,
    TOWN_COLUMNS,
    Places,
    count_addresses_per_point,
    locate_addresses,
    normalize_supplier_towns,
)
from ladle.operators.joins import union_by_name
from ladle.operators.running import Rank
from ladle.operators.slicing import SlicedGroups
from ladle.operators.spatial import SITE_COLUMNS, find_pairs_within_radius
from ladle.operators.suppliers import (
    SUPPLIER_TOWN_COLUMNS,
    expand_to_supplier_sites,
    count_suppliers_per_town,
)
from ladle.sources.scratch import materialise, materialise_and_release

# Search radius for each pass. The last one covers the whole globe.
PASS_RADII_MILES = (200, 800, 3200, 12_500)
_ROUNDS_PER_JOB = 4
_SLOTS_PER_BUCKET = 64
_EDGE_ORDER = ("centimiles", "point_id", "town_id")


def assign_with_capacity(
    addresses: DataFrame,
    suppliers: DataFrame,
    places: Places,
    headroom: float = 1.25,
    passes: Sequence[int] = PASS_RADII_MILES,
) -> DataFrame:
    """Return the assigned ``supplier_id`` and distance in ``centimiles`` per geocoded address.

    Supplier capacity is ``headroom`` times the mean number of addresses per supplier, rounded up.
    """
    points = materialise(count_addresses_per_point(addresses, places))
    sites = materialise(
        expand_to_supplier_sites(count_suppliers_per_town(suppliers), places)
    )
    towns = sites.select(*SUPPLIER_TOWN_COLUMNS, "town_id", "suppliers").distinct()
    address_count = points.agg(F.sum("addresses")).first()[0] or 0
    supplier_count = towns.agg(F.sum("suppliers")).first()[0] or 1
    capacity = max(
        1, math.ceil(Fraction(str(headroom)) * address_count / supplier_count)
    )

    allocations = _allocate_to_towns(
        points.withColumnRenamed("addresses", "waiting"),
        sites.select(
            "town_id", *SITE_COLUMNS, (col("suppliers") * capacity).alias("free")
        ),
        places,
        passes,
    )
    slots = _assign_address_slots(
        addresses, allocations.join(points, "point_id"), places
    )
    slots = slots.withColumn("rank", floor(col("seat") / capacity) + 1)

    town_ids = towns.select(*SUPPLIER_TOWN_COLUMNS, "town_id").toDF(
        *TOWN_COLUMNS, "town_id"
    )
    town_suppliers = places.attach(
        normalize_supplier_towns(suppliers), town_ids
    ).select("town_id", "supplier_id")
    ranked_suppliers = SlicedGroups(
        town_suppliers, ["town_id"], ["supplier_id"]
    ).running(town_suppliers, rank=Rank())
    return slots.join(ranked_suppliers, ["town_id", "rank"]).select(
        "address_id", "supplier_id", "centimiles"
    )


def _allocate_to_towns(
    points: DataFrame, sites: DataFrame, places: Places, passes: Sequence[int]
) -> DataFrame:
    """Allocate each point's demand (``waiting``) to supplier towns, as ``booked`` counts."""
    allocations = []
    for radius_miles in passes:
        pending_points = _subtract_allocations(
            points, allocations, "point_id", "waiting"
        )
        if allocations and pending_points.isEmpty():
            break
        available_sites = _subtract_allocations(sites, allocations, "town_id", "free")
        edges = find_pairs_within_radius(
            pending_points, available_sites, 100 * radius_miles, places.join_side
        )
        grouped_edges = edges.groupBy("point_id", "waiting", "town_id", "free")
        allocations.append(
            _run_deferred_acceptance(
                grouped_edges.agg(F.min("centimiles").alias("centimiles"))
            )
        )
    return union_by_name(allocations)


def _subtract_allocations(
    nodes: DataFrame, allocations: list[DataFrame], key: str, amount_col: str
) -> DataFrame:
    """Subtract existing allocations from ``amount_col``, keeping nodes with a positive remainder."""
    if not allocations:
        return nodes
    allocated = (
        union_by_name(allocations).groupBy(key).agg(F.sum("booked").alias("used"))
    )
    remaining = col(amount_col) - coalesce("used", lit(0))
    updated = (
        nodes.join(allocated, key, "left")
        .withColumn(amount_col, remaining)
        .drop("used")
    )
    return updated.filter(col(amount_col) > 0)


def _run_deferred_acceptance(edges: DataFrame) -> DataFrame:
    """Run deferred acceptance on aggregated counts until convergence.

    On each edge, ``offer`` is the point's demand minus the capacity (``room``) on its shorter edges,
    and ``room`` is the town's capacity minus the offers on its shorter edges. Offers never decrease
    and capacity never increases, so an edge with no capacity can be pruned permanently.
    """

    def get_remaining(total_col: str, used_col: str, key: str) -> Column:
        return greatest(col(total_col) - _sum_preceding_edges(used_col, key), lit(0))

    checkpoint = edges = edges.withColumn("room", col("free"))
    while True:
        for _ in range(_ROUNDS_PER_JOB):
            offer_cols = {
                "offer": get_remaining("waiting", "room", "point_id"),
                "last_room": col("room"),
            }
            edges = edges.filter(col("room") > 0).withColumns(offer_cols)
            edges = edges.withColumn("room", get_remaining("free", "offer", "town_id"))
        checkpoint = edges = materialise_and_release(checkpoint, edges)
        if edges.filter(col("room") != col("last_room")).isEmpty():
            allocated = least("offer", "room").alias("booked")
            return edges.select(*_EDGE_ORDER, allocated).filter(col("booked") > 0)


def _sum_preceding_edges(amount_col: str, key: str) -> Column:
    """Return the running sum over a point's or town's edges, excluding the current edge."""
    return F.sum(amount_col).over(Window.partitionBy(key).orderBy(*_EDGE_ORDER)) - col(
        amount_col
    )


def _assign_address_slots(
    addresses: DataFrame, allocations: DataFrame, places: Places
) -> DataFrame:
    """Assign each address a town allocated to its point and a 0-based slot (``seat``) in it."""
    first_bucket = expr(f"at_point div {_SLOTS_PER_BUCKET}")
    last_bucket = expr(f"(at_point + booked - 1) div {_SLOTS_PER_BUCKET}")
    slot_ranges = (
        allocations.withColumn("at_point", _sum_preceding_edges("booked", "point_id"))
        .withColumn("in_town", _sum_preceding_edges("booked", "town_id"))
        .withColumn("bucket", explode(sequence(first_bucket, last_bucket)))
    )
    geocoded = locate_addresses(addresses, places).select("address_id", *POINT_COLUMNS)
    ranked_addresses = SlicedGroups(geocoded, POINT_COLUMNS, ["address_id"]).running(
        geocoded, rank=Rank()
    )
    offset = col("rank") - 1 - col("at_point")
    return (
        ranked_addresses.withColumn(
            "bucket", expr(f"(rank - 1) div {_SLOTS_PER_BUCKET}")
        )
        .join(slot_ranges, [*POINT_COLUMNS, "bucket"])
        .filter((offset >= 0) & (offset < col("booked")))
        .select(
            "address_id",
            "town_id",
            "centimiles",
            (col("in_town") + offset).alias("seat"),
        )
    )

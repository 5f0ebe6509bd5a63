"""Geocoding of free-text city and state names using the place lookup table.

A *town* is a normalized city and state pair, stored in the ``city`` and ``state`` columns. The
lookup may have several rows per town, with different or missing coordinates. Geometry is computed
once per town and then joined to the addresses, so its cost does not grow with the address count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, lower, struct

from ladle.functions.geo import has_coordinates, haversine_miles
from ladle.functions.numbers import round_to_integer
from ladle.functions.ordering import asc_nulls_last
from ladle.functions.text import clean, clean_upper
from ladle.operators.joins import broadcast_if_small, estimate_size_bytes
from ladle.session import small_table_tasks

TOWN_COLUMNS = ("city", "state")
POINT_COLUMNS = ("lat", "lon")
_ANCHOR_COLUMNS = ("_anchor_lat", "_anchor_lon")

Town = tuple[str, str]
Normalizer = Callable[[str], Column]


def with_town(
    df: DataFrame, city_col: str, state_col: str, normalize: Normalizer = clean
) -> DataFrame:
    """Add normalized ``city`` and ``state`` columns derived from the given string columns."""
    return df.withColumns({"city": normalize(city_col), "state": normalize(state_col)})


def normalize_address_towns(
    addresses: DataFrame, normalize: Normalizer = clean
) -> DataFrame:
    """Add town columns to addresses, normalizing case and trimming spaces by default."""
    return with_town(addresses, "customer_city", "customer_state", normalize)


def normalize_supplier_towns(
    suppliers: DataFrame, normalize: Normalizer = lower
) -> DataFrame:
    """Add town columns to suppliers. The default only lowercases, so padded names won't match."""
    return with_town(suppliers, "supplier_city", "supplier_state", normalize)


def is_in_towns(city_col: str, state_col: str, towns: Iterable[Town]) -> Column:
    """Check whether city and state match one of ``towns``, ignoring case and surrounding spaces."""
    normalized_towns = [
        lit([name.strip(" ").lower() for name in town]) for town in towns
    ]
    return array(clean(city_col), clean(state_col)).isin(normalized_towns)


class Places:
    """The place lookup table (``city_name``, ``state_abbr``, ``geo_location``) and derived views."""

    def __init__(self, cities: DataFrame):
        self.cities = cities.select("city_name", "state_abbr", "geo_location")

    def rows(self, normalize: Normalizer = clean, distinct: bool = False) -> DataFrame:
        """Return the town, ``lat`` and ``lon`` of each lookup row.

        ``distinct`` drops exact duplicates. Rows that differ in spelling or coordinates are kept.
        """
        lookup = self.cities.distinct() if distinct else self.cities
        normalized = with_town(lookup, "city_name", "state_abbr", normalize).dropna(
            subset=TOWN_COLUMNS
        )
        return normalized.select(*TOWN_COLUMNS, "geo_location.lat", "geo_location.lon")

    def points(self, normalize: Normalizer = clean) -> DataFrame:
        """Return each town's distinct points, excluding those with missing coordinates."""
        return self.rows(normalize).filter(has_coordinates(POINT_COLUMNS)).distinct()

    def points_by_town(self) -> DataFrame:
        """Return ``points`` repartitioned by town, so that per-town searches need no shuffle."""
        valid_points = self.rows().filter(has_coordinates(POINT_COLUMNS))
        return valid_points.repartition(
            small_table_tasks(self.cities.sparkSession), *TOWN_COLUMNS
        ).distinct()

    def lowest_points(self, normalize: Normalizer = clean) -> DataFrame:
        """Return each town's minimum (``lat``, ``lon``) and its number of ``candidate_points``."""
        return (
            self.points(normalize)
            .groupBy(*TOWN_COLUMNS)
            .agg(
                F.min(struct(*POINT_COLUMNS)).alias("point"),
                count("*").alias("candidate_points"),
            )
            .select(*TOWN_COLUMNS, "point.*", "candidate_points")
        )

    def anchor(self, city_name: str, state_abbr: str) -> DataFrame:
        """Return at most one row: the minimum point (nulls last) among exact name matches."""
        is_match = (col("city_name") == city_name) & (col("state_abbr") == state_abbr)
        points = self.cities.filter(is_match).select(
            "geo_location.lat", "geo_location.lon"
        )
        return points.orderBy(*asc_nulls_last(*POINT_COLUMNS)).limit(1)

    def join_side(self, df: DataFrame, rows_per_place: int = 1) -> DataFrame:
        """Broadcast ``df`` if small, assuming at most ``rows_per_place`` rows per lookup row."""
        return broadcast_if_small(df, rows_per_place * self._size_bytes)

    def attach(
        self,
        df: DataFrame,
        town_lookup: DataFrame,
        how: str = "inner",
        rows_per_place: int = 1,
    ) -> DataFrame:
        """Join ``df`` to town-level attributes, avoiding skew from large towns."""
        return df.join(
            self.join_side(town_lookup, rows_per_place), list(TOWN_COLUMNS), how
        )

    @cached_property
    def _size_bytes(self) -> int:
        return estimate_size_bytes(self.cities)


def geocode(
    df: DataFrame,
    places: Places,
    city_col: str,
    state_col: str,
    normalize: Normalizer = clean,
    how: str = "inner",
    distinct: bool = False,
) -> DataFrame:
    """Add ``lat`` and ``lon``, returning one row per lookup match on the normalized town.

    A left join keeps unmatched rows. ``distinct`` ignores exact duplicates in the lookup.
    """
    geocoded = places.attach(
        with_town(df, city_col, state_col, normalize),
        places.rows(normalize, distinct),
        how,
    )
    return geocoded.select(*df.columns, *POINT_COLUMNS)


def locate_addresses(
    addresses: DataFrame, places: Places, how: str = "inner"
) -> DataFrame:
    """Geocode each address to a single point, the minimum (``lat``, ``lon``) of its town."""
    return places.attach(
        normalize_address_towns(addresses), places.lowest_points(), how
    )


def count_addresses_per_point(addresses: DataFrame, places: Places) -> DataFrame:
    """Count ``addresses`` per geocoded point, using the minimum address ID as ``point_id``."""
    return (
        locate_addresses(addresses, places)
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("address_id").alias("point_id"), count("*").alias("addresses"))
    )


def with_address_count(towns: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add the number of ``addresses`` in each row's town."""
    counts = (
        normalize_address_towns(addresses)
        .groupBy(*TOWN_COLUMNS)
        .agg(count("*").alias("addresses"))
    )
    return towns.join(counts, list(TOWN_COLUMNS), "left").fillna(0, "addresses")


def with_anchor_distances(
    addresses: DataFrame,
    places: Places,
    anchors: Mapping[str, Town],
    normalize: Normalizer = clean_upper,
) -> DataFrame:
    """Add the rounded distance from each address to each anchor, as ``<name>_distance_miles``.

    An address appears once per matching lookup row, or once with null distances if unmatched. The
    result is empty if any anchor is missing from the lookup.
    """
    lookup = places.rows(normalize)
    for name, town in anchors.items():
        anchor = places.anchor(*town).first()
        if anchor is None:
            addresses, anchor = addresses.limit(0), (None, None)
        anchor_cols = {
            column: lit(degrees).cast("double")
            for column, degrees in zip(_ANCHOR_COLUMNS, anchor)
        }
        miles = round_to_integer(haversine_miles(POINT_COLUMNS, _ANCHOR_COLUMNS))
        lookup = lookup.withColumns(anchor_cols).withColumn(
            f"{name}_distance_miles", miles
        )
    distances = lookup.drop(*POINT_COLUMNS, *_ANCHOR_COLUMNS)
    return places.attach(
        normalize_address_towns(addresses, normalize), distances, "left"
    ).drop(*TOWN_COLUMNS)

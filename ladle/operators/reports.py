"""The shop's standing reports, as functions of the tables that they read."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_first,
    isnotnull,
    when,
)

from ladle.functions.geo import centimiles_to_miles
from ladle.functions.numbers import mean_to_tenth, ratio_to_tenth
from ladle.functions.ordering import asc_nulls_last
from ladle.functions.text import full_name
from ladle.functions.times import seconds_between
from ladle.operators import order_lines, preferences, sessions
from ladle.operators.events import PAYLOAD, mentions_view, with_fields
from ladle.operators.geocoding import Places, Town, with_anchor_distances, is_in_towns
from ladle.operators.joins import join_to_aggregate
from ladle.operators.ranking import first_per_group, most_common
from ladle.operators.slicing import SlicedGroups
from ladle.operators.suppliers import find_best_matches

# The towns affected by the delivery outage, and the cities from which they can be served instead.
AFFECTED_TOWNS = (
    ("concord", "ky"),
    ("georgetown", "ky"),
    ("ashland", "ky"),
    ("oakland", "ca"),
    ("pleasant hill", "ca"),
    ("arlington", "tx"),
    ("brownsville", "tx"),
)
ANCHOR_CITIES = {"chicago": ("CHICAGO", "IL"), "gary": ("GARY", "IN")}

# The published urgent-lines report shows the second-ranked line again in its third slot.
PUBLISHED_SLOT_RANKS = (1, 2, 2)


def nearest_supplier(
    cities: DataFrame, suppliers: DataFrame, addresses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Every locatable customer with their closest supplier, sorted by last and first name."""
    matches = find_best_matches(addresses, suppliers, Places(cities))
    return (
        matches.join(customers, "customer_id").select(
            "customer_id",
            "first_name",
            "last_name",
            "customer_city",
            "customer_state",
            "supplier_id",
            "supplier_name",
            "supplier_city",
            "supplier_state",
            centimiles_to_miles().alias("distance_in_miles"),
        )
        # The id lets the sort divide a very common name between tasks.
        .orderBy(*asc_nulls_last("last_name", "first_name", "customer_id"))
    )


def customer_preferences(
    cities: DataFrame,
    addresses: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    customers: DataFrame,
    k: int = 3,
) -> DataFrame:
    """Email, first name and first ``k`` food preferences of each customer in a known town."""
    matches = preferences.count_place_matches(addresses, Places(cities))
    ranked = preferences.rank_preferences(matches, answers, tags, k)
    recipients = customers.select("customer_id", "email", "first_name")
    return recipients.join(preferences.pivot_preferences(ranked, k), "customer_id")


def recipe_suggestion(mailing: DataFrame, recipes: DataFrame) -> DataFrame:
    """Add to ``customer_preferences`` the lowest-id recipe that carries ``pref_1``, if any."""
    per_tag = first_per_group(
        preferences.explode_recipe_tags(recipes), ["tag"], ["recipe_id"]
    )
    suggested = join_to_aggregate(
        mailing, per_tag.withColumnRenamed("tag", "pref_1"), "pref_1", "left"
    )
    return suggested.select(*mailing.columns, "recipe_id", "recipe_name")


def customers_in_towns(
    addresses: DataFrame, customers: DataFrame, towns: Iterable[Town] = AFFECTED_TOWNS
) -> DataFrame:
    """Each address in the towns with its customer's columns and their full ``customer_name``."""
    residents = addresses.filter(is_in_towns("customer_city", "customer_state", towns))
    named = customers.withColumn("customer_name", full_name("first_name", "last_name"))
    return residents.join(named, "customer_id")


def affected_customers(
    cities: DataFrame,
    addresses: DataFrame,
    customers: DataFrame,
    answers: DataFrame,
    towns: Iterable[Town] = AFFECTED_TOWNS,
    anchors: Mapping[str, Town] = ANCHOR_CITIES,
) -> DataFrame:
    """Customers in the towns who have active preferences, with their miles to each anchor."""
    in_towns = addresses.filter(is_in_towns("customer_city", "customer_state", towns))
    ids = in_towns.select("customer_id").distinct()
    counts = preferences.count_active_answers(
        join_to_aggregate(answers, ids, "customer_id", "semi")
    )
    residents = join_to_aggregate(
        in_towns, customers.join(counts, "customer_id"), "customer_id"
    ).select(
        full_name("first_name", "last_name").alias("customer_name"),
        "customer_city",
        "customer_state",
        "food_pref_count",
    )
    return with_anchor_distances(residents, Places(cities), anchors)


def site_metrics(events: DataFrame) -> DataFrame:
    """One row with the two published web figures, which are not what their names suggest.

    ``avg_session_duration`` is the session's span so far, averaged over events.
    ``avg_searches_to_recipe_view`` is the mean position of recipe views in their sessions.
    ``session_summary`` has the per-session figures.
    """
    groups = sessions.slice_sessions_by_time(events, sessions.ID_ORDER)
    numbered = groups.number(sessions.flag_views(events, groups), "position").drop(
        PAYLOAD
    )
    # Views with one id all take its lowest position. The other rows share the null id.
    per_view = (
        sessions.with_running_bounds(numbered, groups)
        .withColumn(
            "span", seconds_between("first_session_event", "last_session_event")
        )
        .groupBy(when(col("is_view"), col("event_id")))
        .agg(
            F.sum(col("span").cast("decimal(19,0)")).alias("seconds"),
            count("span").alias("spans"),
            F.min(when(col("is_view"), col("position"))).alias("position"),
            count_if("is_view").alias("views"),
        )
    )
    return per_view.agg(
        ratio_to_tenth(F.sum("seconds"), F.sum("spans")).alias("avg_session_duration"),
        mean_to_tenth("position", weight="views").alias("avg_searches_to_recipe_view"),
    )


def session_summary(events: DataFrame, groups: SlicedGroups | None = None) -> DataFrame:
    """One row: sessions, their mean length, the first view's mean position, the top recipe."""
    timeline = sessions.Timeline(
        events.filter(isnotnull(sessions.SESSION)), groups, shared=True
    )
    # Views of one recipe share a few payload texts, and each text is parsed once.
    payloads = timeline.rows.filter(mentions_view()).groupBy(PAYLOAD).count()
    favourite = most_common(
        with_fields(payloads, "recipe_id"), [], "recipe_id", weight="count"
    )
    figures = [
        count("*").alias("total_unique_sessions"),
        *sessions.session_mean_aggregates(),
    ]
    return _combine_single_rows(
        timeline.spans().agg(*figures), favourite.toDF("most_viewed_recipe")
    )


def top_urgent_lines(
    customers: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    segment: str = order_lines.AUTOMOBILE,
    priority: str = order_lines.URGENT,
    limit: int | None = 100,
    slot_ranks: Sequence[int] = PUBLISHED_SLOT_RANKS,
) -> DataFrame:
    """The costliest urgent lines side by side, for the customers whose such lines are latest.

    Without a ``limit``, all customers are listed.
    """
    chosen = order_lines.get_customer_orders(customers, orders, segment, priority)
    lines = order_lines.join_lines_to_orders(lineitem, chosen)
    summary = order_lines.summarise_top_lines(lines, ranks=slot_ranks)
    latest_first = summary.orderBy(desc_nulls_first("last_order_date"), "customer_key")
    return latest_first if limit is None else latest_first.limit(limit)


def _combine_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row from two results of one row at most, which are computed at the same time."""
    both = left.unionByName(right, allowMissingColumns=True)
    return both.agg(*[F.max(name).alias(name) for name in both.columns])

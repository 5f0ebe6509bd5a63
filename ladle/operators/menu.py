"""Greedy maximum coverage: select recipes that together cover as many customers as possible.

A recipe covers customers who like any of its tags, so the sum of its tags' like counts bounds its
gain. Exact gains are computed for the recipes with the highest bounds, then for any that could still
beat the best. Each task processes one page of recipes against one block of customers at a time,
and only the best candidates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ladle.operators.joins import broadcast_if_small
from ladle.operators.preferences import explode_recipe_tags
from ladle.session import small_table_tasks
from ladle.sources.scratch import (
    materialise,
    release,
    materialise_and_release,
    temporary_tables,
)
from ladle.sources.tables import create_literal_table

RECIPES_PER_PAGE = 8192

_MENU_SCHEMA = (
    "menu_number bigint, recipe_id string, recipe_name string, new_customers bigint, "
    "covered_share double"
)


def choose_menu(
    likes: DataFrame,
    recipes: DataFrame,
    size: int = 10,
    page_recipes: int = RECIPES_PER_PAGE,
) -> DataFrame:
    """Greedily select up to ``size`` recipes, each covering the most customers not yet covered.

    ``likes`` has one row per customer. Ties are broken by the lowest recipe ID.
    """
    uncovered = materialise(likes.select("likes"))
    customer_count = uncovered.count()
    covered_count = 0
    menu = []
    while len(menu) < size and (
        recipe := _find_best_recipe(uncovered, recipes, page_recipes)
    ):
        covered_count += recipe.gain
        coverage = covered_count / customer_count
        menu.append(
            (len(menu) + 1, recipe.recipe_id, recipe.recipe_name, recipe.gain, coverage)
        )
        uncovered = materialise_and_release(
            uncovered, uncovered.filter(~arrays_overlap("likes", lit(recipe.tags)))
        )
    release(uncovered)
    return create_literal_table(likes.sparkSession, menu, _MENU_SCHEMA)


@temporary_tables()
def _find_best_recipe(
    waiting: DataFrame, recipes: DataFrame, page_recipes: int
) -> Row | None:
    tag_counts = waiting.select(explode("likes").alias("tag")).groupBy("tag").count()
    bound_key = struct((-F.sum("count")).alias("loss"), "recipe_id").alias("promise")
    recipe_bounds = materialise(
        explode_recipe_tags(recipes)
        .join(broadcast_if_small(tag_counts), "tag")
        .groupBy("recipe_id", "recipe_name")
        .agg(collect_list("tag").alias("tags"), bound_key)
    )
    best = _select_max_gain_candidate(
        waiting, recipe_bounds.orderBy("promise").limit(page_recipes), 1
    )
    if best is None:
        return None
    threshold = struct(lit(-best.gain).cast("long"), lit(best.recipe_id))
    candidates = recipe_bounds.filter(col("promise") <= threshold)
    num_pages = math.ceil(candidates.count() / page_recipes)
    return (
        _select_max_gain_candidate(waiting, candidates, num_pages)
        if num_pages > 1
        else best
    )


def _select_max_gain_candidate(
    waiting: DataFrame, candidates: DataFrame, num_pages: int
) -> Row | None:
    """Return the candidate covering the most ``waiting`` customers, with that count as ``gain``."""
    num_partitions = small_table_tasks(waiting.sparkSession)
    page = pmod(xxhash64("recipe_id"), lit(num_pages)).cast("int").alias("page")
    pages = candidates.groupBy(page).agg(
        collect_list(struct("recipe_id", "tags")).alias("all")
    )
    # Salt the join key with ``lane`` to spread each page's customer blocks across several tasks.
    pages = pages.withColumn("lane", explode(sequence(lit(0), lit(num_partitions - 1))))
    customer_blocks = (
        waiting.mapInArrow(_build_tag_bitmaps, "tags array<string>, bits binary")
        .withColumn("lane", pmod(F.hash("bits"), lit(num_partitions)))
        .withColumn("page", explode(sequence(lit(0), lit(num_pages - 1))))
    )
    tiles = customer_blocks.repartition(num_partitions, "page", "lane").join(
        pages.hint("merge"), ["page", "lane"]
    )
    partial_counts = tiles.mapInArrow(
        _count_covered_customers, "recipe_id string, customers bigint"
    )
    gains = partial_counts.groupBy("recipe_id").agg(F.sum("customers").alias("gain"))
    return (
        gains.orderBy(desc("gain"), "recipe_id")
        .limit(1)
        .join(candidates, "recipe_id")
        .first()
    )


def _build_tag_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each batch as a tag-by-customer bitmap, with a trailing zero row for unknown tags."""
    for batch in batches:
        if len(
            encoded_tags := pc.dictionary_encode(batch["likes"].flatten(), "encode")
        ):
            likes_tag = np.zeros((len(encoded_tags.dictionary) + 1, len(batch)), bool)
            customer_indices = pc.list_parent_indices(batch["likes"]).to_numpy()
            likes_tag[encoded_tags.indices.to_numpy(), customer_indices] = True
            tags = pa.ListArray.from_arrays(
                [0, len(encoded_tags.dictionary)], encoded_tags.dictionary
            )
            yield pa.record_batch(
                {"tags": tags, "bits": [np.packbits(likes_tag, axis=1).tobytes()]}
            )


def _count_covered_customers(
    tiles: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each recipe in a page, count the customers in a block who like any of its tags."""
    for batch in tiles:
        for tags, bitmaps, page in zip(batch["tags"], batch["bits"], batch["all"]):
            bitmaps = np.frombuffer(bitmaps.as_py(), np.uint8).reshape(
                len(tags) + 1, -1
            )
            recipe_ids, tag_lists = page.values.flatten()
            tag_indices = (
                pc.index_in(tag_lists.flatten(), tags.values).fill_null(-1).to_numpy()
            )
            indices_by_recipe = np.split(
                tag_indices, np.cumsum(tag_lists.value_lengths().to_numpy())[:-1]
            )
            counts = [
                int(np.bitwise_count(np.bitwise_or.reduce(bitmaps[idx])).sum())
                for idx in indices_by_recipe
            ]
            yield pa.record_batch({"recipe_id": recipe_ids, "customers": counts})

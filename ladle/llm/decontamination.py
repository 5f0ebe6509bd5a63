"""Detect benchmark items in a corpus by greedy string tiling, even if their parts are reordered.

Documents and items are joined on *seeds*, the Karp-Rabin hashes of their minimum-length tiles. For
each candidate pair with enough shared seeds, the longest common run of unmarked words is
repeatedly marked as a tile (Wise, "String similarity via greedy string tiling and running
Karp-Rabin matching", 1993). A pair is scored by the fraction of the item that its tiles cover.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
)

from ladle.llm import arrays, corpus
from ladle.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    attach,
    make_chunked_arrow_udf,
    document_key,
    store,
    expand_struct,
)
from ladle.llm.spans import total_span_length, merge_spans, span
from ladle.llm.words import Words, tokenize_without_punctuation, rolling_hashes
from ladle.operators.joins import join_to_aggregate

# Seeds shared by more than this many items are treated as benchmark template text.
TEMPLATE_ITEM_THRESHOLD = 16

_BLOOM_FILTER_WORD_BOUNDS = 1 << 15, 1 << 21
_NOT_IN_DOCUMENT, _NOT_IN_ITEM = 0, 1


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.6
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` matched, and the best match's ``item_id`` and ``coverage``.

    The best match has the highest coverage, with ties broken by lowest id. Unmatched documents,
    including null or empty ones, get a null ``item_id`` and coverage 0. See
    ``find_benchmark_matches`` for the matching rules.
    """
    matches = _find_matches(docs, benchmark, min_tile, min_coverage)
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage")).alias("best")
    summary = struct(count("*").alias("n_items"), best_match).alias("contaminated")
    summary_col = col("contaminated")
    return attach(
        docs, matches.groupBy(DOCUMENT_KEY_COLUMNS).agg(summary), "contaminated"
    ).withColumns(
        {
            "contaminated": summary_col.isNotNull(),
            "n_items": coalesce(summary_col["n_items"], lit(0)),
            "item_id": summary_col["best"]["item_id"],
            "coverage": coalesce(summary_col["best"]["coverage"], lit(0.0)),
        }
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.6
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs whose ``coverage`` is at least ``min_coverage``.

    ``coverage`` is the fraction of the item's words covered by ``tiles``. ``benchmark`` must have
    ``item_id`` and ``text`` columns, and is deduplicated on them. Case and punctuation are ignored.

    A tile has at least ``min_tile`` words, so shorter items, which would match by chance, never
    match. Each tile has a zero-based ``item_start`` and ``doc_start`` and a ``length``, in words.
    """
    matches = _find_matches(docs, benchmark, min_tile, min_coverage)
    return matches.select("doc_id", "item_id", "coverage", "tiles")


def find_greedy_tiles(
    item: np.ndarray, document: np.ndarray, min_tile: int
) -> list[tuple]:
    """Return the ``(item_start, doc_start, length)`` tiles of two arrays of word hashes.

    Ties are broken by leftmost position.
    """
    item, document, tiles = item.copy(), document.copy(), []

    def has_no_match(length: int) -> bool:
        ngrams = np.sort(rolling_hashes(item, length))
        return not (
            arrays.find_sorted_indices(ngrams, rolling_hashes(document, length)) >= 0
        ).any()

    length = min(len(item), len(document)) + 1
    while n_matching_lengths := bisect_left(
        range(min_tile, length), True, key=has_no_match
    ):
        length = min_tile + n_matching_lengths - 1
        item_ngrams = rolling_hashes(item, length).copy()
        doc_ngrams = rolling_hashes(document, length)
        doc_starts = defaultdict(deque)
        for pos in np.flatnonzero(
            arrays.find_sorted_indices(np.sort(item_ngrams), doc_ngrams) >= 0
        ).tolist():
            doc_starts[doc_ngrams[pos]].append(pos)
        for start, ngram in enumerate(item_ngrams):
            while doc_starts[ngram] and _NOT_IN_ITEM not in (
                tile := item[start : start + length]
            ):
                pos = doc_starts[ngram].popleft()
                if np.array_equal(tile, document[pos : pos + length]):
                    tile[:], document[pos : pos + length] = (
                        _NOT_IN_ITEM,
                        _NOT_IN_DOCUMENT,
                    )
                    tiles.append((start, pos, length))
        length = min(length, np.count_nonzero(item != _NOT_IN_ITEM) + 1)
    return tiles


@corpus.stored_step
def _find_matches(
    docs: DataFrame, benchmark: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be at least 1, and min_coverage above 0 and up to 1"
        )
    items = _prepare_benchmark_items(benchmark, min_tile)
    excerpts = _extract_candidate_excerpts(
        docs, _build_seed_bloom_filter(items), min_tile
    )
    doc_seeds = excerpts.select(
        *DOCUMENT_KEY_COLUMNS, explode(array_distinct("seeds")).alias("seed")
    )
    pairs = (
        join_to_aggregate(
            doc_seeds, _select_item_seeds(items, min_tile, min_coverage), "seed"
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS, "item", "template_words", "n_words")
        .agg(F.sum("seed_words").alias("seed_words"))
        .filter(expr("(seed_words + template_words) / n_words") >= min_coverage)
        .join(excerpts.drop("seeds"), DOCUMENT_KEY_COLUMNS)
    )
    words = items.select("item", "item_id", col("words").alias("item_words"))
    # Repartition to avoid skew: a single item may appear in a third of the documents.
    pairs = join_to_aggregate(pairs, words, "item").repartition(
        *DOCUMENT_KEY_COLUMNS, "item"
    )

    @arrow_udf("array<struct<item_start:int,doc_start:int,length:int>>")
    def tile_udf(
        item_words: pa.Array, doc_words: pa.Array, positions: pa.Array
    ) -> pa.Array:
        def tile_pair(
            item: np.ndarray, doc: np.ndarray, doc_positions: np.ndarray
        ) -> list[tuple]:
            tiles = find_greedy_tiles(
                item.view(np.uint64), doc.view(np.uint64), min_tile
            )
            return [
                (start, int(doc_positions[idx]), length)
                for start, idx, length in sorted(tiles)
            ]

        columns = (
            x.to_numpy(zero_copy_only=False) for x in (item_words, doc_words, positions)
        )
        fields = dict.fromkeys(["item_start", "doc_start", "length"], pa.int32())
        return pa.array(list(map(tile_pair, *columns)), pa.list_(pa.struct(fields)))

    tiled = pairs.withColumn(
        "tiles", tile_udf.asNondeterministic()("item_words", "words", "positions")
    )
    coverage = aggregate("tiles.length", lit(0), lambda acc, x: acc + x) / col(
        "n_words"
    )
    scored = tiled.select(
        *DOCUMENT_KEY_COLUMNS, "doc_id", "item_id", "tiles", coverage.alias("coverage")
    )
    return scored.filter(col("coverage") >= min_coverage)


def _prepare_benchmark_items(benchmark: DataFrame, min_tile: int) -> DataFrame:
    def hash_items(texts: pa.Array) -> pa.Array:
        words = tokenize_without_punctuation(texts)
        hashes = words.hashes()
        n_seeds = np.maximum(np.diff(words.offsets) - min_tile + 1, 0)
        seeds = rolling_hashes(hashes, min_tile)[
            arrays.concat_ranges(words.offsets[:-1], n_seeds)
        ]
        return arrays.struct_array(
            words=arrays.list_array(hashes.view(np.int64), words.offsets),
            seeds=arrays.list_array(
                seeds.view(np.int64), arrays.lengths_to_offsets(n_seeds)
            ),
        )

    hashed = make_chunked_arrow_udf(
        hash_items, "words array<bigint>, seeds array<bigint>"
    )("text")
    items = expand_struct(benchmark.select("item_id", "text").distinct(), hashed)
    return store(items.drop("text").withColumn("item", monotonically_increasing_id()))


def _select_item_seeds(
    items: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to use as join keys, each with the number of item words it covers.

    Joining on template seeds would pair every document containing the template with every item.
    If the template alone cannot reach ``min_coverage`` for an item, its template seeds are
    therefore dropped and their words are assumed to match during candidate selection.
    """
    start = col("pos")
    seeds = items.select("item", F.size("words").alias("n_words"), posexplode("seeds"))
    seeds = seeds.withColumns(
        {"seed": col("col"), "words": span(start, start + min_tile)}
    )
    common_flags = seeds.groupBy("seed").agg(
        (count_distinct("item") > TEMPLATE_ITEM_THRESHOLD).alias("common")
    )
    seeds = join_to_aggregate(seeds, common_flags, "seed")
    n_covered = total_span_length(merge_spans(collect_list("words")))
    templates = (
        seeds.filter("common")
        .groupBy("item", "n_words")
        .agg(n_covered.alias("template_words"))
        .filter(col("template_words") / col("n_words") < min_coverage)
    )
    return (
        seeds.join(templates, ["item", "n_words"], "left")
        .filter(~col("common") | col("template_words").isNull())
        .fillna({"template_words": 0})
        .groupBy("seed", "item", "n_words", "template_words")
        .agg(n_covered.alias("seed_words"))
    )


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 16 MB. Each item seed sets two bits in one 64-bit word."""
    seeds = items.select(explode("seeds").alias("seed"))
    seed = col("seed")
    size = int(np.clip(1 << seeds.count().bit_length(), *_BLOOM_FILTER_WORD_BOUNDS))
    bit_mask = expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(seed >> 6 & 63))"
    )
    word_index = shiftright(seed, 32).bitwiseAND(size - 1)
    indices, values = seeds.groupBy(word_index).agg(bit_or(bit_mask)).toArrow().columns
    bloom = np.zeros(size, np.int64)
    bloom[indices.to_numpy()] = values.to_numpy()
    return bloom


def _extract_candidate_excerpts(
    docs: DataFrame, bloom: np.ndarray, min_tile: int
) -> DataFrame:
    """Extract each document's seeds that pass the Bloom filter, and the words they cover.

    Tiles can contain only these words, so the full texts never need to be shuffled.
    """

    def probe_bloom_filter(
        words: Words, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each hit's first word, and of the word after the hit, if any."""
        slots = bloom[seeds >> 32 & len(bloom) - 1]
        hits = np.flatnonzero(slots >> (seeds & 63) & slots >> (seeds >> 6 & 63) & 1)
        text_ends = words.offsets[np.searchsorted(words.offsets, hits, "right")]
        hit_ends = hits + min_tile
        return hits[hit_ends <= text_ends], hit_ends[hit_ends < text_ends]

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_text_batches(batches):
            words = tokenize_without_punctuation(chunk["text"])
            hashes = words.hashes()
            seeds = rolling_hashes(hashes, min_tile).view(np.int64)
            hits, hit_ends = probe_bloom_filter(words, seeds)
            # The word after a run of seeds becomes a separator, so that no tile spans two runs.
            covered = np.unique(hits[:, None] + np.arange(min_tile))
            indices = np.union1d(covered, hit_ends)
            values = np.where(
                arrays.find_sorted_indices(covered, indices) >= 0,
                hashes[indices],
                _NOT_IN_DOCUMENT,
            )
            offsets, seed_offsets = (
                np.searchsorted(x, words.offsets) for x in (indices, hits)
            )
            positions = indices - words.offsets[arrays.offsets_to_segment_ids(offsets)]
            columns = {
                **{name: chunk[name] for name in ["doc_id", *DOCUMENT_KEY_COLUMNS]},
                "seeds": arrays.list_array(seeds[hits], seed_offsets),
                "words": arrays.list_array(values.view(np.int64), offsets),
                "positions": arrays.list_array(positions.astype(np.int32), offsets),
            }
            yield pa.record_batch(columns).filter(pa.array(np.diff(seed_offsets) > 0))

    schema = (
        "doc_id bigint, sort_id bigint, text_hash bigint, "
        "seeds array<bigint>, words array<bigint>, positions array<int>"
    )
    texts = docs.select(col("doc_id").cast("long"), *document_key(), "text")
    return store(texts.mapInArrow(extract_excerpts, schema).distinct())

"""Compute corpus-wide frequencies for each text's hashed keys, such as shingles.

This is equivalent to a ``groupBy(key).count()`` joined back to the texts, optimised for
high-cardinality keys: about as many as the corpus has words, nearly all occurring once. Texts are
grouped into blocks. Each block pre-aggregates its keys and emits one packed row per slice (hash
partition) of the key space. Each slice sums these partial counts and returns only the keys that
occur more than once. A hot key shared by a third of all texts is thus shuffled once per block, and
each key costs about five bytes of shuffle instead of a full row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ladle.llm import arrays
from ladle.llm.corpus import store

BLOCK_BYTES_SETTING = "spark.ladle.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 8 << 20

CountLookup = Callable[[np.ndarray], np.ndarray]

_COUNTS_SCHEMA = "slice bigint, block bigint, keys binary, counts binary"
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def with_corpus_counts(
    texts: DataFrame,
    key_fn: Callable[[pa.Array], np.ndarray],
    transform_fn: Callable[[pa.RecordBatch, CountLookup], pa.RecordBatch],
    schema: str,
    bytes_per_key: int,
    chunk_bytes: int = arrays.CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform_fn`` to chunks of ``texts``, passing a lookup of corpus-wide key counts.

    ``texts`` must come from ``materialise_with_text_ids``. ``key_fn`` must return uniformly
    distributed unsigned 64-bit keys, about one per ``bytes_per_key`` bytes. Keys are truncated
    before the shuffle, so a few collide. Counts are never underestimated, and a key has the same
    count wherever it is looked up.
    """
    block_bytes = int(
        texts.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
    )
    n_texts, n_bytes = texts.agg(count("*"), F.sum(col("n_bytes") + 1)).first()
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    n_slices = math.ceil(8 * n_blocks / bytes_per_key)
    block_col = expr(f"text_id div {max(1, n_texts // n_blocks)}")

    def truncate(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(32)) * np.uint64(
            n_slices
        ) & ~_LOW_32_BITS_MASK | keys & _LOW_32_BITS_MASK

    def count_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in arrays.iter_consecutive_groups(batches, "block"):
            keys = [
                truncate(key_fn(chunk["text"]))
                for chunk in arrays.rechunk_text_batches(rows)
            ]
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            offsets = arrays.run_offsets(
                slice_ids := (keys >> np.uint64(32)).view(np.int64)
            )
            block_ids = np.full(len(offsets) - 1, block_id)
            yield _build_counts_batch(
                slice_ids[offsets[:-1]], block_ids, keys, counts, offsets
            )

    def transform_block(rows: pa.Table, key_counts: pa.Table) -> pa.Table:
        key_counts = key_counts.sort_by("slice")
        keys, offsets = arrays.packed_view(key_counts["keys"], np.uint32)
        slice_ids = key_counts["slice"].to_numpy().astype(np.uint64)
        keys = np.repeat(slice_ids << np.uint64(32), np.diff(offsets)) | keys
        order = np.argsort(keys, kind="stable")
        counts = np.append(
            arrays.packed_view(key_counts["counts"], np.uint32)[0][order], 1
        )
        keys = keys[order]

        def get_counts(query_keys: np.ndarray) -> np.ndarray:
            return counts[arrays.find_sorted_indices(keys, truncate(query_keys))]

        chunks = arrays.rechunk_text_batches(rows.to_batches(), chunk_bytes)
        return pa.Table.from_batches(
            [transform_fn(chunk, get_counts) for chunk in chunks]
        )

    partials = texts.select(block_col.alias("block"), "text").mapInArrow(
        count_block_keys, _COUNTS_SCHEMA
    )
    # Materialise the few totals to free the partial counts' shuffle files before shuffling texts.
    totals = store(
        partials.groupBy("slice").applyInArrow(_merge_partial_counts, _COUNTS_SCHEMA)
    ).groupBy("block")
    blocks = texts.withColumn("block", block_col).groupBy("block")
    return blocks.cogroup(totals).applyInArrow(transform_block, schema)


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    keys, offsets = arrays.packed_view(tallies["keys"], np.uint32)
    counts, _ = arrays.packed_view(tallies["counts"], np.uint32)
    indexed = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    indexed.sort()
    order = (indexed & _LOW_32_BITS_MASK).view(np.int64)
    bounds = arrays.run_offsets(indexed >> np.uint64(32))
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(
        np.diff(arrays.lengths_to_offsets(counts[order])[bounds]), np.diff(bounds)
    )
    repeated_idx = np.flatnonzero(totals > 1)
    slice_ids = tallies["slice"].to_numpy()
    block_ids = tallies["block"].to_numpy()
    offsets = np.searchsorted(repeated_idx, offsets)
    batch = _build_counts_batch(
        slice_ids, block_ids, keys[repeated_idx], totals[repeated_idx], offsets
    )
    return pa.Table.from_batches([batch.filter(pa.array(np.diff(offsets) > 0))])


def _build_counts_batch(slice_ids, block_ids, keys, counts, offsets) -> pa.RecordBatch:
    counts = np.minimum(counts, 0xFFFFFFFF)
    keys, counts = (
        arrays.packed_array(x.astype(np.uint32), offsets) for x in (keys, counts)
    )
    return pa.record_batch(
        {"slice": slice_ids, "block": block_ids, "keys": keys, "counts": counts}
    )

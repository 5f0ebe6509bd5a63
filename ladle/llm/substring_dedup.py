"""Remove long duplicate substrings from the corpus using sharded suffix arrays.

A suffix array makes identical windows adjacent, but only within a shard, so the corpus is sharded
by content. A window's *anchor* is the minimum hash of its short substrings, so identical windows
share an anchor. Texts are split into overlapping *segments*, each covering a run of windows with
the same anchor. Segments whose anchor occurs only once cannot contain duplicates and are filtered
out. The rest are sharded by anchor, and induced sorting finds the duplicate windows in each shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    transform,
    when,
)

from ladle.llm import arrays, corpus
from ladle.llm.corpus import DOCUMENT_KEY_COLUMNS, evaluate_once, store
from ladle.llm.frequencies import CountLookup, with_corpus_counts
from ladle.llm.induced_sorting import ScratchStorage, sort_suffixes
from ladle.llm.spans import complement_spans, merge_spans, span
from ladle.llm.words import HASH_BASE
from ladle.operators.joins import join_to_aggregate, union_by_name
from ladle.session import task_count
from ladle.sources.files import HadoopPath
from ladle.sources.scratch import get_shared_folder

# Segments are deduplicated before suffix sorting if their anchor count exceeds this threshold.
PREAGGREGATION_THRESHOLD = 8

_POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start"]
_SEGMENTS_SCHEMA = "sort_id bigint, text_hash bigint, start int, anchor bigint, n_uses bigint, text binary"
_SPANS_SCHEMA = "sort_id bigint, text_hash bigint, start int, end int"
_MAX_SEGMENT_WINDOWS = 1024
_SHARDS_PER_TASK = 64
_WINDOWS_PER_CHUNK = 1 << 15


def remove_repeated_substrings(
    docs: DataFrame,
    window_bytes: int = 100,
    shard_bytes: int = 2 << 20,
    crowded_above: int = 500,
    scratch: ScratchStorage | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``window_bytes``-byte substring with an earlier occurrence.

    Texts are compared as UTF-8, and substrings never span documents. The earlier occurrence may be
    in an earlier document or the same one, and may overlap. Duplicates are detected in the input,
    before any removal. Null text is treated as empty, and texts shorter than the window are kept.

    Adds ``removed_bytes`` (the maximal removed spans) and ``kept_bytes`` (the remaining bytes).
    ``text`` becomes the decoded ``kept_bytes``, with U+FFFD where a removal split a character.

    An anchor with more than ``crowded_above`` segments is resharded per window to reduce skew.
    ``scratch`` stores the sort queues and any shard too large for memory. It defaults to the shared
    folder if that is mounted; otherwise, a shard needs 40 times its size in memory.
    """
    if window_bytes < 1:
        raise ValueError("window_bytes must be at least 1")
    spark = docs.sparkSession
    scratch = scratch or ScratchStorage(
        HadoopPath(spark, get_shared_folder(spark)).mounted_path()
    )
    removals = _cuts(docs, window_bytes, shard_bytes, crowded_above, scratch)
    docs = corpus.attach(docs, removals, "removed_bytes", digest=corpus.text_digest())

    data = corpus.text_or_empty().cast("binary")
    first_doc = col("removed_bytes")
    is_duplicate = (corpus.sort_id() > first_doc["sort_id"]) & (
        length(data) >= window_bytes
    )
    removed_spans = when(is_duplicate, array(span(lit(0), length(data)))).otherwise(
        first_doc["spans"]
    )
    return (
        docs.withColumn("removed_bytes", coalesce(removed_spans, array()))
        .withColumn(
            "kept_bytes",
            evaluate_once(
                data, lambda raw: _remove_byte_spans(raw, col("removed_bytes"))
            ),
        )
        .withColumn("text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


@corpus.stored_step
def _cuts(
    docs: DataFrame,
    window: int,
    shard_bytes: int,
    crowded_above: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return the first document's ``sort_id`` and the ``spans`` to remove per text ``digest``."""
    texts = corpus.deduplicate_texts(docs)
    anchor_count = col("n_uses")
    segments = _find_candidate_segments(
        texts.withColumn("start", lit(0)), window, math.ceil(window / 3)
    )
    segments, spans = _preaggregate_hot_anchors(segments)
    if not (skewed_segments := segments.filter(anchor_count > crowded_above)).isEmpty():
        windows = _find_candidate_segments(
            corpus.materialise_with_text_ids(skewed_segments),
            window,
            anchor_bytes=window,
        )
        windows, duplicate_window_spans = _preaggregate_hot_anchors(windows)
        segments = union_by_name(
            [segments.filter(anchor_count <= crowded_above), windows]
        )
        spans = union_by_name([spans, duplicate_window_spans])
    spans = union_by_name(
        [spans, store(_find_duplicate_spans(segments, window, shard_bytes, scratch))]
    )

    merged = merge_spans(collect_list(span(col("start"), col("end"))))
    removals = texts.join(
        spans.groupBy(DOCUMENT_KEY_COLUMNS).agg(merged.alias("spans")),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    return removals.select("digest", struct("sort_id", "spans").alias("removed_bytes"))


class _Segments(NamedTuple):
    """Runs of windows that share an anchor, with their byte offsets in a batch."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, across segments or within one."""

    def extract_anchors(values: pa.Array) -> np.ndarray:
        segments = _split_by_anchor(*arrays.byte_view(values), window, anchor_bytes)
        return np.append(segments.anchors, segments.anchors[segments.recurs])

    def select_candidates(
        chunk: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        data, offsets = arrays.byte_view(chunk["text"])
        segments = _split_by_anchor(data, offsets, window, anchor_bytes)
        anchor_counts = lookup_counts(segments.anchors)
        candidates = np.flatnonzero(anchor_counts > 1)
        starts = segments.starts[candidates]
        lengths = segments.n_windows[candidates] + window - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        content = data[arrays.concat_ranges(starts, lengths)]
        return pa.record_batch(
            {
                **{name: chunk[name].take(rows) for name in DOCUMENT_KEY_COLUMNS},
                "start": np.int32(
                    chunk["start"].to_numpy()[rows] + starts - offsets[rows]
                ),
                "anchor": segments.anchors[candidates].view(np.int64),
                "n_uses": anchor_counts[candidates],
                "text": arrays.binary_array(
                    content, arrays.lengths_to_offsets(lengths)
                ),
            }
        )

    spacing = (window - anchor_bytes) // 2 + 1
    chunk_bytes = max(1, 4 * arrays.CHUNK_BYTES * spacing // window)
    texts = texts.select("text_id", "n_bytes", *_POSITION_COLUMNS, "text")
    return store(
        with_corpus_counts(
            texts,
            extract_anchors,
            select_candidates,
            _SEGMENTS_SCHEMA,
            spacing,
            chunk_bytes,
        )
    )


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> _Segments:
    """Split each text's windows into segments at anchor changes, capping the segment size."""
    lengths = np.diff(offsets)
    range_starts = offsets[:-1][lengths >= window]
    range_ends = offsets[1:][lengths >= window] - window + 1
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[range_starts] = is_text_boundary[range_ends] = True

    empty = np.zeros(0, np.int64)
    starts = [empty]
    anchors = [empty.view(np.uint64)]
    recurrences = [empty]
    prev_min_hash = None
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = data[
            chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1
        ].astype(np.uint64)
        hashes = _rolling_reduce(
            (chunk + np.uint64(1)) * HASH_BASE, anchor_bytes, _combine_hashes
        )
        min_hashes = _rolling_reduce(
            hashes, window - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
        )
        is_run_start = arrays.run_start_mask(min_hashes)
        is_run_start[0] = min_hashes[0] != prev_min_hash
        is_run_start |= is_text_boundary[chunk_start : chunk_start + len(min_hashes)]
        starts.append(chunk_start + (run_starts := np.flatnonzero(is_run_start)))
        anchors.append(min_hashes[run_starts])
        # Two windows in a run can be equal only if its anchor enters the sliding window again.
        recurrences.append(
            chunk_start
            + np.flatnonzero((hashes[-len(min_hashes) :] == min_hashes) & ~is_run_start)
        )
        prev_min_hash = min_hashes[-1]

    starts = np.concatenate(starts)
    anchors = arrays.mix64(np.concatenate(anchors))
    run_lengths = np.diff(starts, append=len(data) - window + 1)
    recurs = np.zeros(len(starts), bool)
    recurs[np.searchsorted(starts, np.concatenate(recurrences), "right") - 1] = True
    is_within_text = (
        starts + window <= offsets[np.searchsorted(offsets, starts, "right")]
    )
    segments_per_run = is_within_text * -(-run_lengths // _MAX_SEGMENT_WINDOWS)
    run_ids = np.repeat(np.arange(len(starts)), segments_per_run)
    offsets_in_run = _MAX_SEGMENT_WINDOWS * arrays.concat_ranges(
        np.zeros_like(segments_per_run), segments_per_run
    )
    n_windows = np.minimum(run_lengths[run_ids] - offsets_in_run, _MAX_SEGMENT_WINDOWS)
    return _Segments(
        starts[run_ids] + offsets_in_run, n_windows, anchors[run_ids], recurs[run_ids]
    )


def _rolling_reduce(
    values: np.ndarray, target_width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``target_width`` values by repeatedly doubling the width."""
    width = 1
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:], width)
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    return left * np.uint64(pow(int(HASH_BASE), width, 1 << 64)) + right


def _preaggregate_hot_anchors(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate segments with hot anchors. Return the segments to sort and duplicate spans."""
    hot_segments = segments.filter(col("n_uses") > PREAGGREGATION_THRESHOLD)
    position = struct(*_POSITION_COLUMNS)
    first_occurrences = store(
        hot_segments.groupBy("anchor", "n_uses", "text").agg(
            F.min(position).alias("first")
        )
    )
    occurrences = join_to_aggregate(
        hot_segments, first_occurrences.select("text", "first"), "text"
    )
    end = col("start") + length("text")
    deduplicated = first_occurrences.select("first.*", "anchor", "n_uses", "text")
    return (
        union_by_name(
            [segments.filter(col("n_uses") <= PREAGGREGATION_THRESHOLD), deduplicated]
        ),
        occurrences.filter(position > col("first")).select(
            *_POSITION_COLUMNS, end.alias("end")
        ),
    )


def _find_duplicate_spans(
    segments: DataFrame, window: int, shard_bytes: int, scratch: ScratchStorage
) -> DataFrame:
    total_bytes = segments.agg(F.sum(length("text"))).first()[0] or 0
    min_shards = min(task_count(segments.sparkSession), 8 * total_bytes // shard_bytes)
    n_shards = max(math.ceil(total_bytes / shard_bytes), min_shards, 1)
    # Append 0xFF, which never occurs in UTF-8, so runs of a repeated byte cannot span segments.
    sharded = segments.select(
        pmod("anchor", lit(n_shards)).alias("shard"),
        *_POSITION_COLUMNS,
        concat("text", lit(b"\xff")).alias("text"),
    )
    # Suffix sorting is expensive for its input size, so give each task an equal, small shard count.
    n_tasks = max(
        min(n_shards, task_count(segments.sparkSession)), n_shards // _SHARDS_PER_TASK
    )
    sharded = sharded.withColumn("task", (col("shard") % n_tasks).cast("int"))
    sharded = sharded.repartitionById(n_tasks, "task")
    shard_window = Window.partitionBy("task", "shard").orderBy(*_POSITION_COLUMNS)
    shard_frame = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shard_sizes = {
        "n_pieces": count("*").over(shard_frame),
        "n_bytes": F.sum(length("text")).over(shard_frame),
    }

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in arrays.iter_consecutive_groups(batches, "shard"):
            yield from _Shard(shard_batches, window, scratch).repeated_spans()

    ordered = sharded.withColumns(shard_sizes).sortWithinPartitions(
        "task", "shard", *_POSITION_COLUMNS
    )
    return ordered.mapInArrow(search_shards, _SPANS_SCHEMA)


class _Shard:
    """The segments of one shard, concatenated in corpus order."""

    def __init__(
        self, batches: Iterable[pa.RecordBatch], window: int, scratch: ScratchStorage
    ):
        first_batch = next(batches := iter(batches))
        n_bytes = first_batch["n_bytes"][0].as_py()
        n_segments = first_batch["n_pieces"][0].as_py()
        self.window, self.scratch = window, scratch
        self.text, self.opens_window = (
            scratch.zeros(n_bytes, dtype) for dtype in (np.uint8, bool)
        )
        self.pieces = {
            name: scratch.zeros(n_segments, np.int64)
            for name in [*_POSITION_COLUMNS, "position"]
        }
        byte_offset = row_offset = 0
        for chunk in arrays.rechunk_text_batches(chain([first_batch], batches)):
            data, offsets = arrays.byte_view(chunk["text"])
            self.text[byte_offset : byte_offset + len(data)] = data
            n_windows = np.diff(offsets) - window
            self.opens_window[
                arrays.concat_ranges(byte_offset + offsets[:-1], n_windows)
            ] = True
            rows = slice(row_offset, row_offset + len(chunk))
            self.pieces["position"][rows] = byte_offset + offsets[:-1]
            for name in _POSITION_COLUMNS:
                self.pieces[name][rows] = chunk[name].to_numpy()
            byte_offset = byte_offset + len(data)
            row_offset = rows.stop

    def repeated_spans(self) -> Iterator[pa.RecordBatch]:
        """Yield the byte spans covered by runs of duplicate windows, as document offsets."""
        is_duplicate = self._repeated_windows()
        for block in self.scratch.blocks(len(is_duplicate)):
            boundaries = block.start + np.flatnonzero(
                np.diff(is_duplicate[block], prepend=0, append=0)
            )
            starts, stops = boundaries[::2], boundaries[1::2]
            segment_ids = np.searchsorted(self.pieces["position"], starts, "right") - 1
            shift = (
                self.pieces["start"][segment_ids] - self.pieces["position"][segment_ids]
            )
            yield pa.record_batch(
                {
                    **{
                        name: self.pieces[name][segment_ids]
                        for name in DOCUMENT_KEY_COLUMNS
                    },
                    "start": (starts + shift).astype(np.int32),
                    "end": (stops + shift + self.window - 1).astype(np.int32),
                }
            )

    def _repeated_windows(self) -> np.ndarray:
        """Flag all but the earliest position in each run of suffixes with the same first window."""
        suffix_array, lcp = sort_suffixes(self.text, self.window, self.scratch)
        is_duplicate = self.scratch.zeros(len(self.text), bool)
        last_group = first_positions = np.zeros(0, np.int64)
        group_offset = 0
        for block in self.scratch.blocks(len(suffix_array)):
            suffix_groups = group_offset + np.cumsum(lcp[block] < self.window)
            window_indices = np.flatnonzero(self.opens_window.take(suffix_array[block]))
            window_groups = np.append(last_group, suffix_groups[window_indices])
            starts = np.append(
                first_positions[-1:], suffix_array[block][window_indices]
            )
            first_positions = np.minimum.reduceat(
                starts, arrays.run_offsets(window_groups)[:-1]
            )
            is_duplicate[starts], is_duplicate[first_positions] = True, False
            last_group = window_groups[-1:]
            group_offset = suffix_groups[-1]
        return is_duplicate


def _remove_byte_spans(data: Column, removed_spans: Column) -> Column:
    def slice_bytes(gap: Column) -> Column:
        return substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    return array_join(
        transform(complement_spans(removed_spans, length(data)), slice_bytes), ""
    ).cast("binary")

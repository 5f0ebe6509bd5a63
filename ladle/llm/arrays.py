"""NumPy views of Arrow batches, and array utilities shared by the operators' tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, from 0 to the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    offsets = run_offsets(values).tolist()
    return map(slice, offsets, offsets[1:])


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    return iter_run_slices(lengths_to_offsets(sizes)[:-1] // limit)


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a possibly chunked column as a single array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``byte_view``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_view(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of all lists and their offsets. Null lists count as empty."""
    lists = combine_chunks(lists)
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of ``list_view``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes for texts, or ``limit`` elements for lists."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return iter_bounded_slices(length_fn(values).fill_null(0).to_numpy() + 1, limit)


def rechunk_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator:
    """Split batches into chunks with about ``limit`` bytes in their ``text`` column."""
    for batch in batches:
        for rows in chunk_slices(batch["text"], limit):
            yield batch[rows]


def iter_consecutive_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator:
    """Group consecutive rows by a numeric column, yielding each group's key and batches."""
    parts = (
        batch[rows]
        for batch in batches
        for rows in iter_run_slices(batch[column].to_numpy())
    )
    return groupby(parts, key=lambda part: part[column][0].as_py())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def packed_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric segments into binary values, which Spark transfers much faster than arrays."""
    return binary_array(values, offsets * values.itemsize)


def packed_view(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into numeric values and offsets. Inverse of ``packed_array``."""
    data, offsets = byte_view(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize

"""Small NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > stops[:-1]
    return starts[is_start], stops[np.roll(is_start, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijective function with pseudorandom output."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices, each with less than ``max_bytes`` of ``text`` excluding its last row."""
    for batch in batches:
        row_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, stop in iter_runs(row_offsets // max_bytes):
            yield batch.slice(start, stop - start)
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of an integer key. The input must be sorted by that key."""

    def concat_batches(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
        return (
            slices[0]
            if len(slices) == 1
            else pa.Table.from_batches(slices).combine_chunks().to_batches()[0]
        )

    current_key, pending = None, []
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in iter_runs(keys):
            if pending and keys[start] != current_key:
                yield concat_batches(pending)
                pending = []
            current_key = keys[start]
            pending.append(batch.slice(start, stop - start))
    if pending:
        yield concat_batches(pending)

"""Utilities for processing Arrow batches as flat NumPy arrays in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def slice_batches(
    batches: Batches, column: str, max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `max_bytes` of `column` each, exceeding the limit by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(counts_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)


def align_batches_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` so that all rows with the same key are in one batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or buffered and buffered[-1][key][0].as_py() != keys[0]:
            complete_groups = pa.concat_batches(
                [*buffered, batch.slice(0, last_group_start)]
            )
            buffered = []
            yield complete_groups
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of an integer `key`. The input must be sorted by that key."""
    for batch in align_batches_by_key(batches, key):
        for start, end in pairwise(run_bounds(batch[key].to_numpy())):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into an Arrow binary array."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def as_strings(values: pa.Array) -> list[str]:
    """Decode values to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        value.decode(errors="replace") if value else ""
        for value in values.cast(pa.binary()).to_numpy(False)
    ]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)

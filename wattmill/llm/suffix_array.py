"""Suffix array construction for a single shard, by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than their successor) are sorted directly. The remaining L-type suffixes sort
after their successors, so their order is induced in a single scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np

from wattmill.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_bounds,
)
from wattmill.llm.hashing import sliding_uint64


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes."""
    is_s_type = _classify_s_type_suffixes(data)
    return _induced_sort(
        data, is_s_type, _radix_sort_suffixes(data, np.flatnonzero(is_s_type), depth)
    )


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair of `suffixes`, capped at `depth` bytes."""
    words = sliding_uint64(data, padding=depth)
    lcp = np.full(max(len(suffixes) - 1, 0), depth)
    pairs = np.arange(len(lcp))
    left = suffixes[:-1]
    right = suffixes[1:]
    for offset in range(0, depth, 8):
        diff_bits = words[offset:][left] ^ words[offset:][right]
        is_equal = diff_bits == 0
        diff_bits = diff_bits[~is_equal]
        lcp[pairs[~is_equal]] = (
            np.bitwise_count((diff_bits & -diff_bits) - 1).astype(int) // 8 + offset
        )
        pairs = pairs[is_equal]
        left = left[is_equal]
        right = right[is_equal]
    return np.minimum(
        lcp, np.minimum(len(data) - np.maximum(suffixes[:-1], suffixes[1:]), depth)
    )


def _classify_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the S-type suffixes.

    Within a run of equal bytes, the byte after the run determines the type. The last run is followed by the empty
    suffix, so it is L-type.
    """
    bounds = run_bounds(data)
    run_values = data[bounds[:-1]]
    is_s_type_run = np.zeros(len(run_values), bool)
    is_s_type_run[:-1] = run_values[:-1] < run_values[1:]
    return np.repeat(is_s_type_run, np.diff(bounds))


def _radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort `suffixes` in place with an MSD radix sort, a few bytes per pass, refining only groups that are still tied."""
    words = sliding_uint64(data, ">", padding=depth)
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        width = min(7, (64 - int(group_ids[-1]).bit_length()) // 8)
        starts = suffixes[tied]
        keys = group_ids << 8 * width | words[offset:][starts] >> 64 - 8 * width
        order = np.argsort(keys)
        suffixes[tied] = starts[order]
        sizes = np.diff(run_bounds(keys[order]))
        tied = tied[np.repeat(sizes > 1, sizes)]
        group_ids = counts_to_run_ids(sizes[sizes > 1]).view(np.uint64)
        offset += width
    # The data is zero-padded, so break any remaining ties by putting the shorter suffix first.
    suffixes[tied] = suffixes[tied][np.lexsort((-suffixes[tied], group_ids))]
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Place the sorted S-type suffixes at the bucket tails, then induce the L-type suffixes in a left-to-right scan."""
    bounds = counts_to_offsets(np.bincount(data, minlength=256))
    s_type_counts = np.bincount(data[is_s_type], minlength=256)
    suffixes = np.empty(len(data), np.int64)
    suffixes[concat_ranges(bounds[1:] - s_type_counts, s_type_counts)] = (
        sorted_s_suffixes
    )
    next_free = bounds[:-1].copy()
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def place_predecessors(scanned: np.ndarray) -> None:
        predecessors = scanned[follows_l_type[scanned]] - 1
        first_bytes = data[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(next_free, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    place_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bounds)):
        start = bounds[byte]
        while start < (end := next_free[byte]):
            place_predecessors(suffixes[start:end])
            start = end
        place_predecessors(suffixes[start : bounds[byte + 1]])
    return suffixes

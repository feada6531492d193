"""Document fingerprinting using locally consistent parsing.

A text's bytes are split into short phrases, each phrase is hashed, and the process repeats on the hashes until a
single root hash remains. Boundaries are chosen by deterministic coin tossing (Cole and Vishkin, 1986; Mehlhorn,
Sundar and Uhrig, 1997), which depends only on a few adjacent symbols. A passage therefore produces the same phrases
regardless of its position, except for a few at either end on each level.

All processing is partition-local and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    size,
    sort_array,
    split,
    substring_index,
)

from wattmill.llm.arrays import (
    Batches,
    flatten_bytes,
    slice_batches,
    counts_to_run_ids,
    concat_ranges,
    run_bounds,
)
from wattmill.llm.corpus import select_texts
from wattmill.llm.hashing import combine_hashes_by_run, hash_with_tags

NUM_SIGNATURES = 64
MIN_PHRASE_BYTES = 8

_SLICE_BYTES = 2**17
# Four rounds reduce 64-bit symbols to labels below 128, 14, 8 and finally 6.
_COIN_TOSSING_ROUNDS = 4


class _ParseLevel(NamedTuple):
    """The phrases of one parse level: their text indices, byte ranges in the concatenated texts, and hashes (`name`)."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    name: np.ndarray


def fingerprint(text: Column | str, **options: int) -> Column:
    """Compute a text's fingerprint, formatted as `root:signature,signature,...` in hexadecimal.

    The root is a hash of the whole text, and identical texts have identical fingerprints. The signatures are the
    smallest hashes among the root and all phrases of at least `min_bytes`: a uniform sample for `estimate_similarity`.
    Null is treated as the empty string, whose root is 0. Memory usage scales with the longest text.
    """
    return fingerprints(text, **options)[0]


def fingerprints(
    *texts: Column | str,
    signatures: int = NUM_SIGNATURES,
    min_bytes: int = MIN_PHRASE_BYTES,
) -> Column:
    """Return an array of each text's `fingerprint`. Each distinct text is parsed once per batch, across all columns."""

    def compute(*columns: pa.Array) -> pa.Array:
        encoded = (
            pa.chunked_array(columns)
            .dictionary_encode(null_encoding="encode")
            .combine_chunks()
        )
        batches = slice_batches(
            [pa.record_batch({"text": encoded.dictionary})], "text", _SLICE_BYTES
        )
        distinct_fingerprints = [
            value
            for batch in batches
            for value in _compute_fingerprints(batch["text"], signatures, min_bytes)
        ]
        row_fingerprints = pa.array(distinct_fingerprints, pa.string()).take(
            encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(row_fingerprints) + 1, len(columns)), row_fingerprints
        )

    return arrow_udf(compute, "array<string>")(*texts)


def estimate_similarity(
    left: Column | str, right: Column | str, *, signatures: int = NUM_SIGNATURES
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints. Identical texts score 1."""
    left, right = (split(substring_index(side, ":", -1), ",") for side in (left, right))
    sample = F.slice(sort_array(array_union(left, right)), 1, signatures)
    return size(array_intersect(sample, array_intersect(left, right))) / size(sample)


def fingerprint_documents(docs_df: DataFrame, **options: int) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates and null ids. Other columns are ignored."""
    return select_texts(docs_df).select(
        "doc_id", fingerprint("text", **options).alias("fingerprint")
    )


def extract_phrases(docs_df: DataFrame, *, min_bytes: int = 64) -> DataFrame:
    """Return phrases of at least `min_bytes` as `doc_id`, `level`, byte offsets `start` and `end`, and hash (`name`).

    Equal hashes indicate equal bytes, so grouping by `name` finds shared passages. Null and empty texts produce no
    phrases, duplicate rows produce duplicate phrases, and other columns are ignored.
    """

    def emit_phrases(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            for level_number, level in enumerate(_parse(data, offsets), 1):
                text_ids, starts, ends, hashes = (
                    column[level.end - level.start >= min_bytes] for column in level
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(text_ids),
                        "level": np.full(len(text_ids), level_number, np.int32),
                        "start": starts - offsets[text_ids],
                        "end": ends - offsets[text_ids],
                        "name": hashes.view(np.int64),
                    }
                )

    return select_texts(docs_df).mapInArrow(
        emit_phrases, "doc_id long, level int, start long, end long, name long"
    )


def _compute_fingerprints(
    texts: pa.Array, n_signatures: int, min_bytes: int
) -> Iterator[str]:
    data, offsets = flatten_bytes(texts)
    roots = np.zeros(len(texts), np.uint64)
    entries = []
    for level in _parse(data, offsets):
        roots[level.text] = level.name
        is_long_enough = level.end - level.start >= min_bytes
        entries.append(
            level.text[is_long_enough].astype(np.uint64) << 32
            | level.name[is_long_enough] >> 32
        )
    text_id_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << 32
    entries = np.sort(np.concatenate([*entries, text_id_prefixes[:-1] | roots >> 32]))
    entries = entries[run_bounds(entries)[:-1]]
    bounds = np.searchsorted(entries, text_id_prefixes)
    hashes = entries.astype(">u4")
    for root, start, end in zip(roots.tolist(), bounds, bounds[1:]):
        yield f"{root:016x}:{hashes[start:end][:n_signatures].tobytes().hex(',', 4)}"


def _parse(data: np.ndarray, offsets: np.ndarray) -> Iterator[_ParseLevel]:
    """Yield the parse levels of all texts bottom-up. A text's last level contains only its root."""
    text_ids = counts_to_run_ids(np.diff(offsets)).astype(np.int32)
    starts = np.arange(len(data), dtype=np.int32)
    symbols = data
    while len(symbols):
        runs = run_bounds(text_ids, symbols)
        text_ids = text_ids[runs[:-1]]
        starts = starts[runs[:-1]]
        symbols = hash_with_tags(symbols[runs[:-1]], np.diff(runs))
        bounds = _find_phrase_boundaries(text_ids, symbols)
        sizes = np.diff(bounds)
        text_ids = text_ids[bounds[:-1]]
        starts = starts[bounds[:-1]]
        symbols = combine_hashes_by_run(
            hash_with_tags(symbols, concat_ranges(1, sizes)), sizes
        )
        ends = np.minimum(np.append(starts[1:], len(data)), offsets[text_ids + 1])
        yield _ParseLevel(text_ids, starts, ends, symbols)
        is_active = np.bincount(text_ids)[text_ids] > 1
        text_ids = text_ids[is_active]
        starts = starts[is_active]
        symbols = symbols[is_active]


def _find_phrase_boundaries(text_ids: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the boundaries of phrases of about two to ten symbols. Adjacent symbols within a text must differ.

    Each round relabels a symbol with the index and value of the lowest bit that differs from the previous symbol.
    Adjacent labels stay distinct and only six values remain, so local maxima, which start phrases, are closely spaced.
    """
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[run_bounds(text_ids)] = True
    text_starts = np.flatnonzero(is_boundary[:-1])
    labels = symbols
    for _ in range(_COIN_TOSSING_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    is_local_max = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[1:-2] |= is_local_max & ~is_boundary[:-3] & ~is_boundary[2:-1]
    return np.flatnonzero(is_boundary)

"""Vectorized, non-cryptographic 64-bit hashing of byte strings, words and word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.arrays import flatten_bytes, counts_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup tables for word bytes: either everything except ASCII whitespace, or letters, digits and non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([bytes([byte]).isalnum() or byte >= 128 for byte in range(256)])

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_with_tags(values: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Hash each value together with a small integer tag, such as its position in a sequence."""
    return mix64(values + tags.astype(np.uint64) * GOLDEN_RATIO_64)


def sliding_uint64(
    data: np.ndarray, byte_order: str = "<", padding: int = 0
) -> np.ndarray:
    """Read the 8-byte window at each offset as a uint64, zero-padding the end and adding `padding` extra windows."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=1)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_byte_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of word bytes within the texts delimited by `offsets`."""
    is_word_byte = word_byte_table.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def hash_words(
    texts: pa.Array, word_byte_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words after ASCII lowercasing, and the word count of each text."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, ends = find_word_spans(data, offsets, word_byte_table)
    n_blocks = (ends - starts + 7) // 8
    positions = np.repeat(starts, n_blocks) + 8 * concat_ranges(0, n_blocks)
    remaining_bytes = np.repeat(ends, n_blocks) - positions
    blocks = (
        sliding_uint64(data)[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return combine_hashes_by_run(
        hash_with_tags(blocks, remaining_bytes), n_blocks
    ), np.diff(np.searchsorted(starts, offsets))


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams and the n-gram count of each text, given the output of `hash_words`.

    A text with fewer than `n` words produces a single hash of all its words, equal to that of the shorter n-gram.
    """
    starts = counts_to_offsets(word_counts + n - 1)
    padded = np.zeros(starts[-1] + n - 1, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    ngram_hashes = np.zeros(starts[-1], np.uint64)
    for position in reversed(range(n)):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += padded[position : position + len(ngram_hashes)]
    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    return mix64(ngram_hashes[concat_ranges(starts[:-1], ngram_counts)]), ngram_counts


def combine_hashes_by_run(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Combine each run of hashes, with lengths given by `counts`, into one order-independent hash."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[counts_to_offsets(counts)]))

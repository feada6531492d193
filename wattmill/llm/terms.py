"""Term extraction and counting. Terms are lowercased words, plus prefix stems that match different forms of a word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.arrays import (
    split_bytes,
    flatten_bytes,
    counts_to_offsets,
    counts_to_run_ids,
)
from wattmill.llm.hashing import ALPHANUMERIC, find_word_spans

_STEM_LENGTHS = range(3, 9)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]"


def count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the `vocabulary` terms in each text and return (rows, term ids, counts), sorted by row and term id.

    A text with at least one match also gets its total word count, under the extra term id `len(vocabulary)`.
    """
    words, word_ids, rows = _tokenize_words(texts)
    keys = []
    for terms in _iter_words_and_stems(words):
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[word_ids]
        matches = np.flatnonzero(term_ids >= 0)
        keys.append(rows[matches] << 32 | term_ids[matches])
    keys = np.concatenate(keys)
    keys, counts = np.unique(
        np.append(keys, keys >> 32 << 32 | len(vocabulary)), return_counts=True
    )
    matched_rows = keys >> 32
    term_ids = keys & 0xFFFFFFFF
    return (
        matched_rows,
        term_ids,
        np.where(term_ids < len(vocabulary), counts, np.bincount(rows)[matched_rows]),
    )


def count_document_frequencies(
    texts: pa.Array, is_positive: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each `term` with its document frequency in all texts (`n_texts`) and in positive texts (`n_marked`)."""
    words, word_ids, rows = _tokenize_words(texts)
    for terms in _iter_words_and_stems(words):
        encoded = terms.dictionary_encode(null_encoding="encode")
        pairs, _ = np.unique(
            rows << 32 | encoded.indices.to_numpy()[word_ids], return_counts=True
        )
        term_ids, n_terms = pairs & 0xFFFFFFFF, len(encoded.dictionary)
        counts = [
            np.bincount(ids, minlength=n_terms)
            for ids in (term_ids, term_ids[is_positive[pairs >> 32]])
        ]
        yield pa.record_batch(
            [encoded.dictionary, *counts], ["term", "n_texts", "n_marked"]
        ).drop_null()


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a dictionary of lowercased words, plus the dictionary index and source row of each occurrence."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " ")
    )
    starts, ends = find_word_spans(data, offsets, ALPHANUMERIC)
    encoded = split_bytes(
        data[ALPHANUMERIC.take(data)], counts_to_offsets(ends - starts)
    ).dictionary_encode()
    words = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    return (
        words,
        encoded.indices.to_numpy().astype(np.int64),
        counts_to_run_ids(np.diff(np.searchsorted(starts, offsets))),
    )


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefixes as `stem-` for each stem length (null unless the word exceeds that length)."""
    yield words
    lengths = pc.utf8_length(words)
    for stem_length in _STEM_LENGTHS:
        longer_words = pc.if_else(pc.greater(lengths, stem_length), words, None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(longer_words, 0, stem_length), "", "-"
        )

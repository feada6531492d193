"""Tests for Arrow batch slicing, grouping and word hashing."""

from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wattmill.llm.arrays import iter_groups, flatten_bytes, slice_batches
from wattmill.llm.hashing import NOT_SPACE, hash_ngrams, hash_words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.integers(-2, 2)), st.lists(st.integers(0, 12)))
def test_groups_are_complete_across_batch_boundaries(keys, split_points):
    batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch[start:end]
        for start, end in pairwise(sorted([0, *split_points, len(keys)]))
    ]
    actual = [group["key"].to_pylist() for group in iter_groups(batches, "key")]
    assert actual == [list(group) for _, group in groupby(sorted(keys))]


@deterministic_settings
@given(st.lists(st.none() | st.text(max_size=20)))
def test_slice_batches_preserves_values_and_bounds_slice_size(texts):
    slices = list(
        slice_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], "text", 16
        )
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(flatten_bytes(batch["text"])[1][-2] < 16 for batch in slices)


@deterministic_settings
@given(st.lists(st.text("aAbÉé\0 \n", max_size=40), max_size=6), st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, n):
    hashes, counts = hash_ngrams(
        *hash_words(pa.array(texts, pa.string()), NOT_SPACE), n
    )
    words_per_text = [text.encode().lower().split() for text in texts]
    ngrams = [
        [
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        ]
        for words in words_per_text
    ]
    assert counts.tolist() == list(map(len, ngrams))
    all_ngrams = sum(ngrams, [])
    assert len(set(zip(all_ngrams, hashes))) == len(set(all_ngrams)) == len(set(hashes))

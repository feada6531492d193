"""Tests for suffix arrays against naive sorting, and for substring deduplication against brute-force window counts."""

import hashlib
import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, size

from tests.llm.support import (
    assert_same_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_documents,
    tuples_of,
)
from wattmill.llm.queries import repeated_passages
from wattmill.llm.substring_dedup import (
    remove_duplicate_substrings,
    deduplicate_text_column,
)
from wattmill.llm.suffix_array import build_lcp_array, build_suffix_array


def deduplicate_brute_force(rows, min_bytes):
    """Yield the document ID, byte count, number of removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            if window_counts[text[start : start + min_bytes]] > 1:
                is_duplicate[start : start + min_bytes] = True
        n_spans = int((np.diff(is_duplicate.astype(int), prepend=0) == 1).sum())
        yield doc_id, len(text), n_spans, np.frombuffer(text, np.uint8)[
            ~is_duplicate
        ].tobytes()


def assert_matches_brute_force(spark, rows, min_bytes=200, **options):
    result_df = remove_duplicate_substrings(
        documents(spark, rows), min_bytes=min_bytes, **options
    )
    assert_same_rows(
        result_df.withColumn("spans", size("spans")),
        deduplicate_brute_force(rows, min_bytes),
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 6, b"a" * 9])).map(
        b"".join
    ),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    assert build_lcp_array(data, suffixes, depth).tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


def test_duplicates_require_200_bytes_without_crossing_document_boundaries(spark):
    source_text = generate_text(400, "letters").replace("é", "e")
    at_threshold = source_text[:200]
    too_short = source_text[300:499]
    intra_doc = source_text[600:850]
    cross_doc = source_text[900:1200]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{too_short}2",
        f"3{too_short}4",
        f"{intra_doc}|{intra_doc}",
    ]
    texts += [
        cross_doc[:150],
        cross_doc[150:],
        cross_doc,
        "x" * 200,
        "y" * 201,
        "ab" * 101,
        "0123456789" * 500,
        "é" * 100 + "è",
    ]
    assert_matches_brute_force(spark, [*make_edge_case_rows(), *enumerate(texts, 100)])


@pytest.mark.parametrize("min_bytes, crowd", [(24, 512), (24, 2), (3, 1)])
def test_random_duplicates_and_skewed_anchors_match_brute_force(
    spark, min_bytes, crowd
):
    rng = random.Random(crowd)
    fragments = [
        "a",
        "b",
        "c",
        "ab" * 4,
        "a licence that many share",
        *map(chr, range(200, 200 + 90 // min_bytes)),
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(300)
    ]
    assert_matches_brute_force(
        spark, rows + rows[:5], min_bytes, max_segments_per_anchor=crowd
    )


def test_sample_corpus_matches_brute_force(spark, small_tables):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, remaining_bytes in deduplicate_brute_force(
            read_sample_documents(small_tables), 200
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(repeated_passages(spark, small_tables), expected)


def test_deduplication_preserves_character_boundaries_and_other_columns(spark):
    passage = generate_text(60, "passage")
    docs_df = documents(
        spark, [f"one|{passage}é end", f"two/{passage}è stop", passage, "alone", None]
    )
    deduplicated_df = deduplicate_text_column(
        docs_df.withColumn("n_chars", length("text"))
    )
    assert deduplicated_df.columns == [*docs_df.columns, "n_chars"]
    expected = [("one| end", 8), ("two/ stop", 9), ("", 0), ("alone", 5), (None, None)]
    assert_same_rows(
        deduplicated_df.select("spans", "text", "n_chars"),
        [("other", *row) for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert tuples_of(remove_duplicate_substrings(documents(spark, []))) == []

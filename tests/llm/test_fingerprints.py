"""Tests that locally consistent parsing assigns identical passages the same phrase IDs at any offset."""

from collections import defaultdict

import pytest

from tests.llm.support import documents, make_edge_case_rows, generate_text, tuples_of
from wattmill.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    extract_phrases,
)


def test_fingerprints_match_iff_texts_are_equal_regardless_of_adjacent_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(["a", "aa", "ab", "ba", "ab" * 500, "ab" * 501, "\0", "\0\0"], 100),
    ]
    texts = [text for _, text in rows + rows[::-1]]
    fingerprints = dict(tuples_of(fingerprint_documents(documents(spark, texts))))
    pairs = {(text or "", fingerprints[doc_id]) for doc_id, text in enumerate(texts)}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len(set(fingerprints.values()))
    )
    assert len(tuples_of(fingerprint_documents(documents(spark, rows)))) == len(rows)


def test_interior_phrases_are_independent_of_passage_offset(spark):
    passage = generate_text(2000, "passage")
    prefixes = ["", "x", generate_text(7, "short"), generate_text(333, "long")]
    interior = defaultdict(set)
    texts = [prefix + passage + prefix[::-1] for prefix in prefixes]
    for doc_id, level, start, end, phrase_id in tuples_of(
        extract_phrases(documents(spark, texts), min_bytes=1)
    ):
        start, end = (
            offset - len(prefixes[doc_id].encode()) for offset in (start, end)
        )
        if level <= 4 and start >= 1000 and end <= len(passage.encode()) - 1000:
            interior[doc_id].add((level, start, end, phrase_id))
    assert (
        len(interior[0]) > 3000
        and interior[0] == interior[1] == interior[2] == interior[3]
    )


def test_each_level_covers_text_and_halves_phrase_count_without_id_collisions(spark):
    text = generate_text(500, "levels") + "z" * 99 + "abc" * 99
    levels = defaultdict(list)
    phrases_by_id = defaultdict(set)
    for _, level, start, end, phrase_id in sorted(
        tuples_of(extract_phrases(documents(spark, [text]), min_bytes=1))
    ):
        levels[level].append(text.encode()[start:end])
        phrases_by_id[phrase_id].add(text.encode()[start:end])
    assert all(b"".join(phrases) == text.encode() for phrases in levels.values())
    assert all(
        2 * len(levels[level + 1]) <= len(levels[level])
        for level in range(1, len(levels))
    )
    assert len(levels[len(levels)]) == 1 and all(
        len(phrases) == 1 for phrases in phrases_by_id.values()
    )


def test_similarity_reflects_text_overlap(spark):
    first, second, third, other = (generate_text(400, seed) for seed in range(4))
    text = first + second + third
    variants = [
        text,
        "x" + text,
        third + first + second,
        first + second + other,
        generate_text(1200, "unrelated"),
        None,
    ]
    pairs_df = spark.createDataFrame(
        [(text, variant) for variant in variants] + [("", None)], "a string, b string"
    )
    scores = [
        score
        for (score,) in tuples_of(
            pairs_df.select(estimate_similarity(fingerprint("a"), fingerprint("b")))
        )
    ]
    assert (
        scores == pytest.approx([1, 1, 1, 0.5, 0, 0, 1], abs=0.15)
        and scores[0] == scores[-1] == 1
    )


def test_empty_input_returns_no_fingerprints_or_phrases(spark):
    assert (
        tuples_of(fingerprint_documents(documents(spark, [])))
        == tuples_of(extract_phrases(documents(spark, [None])))
        == []
    )

"""Tests for the filtered Jaccard join against a brute-force comparison of all documents that share a shingle."""

import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.support import (
    assert_same_rows,
    documents,
    run_duckdb_query,
    make_edge_case_rows,
    generate_text,
    tuples_of,
)
from wattmill.llm import jaccard_join, shingles
from wattmill.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from wattmill.llm.queries import document_duplicates
from wattmill.llm.queries_sql import DOCUMENT_DUPLICATES
from wattmill.operators import joins


def find_duplicates_brute_force(texts):
    return run_duckdb_query(
        DOCUMENT_DUPLICATES,
        documents=pa.table({"doc_id": range(len(texts)), "text": texts}),
    )


def make_numbered_words(start, stop, prefix):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def generate_near_duplicate_texts(num_groups):
    rng = random.Random(4)
    texts = []
    for group_id in range(num_groups):
        words = generate_text(rng.choice([12, 30, 70]), group_id).split()
        for _ in range(24):
            variant = words[rng.randrange(len(words) // 3) :][
                : len(words) - rng.randrange(len(words) // 2)
            ]
            variant[rng.choice([0, len(variant) // 2, -1])] = rng.choice(
                ["this", "that"]
            )
            texts.append(" ".join(variant))
    return texts


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    texts = [
        make_numbered_words(0, 104, "a"),
        make_numbered_words(0, 84, "A"),
        make_numbered_words(0, 104, "b"),
    ]
    texts += [
        make_numbered_words(0, 83, "b"),
        *(make_numbered_words(10 * step, 10 * step + 104, "c") for step in range(4)),
    ]
    texts += [
        "Only\ttwo",
        " only \v two\n",
        "é",
        "É",
        "one\u00a0word",
        "go " * 50,
        "go go go go go",
        "go go go go",
    ]
    shingle_counts = [100, 80, 100, 79, 100, 100, 100, 100, *[1] * 8]
    components = [0, 0, 2, 3, 4, 4, 4, 4, 8, 8, 10, 11, 12, 13, 13, 15]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)),
        list(zip(range(16), shingle_counts, components)),
    )


def test_groups_of_variants_near_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 3000)
    texts = generate_near_duplicate_texts(25)
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)),
        find_duplicates_brute_force(texts),
    )


def test_pairs_and_link_counts_match_brute_force_when_tokens_are_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_PART", 3)
    texts = generate_near_duplicate_texts(8)
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts + texts[:30], 100),
        (None, texts[0]),
        (99, dict(make_edge_case_rows())[None] + " too"),
    ]
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]

    def are_similar(left, right):
        return bool(left) and 180 * len(left & right) >= 80 * (len(left) + len(right))

    def get_canonical_id(ngrams):
        return min(
            (
                doc_id
                for doc_id, other in doc_shingles
                if other == ngrams and doc_id is not None
            ),
            default=None,
        )

    members = [(doc_id, 0, doc_id, 0) for doc_id, ngrams in doc_shingles if not ngrams]
    members += [
        (
            n,
            len(ngrams),
            get_canonical_id(ngrams),
            sum(are_similar(ngrams, b) for _, b in doc_shingles) - 1,
        )
        for n, ngrams in doc_shingles
        if ngrams
    ]
    canonical_docs = sorted(
        {
            get_canonical_id(ngrams): ngrams for _, ngrams in doc_shingles if ngrams
        }.items(),
        key=lambda row: (row[0] is None, row[0]),
    )
    pairs = [
        (id_a, id_b, a & b, a | b)
        for (id_a, a), (id_b, b) in combinations(canonical_docs, 2)
        if are_similar(a, b)
    ]
    result = similar_pairs(documents(spark, rows))
    assert len(pairs) > 100
    assert_same_rows(result.members, members)
    assert_same_rows(
        result.pairs,
        [
            (id_a, id_b, len(overlap), len(overlap) / len(union))
            for id_a, id_b, overlap, union in pairs
        ],
    )


def test_large_near_duplicate_cluster_needs_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    words = generate_text(120, "crowd").split()
    texts = [
        " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]])
        for n in range(1500)
    ]
    actual = tuples_of(
        find_near_duplicate_groups(documents(spark, texts + texts[:1] * 500))
    )
    assert [row[2] for row in actual] == [0] * 2000 and sum(
        candidate_counts
    ) < 10 * len(texts)


def test_sample_corpus_matches_reference_query(spark, medium_tables):
    expected = run_duckdb_query(
        DOCUMENT_DUPLICATES,
        documents=pq.read_table(f"{medium_tables}/documents.parquet"),
    )
    assert_same_rows(document_duplicates(spark, medium_tables), expected)


def test_keeps_one_document_per_group_and_does_not_match_blank_texts(spark):
    rows = make_edge_case_rows()
    duplicates = [
        (None, rows[2][1]),
        (2**62 + 1, dict(rows)[2**62] + " and more"),
        (90, dict(rows)[None].upper().lower()),
    ]
    docs = documents(spark, rows + duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        list({*rows, duplicates[2]} - {(None, dict(rows)[None])}),
    )


def test_empty_input_returns_no_rows(spark):
    assert tuples_of(find_near_duplicate_groups(documents(spark, []))) == []
    assert list(map(tuples_of, similar_pairs(documents(spark, [])))) == [[], []]

"""Tests for LSH-based embedding deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import assert_same_rows, run_duckdb_query, tuples_of
from wattmill.llm.cross_polytope import CrossPolytopeLSH, rotate
from wattmill.llm.embedding_dedup import find_near_duplicate_vectors
from wattmill.llm.queries import embedding_duplicates
from wattmill.llm.queries_sql import EMBEDDING_DUPLICATES


def normalize_rows(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each row of `vectors`."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + (1 - cosine**2) ** 0.5 * normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1)[:, None]
    )


def compute_collision_rate(lsh, left, right):
    left = lsh.buckets(left)
    right = lsh.buckets(right)
    return (
        ((left[:, :, :1] == right) | (left == right[:, :, :1])).any(axis=(1, 2)).mean()
    )


def test_fast_rotation_is_orthogonal():
    rotated = rotate(
        np.eye(16), np.random.default_rng(0).choice([-1.0, 1.0], (3, 16, 1))
    )
    assert rotated.T @ rotated == pytest.approx(np.eye(16))


@pytest.mark.parametrize("dimensions", [10, 64, 384])
def test_collision_rate_is_high_at_threshold_and_low_for_unrelated_vectors(dimensions):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(1000, dimensions)))
    neighbors = rotate_to_cosine(vectors, 0.98, rng)
    assert compute_collision_rate(CrossPolytopeLSH(), vectors, neighbors) >= 0.99
    assert compute_collision_rate(
        CrossPolytopeLSH(), vectors, neighbors[::-1]
    ) <= 0.05 / (dimensions // 10)
    with_probes, without_probes = (
        compute_collision_rate(CrossPolytopeLSH(1, probes=count), vectors, neighbors)
        for count in (2, 0)
    )
    assert with_probes > without_probes + 0.2


@pytest.mark.parametrize("tile_points", [512, 40])
def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, tile_points):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(200, 64)))
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.985, rng))
    cluster = rotate_to_cosine(np.repeat(base[:1], 150, axis=0), 0.996, rng)
    near_threshold = [
        rotate_to_cosine(base[10:60], 0.9801, rng),
        rotate_to_cosine(base[60:110], 0.9799, rng),
    ]
    vectors = np.concatenate(
        [base, *chain, cluster, cluster[:20], 3 * cluster[:5], *near_threshold]
    ).astype(np.float32)
    labels = np.where(np.arange(len(vectors)) % 9 == 8, 1, 0)
    table = pa.table(
        {
            "vec_id": rng.permutation(len(vectors)),
            "embedding": list(vectors),
            "label": labels,
        }
    )
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(table), tile_points=tile_points
    )
    assert_same_rows(
        result_df, run_duckdb_query(EMBEDDING_DUPLICATES, embeddings=table)
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    unmatched_rows = [
        (vec_id, vector, "a") for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], "a"),
        (23, [1.0, 2.0], "b"),
    ]
    matched_rows = [
        (31, [1.0, 2.0], "a"),
        (31, [1.0, 2.0], "a"),
        (30, [1e300, 2e300], "a"),
        (None, [1e-300, 2e-300], "a"),
    ]
    schema = (
        "vec_id long, embedding array<double>, label string, point int, content int"
    )
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(
            [(*row, 0, 0) for row in unmatched_rows + matched_rows], schema
        )
    )
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in matched_rows
    ]
    assert_same_rows(result_df, expected)
    assert (
        tuples_of(find_near_duplicate_vectors(spark.createDataFrame([], schema))) == []
    )


def test_sample_embeddings_match_reference_query(spark, small_tables):
    table = spark.read.parquet(f"{small_tables}/embeddings.parquet").toArrow()
    assert_same_rows(
        embedding_duplicates(spark, small_tables),
        run_duckdb_query(EMBEDDING_DUPLICATES, embeddings=table),
    )

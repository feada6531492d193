"""Near-duplicate detection for embeddings: cross-polytope LSH candidates, verified by exact cosine similarity.

Identical vectors are deduplicated into one *point* with a copy count. Points are first bucketed without their vectors,
which are joined in only for buckets with collisions. Large buckets are split into *tiles* that are compared in
parallel. A pair is counted only in the first bucket where it collides, so pairs never need to be materialized and
deduplicated: each task emits only a link count and one edge per point, which preserves the connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wattmill.llm.arrays import Batches, iter_groups
from wattmill.llm.cross_polytope import CrossPolytopeLSH
from wattmill.operators.groups import connected_components
from wattmill.operators.joins import join_lookup
from wattmill.sinks.scratch import Workspace, materialize, releasing_shuffles

_VECTOR_BATCH_SIZE = 1024


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    *,
    min_cosine: float = 0.98,
    hashing: CrossPolytopeLSH = CrossPolytopeLSH(),
    tile_points: int = 512,
) -> DataFrame:
    """Link (`vec_id`, `embedding`, `label`) rows with the same label and cosine similarity of at least `min_cosine`.

    Returns each row's `vec_id`, `n_links`, `component_id` (the smallest id in its connected component) and `kept`
    (whether that id is its own). Pairs below the threshold are never linked. At 0.98, the default LSH settings give
    over 99% recall for pairs exactly at the threshold, and near-perfect recall for more similar pairs.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Duplicate rows link to each other. Rows with a null id are
    linked as usual but never kept. Other columns are ignored, and empty input produces no rows.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    content_hash = struct(
        *(
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    rows_df = embeddings_df.select(
        col("vec_id").cast("long").alias("vec_id"),
        when(is_valid, content_hash).alias("content"),
        xxhash64("label", size("embedding")).alias("scope"),
        "embedding",
    )
    points_df = (
        rows_df.filter("content is not null")
        .groupBy("content", "scope")
        .agg(
            first("embedding").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("point", monotonically_increasing_id())
    )
    with releasing_shuffles(embeddings_df.sparkSession), Workspace() as workspace:
        points_df = workspace.keep(_with_buckets(points_df, hashing), "points")
        links_df = workspace.keep(
            _compute_tile_links(
                _build_tiles(points_df, hashing, tile_points), hashing, min_cosine
            ),
            "links",
        )
        results_df = materialize(
            _aggregate_components(points_df, links_df), "vector-groups"
        )

    rows_df = join_lookup(
        rows_df.select("vec_id", "content"), results_df, "content", "left"
    )
    rows_df = rows_df.select(
        "vec_id", coalesce("n_links", lit(0)), coalesce("component_id", "vec_id")
    )
    rows_df = rows_df.toDF("vec_id", "n_links", "component_id")
    return rows_df.withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )


def _with_buckets(points_df: DataFrame, hashing: CrossPolytopeLSH) -> DataFrame:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(vectors), hashing.tables, hashing.probes + 1), np.int64)
        for dim in np.unique(dims):
            row_indices = np.flatnonzero(dims == dim)
            for batch_indices in np.array_split(
                row_indices, len(row_indices) // _VECTOR_BATCH_SIZE + 1
            ):
                buckets[batch_indices] = hashing.buckets(
                    _normalize_rows(vectors.take(batch_indices))
                )
        return pa.FixedSizeListArray.from_arrays(buckets.ravel(), buckets[0].size).cast(
            pa.list_(pa.int64())
        )

    return points_df.withColumn(
        "buckets", arrow_udf(hash_vectors, "array<long>")("vector")
    )


def _build_tiles(
    points_df: DataFrame, hashing: CrossPolytopeLSH, tile_points: int
) -> DataFrame:
    """Assign points to tiles. Each `tile` compares two `part`s of a bucket, or one part with itself if `alone`."""
    assignments_df = points_df.select(
        "point", "scope", posexplode("buckets").alias("place", "bucket")
    )
    candidate_buckets_df = (
        assignments_df.groupBy("scope", "bucket")
        .agg(
            count("*").alias("visits"),
            bool_or(col("place") % (hashing.probes + 1) == 0).alias("is_home"),
        )
        .filter("visits > 1 and is_home")
        .select("scope", "bucket", ceil(col("visits") / tile_points).alias("parts"))
    )
    assignments_df = join_lookup(
        assignments_df, candidate_buckets_df, ["scope", "bucket"]
    )
    tile_id = xxhash64(
        "scope", "bucket", least("part", "partner"), greatest("part", "partner")
    )
    return (
        assignments_df.join(
            points_df.select("point", "copies", "vector", "buckets"), "point"
        )
        .withColumn("part", pmod(xxhash64("point"), "parts"))
        .withColumn("partner", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns({"tile": tile_id, "alone": col("part") == col("partner")})
        .drop("parts", "partner")
    )


def _compute_tile_links(
    tiles_df: DataFrame, hashing: CrossPolytopeLSH, min_cosine: float
) -> DataFrame:
    """Return each linked `point` with its `n_links` and component `root`, both computed per tile."""

    def compare_tiles(batches: Batches) -> Batches:
        for tile in iter_groups(batches, "tile"):
            # Keep scopes separate even if two tile hashes collide.
            for scope_batch in iter_groups([tile], "scope"):
                left, right = _find_similar_pairs(scope_batch, hashing, min_cosine)
                if len(left):
                    yield _summarize_tile_components(scope_batch, left, right)

    sorted_df = tiles_df.repartition("tile").sortWithinPartitions(
        "tile", "scope", "part"
    )
    return sorted_df.mapInArrow(compare_tiles, "point long, root long, n_links long")


def _find_similar_pairs(
    tile: pa.RecordBatch, hashing: CrossPolytopeLSH, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's pairs that reach `min_cosine` and first collide in this bucket."""
    vectors = _normalize_rows(tile["vector"])
    if tile["alone"][0].as_py():
        left, right = np.nonzero(np.triu(vectors @ vectors.T >= min_cosine, 1))
    else:
        parts = tile["part"].to_numpy()
        split = np.searchsorted(parts, parts[0], "right")
        left, right = np.nonzero(vectors[:split] @ vectors[split:].T >= min_cosine)
        right = right + split
    if not len(left):
        return left, right

    buckets = (
        tile["buckets"]
        .flatten()
        .to_numpy()
        .reshape(len(tile), hashing.tables, -1)
        .transpose(1, 2, 0)
        .copy()
    )
    current_table = tile["place"][0].as_py() // (hashing.probes + 1)
    current_bucket = tile["bucket"][0].as_py()

    def hits_home_bucket(
        table: int, query_rows: np.ndarray, target_rows: np.ndarray
    ) -> np.ndarray:
        home_buckets = buckets[table, 0][target_rows]
        return np.logical_or.reduce(
            [bucket_ids[query_rows] == home_buckets for bucket_ids in buckets[table]]
        )

    for earlier_table in range(current_table):
        is_new = ~(
            hits_home_bucket(earlier_table, left, right)
            | hits_home_bucket(earlier_table, right, left)
        )
        left, right = left[is_new], right[is_new]
    no_collision = np.iinfo(np.int64).max
    left_buckets = np.where(
        hits_home_bucket(current_table, right, left),
        buckets[current_table, 0][left],
        no_collision,
    )
    right_buckets = np.where(
        hits_home_bucket(current_table, left, right),
        buckets[current_table, 0][right],
        no_collision,
    )
    is_first_collision = np.minimum(left_buckets, right_buckets) == current_bucket
    return left[is_first_collision], right[is_first_collision]


def _summarize_tile_components(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    roots = np.arange(len(tile))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    point_ids = tile["point"].to_numpy()
    has_links = n_links > 0
    return pa.record_batch(
        {
            "point": point_ids[has_links],
            "root": point_ids[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )


def _aggregate_components(points_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the per-copy `n_links` and the `component_id` for each `content` hash that has links."""
    labels_df = connected_components(links_df.select("point", "root")).toDF(
        "point", "label"
    )
    points_df = (
        points_df.join(
            links_df.groupBy("point").agg(F.sum("n_links").alias("n_links")),
            "point",
            "left",
        )
        .join(labels_df, "point", "left")
        .withColumn("label", coalesce("label", "point"))
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
    )
    components_df = points_df.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(points_df, components_df, "label").select(
        "content", "n_links", "component_id"
    )


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into float64 rows. Scaling first avoids overflow and underflow when squaring."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))

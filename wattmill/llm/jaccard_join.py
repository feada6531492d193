"""Detect near-duplicate documents with an exact Jaccard similarity join on word shingles.

Implements PPJoin+ (Xiao, Wang, Lin and Yu, 2008). Shingles are ranked by ascending corpus frequency, and two sets can
only be similar if their *prefixes* (their first few shingles) overlap. Candidate pairs are pruned by the length,
positional and suffix filters, and each remaining pair is verified once.

A cluster of thousands of near-duplicates would still produce millions of mostly redundant pairs, so the join runs in
two passes. The first compares each set only with the *pivot* of each of its prefix shingles, which connects such a
cluster in linear time. The second compares all remaining candidates that are not already in the same connected
component, so the components are still exact. `similar_pairs` skips this optimisation for callers that need every pair.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from wattmill.llm.arrays import Batches
from wattmill.llm.corpus import pack_keyed_rows, select_keyed_texts
from wattmill.llm.shingles import SET, shared_shingles, shingle_sets
from wattmill.operators.groups import connected_components
from wattmill.operators.joins import join_lookup, join_skewed
from wattmill.sinks.scratch import Workspace, materialize, releasing_shuffles

_SUFFIX_FILTER_DEPTH = 3


class SimilarPairs(NamedTuple):
    """The full similarity join result, with identical shingle sets collapsed into equivalence classes.

    Each class is identified by its smallest document id.

    `members` has one row per input row: `doc_id`, `n_shingles`, `class_id` and `n_links` (count of other similar rows).
    `pairs` has one row per pair of similar classes: `class_id`, `other_class_id` (the one that sorts last), `n_shared`
    (count of shared shingles) and `jaccard`.
    """

    members: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, *, words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `words` words forms a single
    shingle. Two documents match when their Jaccard similarity is at least `min_percent` percent; shingles are compared
    by their 64-bit hashes.

    Null, empty or blank text has no shingles and matches nothing. Duplicate rows are preserved. Rows with a null id are
    matched normally, but `component_id` is null only if every member's id is null. Other columns are ignored, and empty
    input returns no rows.
    """
    groups = _assign_groups(docs, words, min_percent)
    n_shingles = col("set.size").cast("long").alias("n_shingles")
    return groups.select(
        "key.doc_id", n_shingles, col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each group from `find_near_duplicate_groups`.

    Exact duplicate rows are also reduced to one.
    """
    canonical_keys = (
        _assign_groups(docs, words, min_percent)
        .filter(col("key") == col("first"))
        .select("key")
    )
    tiebreaker = to_json(col("row").withField("text", lit(0)))
    return (
        pack_keyed_rows(docs)
        .join(canonical_keys, "key", "left_semi")
        .withColumn(
            "copy", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        )
        .filter("copy = 1")
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame, *, words: int = 5, min_percent: int = 80
) -> SimilarPairs:
    """Return all matching pairs with their similarity, and each document's match count.

    Uses the same matching rules as `find_near_duplicate_groups`. Exact duplicates add one row each. Distinct but
    mutually similar texts add one row per pair, distributed across tasks.

    Null, empty or blank text forms its own class with no matches. Duplicate rows match each other, and `class_id` is
    null only if every member's id is null. Other columns are ignored, and empty input returns no rows.
    """
    with releasing_shuffles(docs.sparkSession), Workspace() as workspace:
        members, sets = _build_members_and_sets(docs, words, min_percent, workspace)
        singleton_postings = _build_prefix_postings(sets, min_percent).withColumn(
            "label", col("set")
        )
        candidates = _find_cross_component_pairs(
            singleton_postings, min_percent, workspace
        )
        edges = _verified(candidates, sets, min_percent).filter("overlap > 0")
        classes = (
            members.filter("set.size > 0")
            .groupBy("set")
            .agg(_first_key(), count("*").alias("copies"))
        )
        classes = workspace.keep(classes, "classes")
        for side in ("a", "b"):
            edges = join_lookup(
                edges,
                classes.toDF(side, f"{side}_first", f"{side}_copies"),
                side,
                "left",
            )
        edges = materialize(edges, "similar-pairs")

        match_counts = (
            edges.select("a", "b_copies")
            .union(edges.select("b", "a_copies"))
            .toDF("set", "partners")
        )
        classes = classes.join(
            match_counts.groupBy("set").agg(F.sum("partners").alias("partners")),
            "set",
            "left",
        )
        members = join_lookup(members, classes, "set", "left").select(
            "key.doc_id",
            col("set.size").cast("long").alias("n_shingles"),
            coalesce("first", "key")["doc_id"].alias("class_id"),
            (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links"),
        )
        return SimilarPairs(
            materialize(members, "class-members"), _to_class_pairs(edges)
        )


def _to_class_pairs(edges: DataFrame) -> DataFrame:
    class_ids = array_sort(array("a_first.doc_id", "b_first.doc_id"))
    overlap = col("overlap")
    union_size = col("a.size") - overlap + col("b.size")
    pairs = edges.select(class_ids[0], class_ids[1], overlap, overlap / union_size)
    return pairs.toDF("class_id", "other_class_id", "n_shared", "jaccard")


def _assign_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Return each row's `key` and `set`, with the key of its component's canonical row as `first`."""
    with releasing_shuffles(docs.sparkSession), Workspace() as workspace:
        members, sets = _build_members_and_sets(docs, words, percent, workspace)
        labels = _find_components(sets, percent, workspace)

        members = join_lookup(members, labels, "set", "left").withColumn(
            "label", coalesce("label", "set")
        )
        members = join_lookup(
            members, members.groupBy("label").agg(_first_key()), "label"
        )
        canonical_key = when(col("set.size") > 0, col("first")).otherwise(col("key"))
        return materialize(
            members.select("key", "set", canonical_key.alias("first")),
            "near-duplicates",
        )


def _build_members_and_sets(
    docs: DataFrame, words: int, percent: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's `key` and `set`, and each candidate `set` with its `tokens`."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be between 1 and 100 percent.")
    texts = select_keyed_texts(docs)
    members = workspace.keep(shingle_sets(texts, words), "shingle-sets")
    total_shingles = members.agg(F.sum("set.size")).first()[0] or 0
    shingles = workspace.keep(
        shared_shingles(texts, words, total_shingles), "shared-shingles"
    )
    sets = workspace.keep(_rank_shingles_by_frequency(shingles, percent), "ranked-sets")
    workspace.release(shingles)
    return members, sets


def _first_key() -> Column:
    return F.min(struct(col("key.doc_id").isNull(), "key"))["key"].alias("first")


def _rank_shingles_by_frequency(shingles: DataFrame, percent: int) -> DataFrame:
    """Return sets with a shared shingle in their prefix, with the sorted ranks of their shared shingles as `tokens`.

    Shingles unique to one set are the rarest and take the first positions. They never match, so they need no rank.
    """
    postings = shingles.select(
        "set",
        F.size("shingles").alias("n_shared"),
        explode("shingles").alias("shingle"),
    )
    frequencies = postings.groupBy("shingle").count().orderBy("count", "shingle")
    ranks = frequencies.select("shingle", monotonically_increasing_id().alias("token"))
    postings = postings.filter(col("n_shared") >= _min_overlap(percent))
    tokens = sort_array(collect_list("token")).alias("tokens")
    return join_lookup(postings, ranks, "shingle").groupBy("set").agg(tokens)


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index from prefix `token` to `set`. `rest` counts the set's tokens from that token onwards."""
    prefix = F.slice(
        "tokens", 1, (F.size("tokens") - _min_overlap(percent) + 1).cast("int")
    )
    postings = sets.select(
        "set",
        F.size("tokens").alias("n_shared"),
        posexplode(prefix).alias("place", "token"),
    )
    return postings.select(
        "token", "set", (col("n_shared") - col("place")).alias("rest")
    )


def _find_components(sets: DataFrame, percent: int, workspace: Workspace) -> DataFrame:
    """Return each matched `set` with the `label` of its connected component."""
    postings = _build_prefix_postings(sets, percent)
    pivot_pairs = workspace.keep(
        _verified(_find_pivot_pairs(postings, percent), sets, percent), "pivot-pairs"
    )
    edges = pivot_pairs.filter("overlap > 0").select("a", "b")
    labels = connected_components(edges).toDF("set", "label")

    postings = join_lookup(postings, labels, "set", "left").withColumn(
        "label", coalesce("label", "set")
    )
    new_pairs = _find_cross_component_pairs(postings, percent, workspace).join(
        pivot_pairs, ["a", "b"], "left_anti"
    )
    new_edges = workspace.keep(
        _verified(new_pairs, sets, percent).filter("overlap > 0").select("a", "b"),
        "other-links",
    )
    return (
        labels
        if new_edges.isEmpty()
        else connected_components(edges.union(new_edges)).toDF("set", "label")
    )


def _find_pivot_pairs(postings: DataFrame, percent: int) -> DataFrame:
    pivots = postings.groupBy("token").agg(_pivot_value("set", "rest").alias("pivot"))
    pairs = join_lookup(postings, pivots, "token").filter(
        col("set") != col("pivot.set")
    )
    pairs = pairs.filter(
        _passes_candidate_filters(
            "set.size", "rest", "pivot.set.size", "pivot.rest", percent
        )
    )
    return _distinct_pairs(pairs, "set", "pivot.set")


def _find_cross_component_pairs(
    postings: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return all candidate pairs whose sets have different component labels.

    The filters depend only on set size and token position, so postings that agree on both are joined as one bucket
    (`kind`). Buckets in the pivot's component are excluded from one side of the join, so they are never compared with
    each other. Skew-aware joins split hot keys across tasks: tokens in many components and buckets with many sets.
    """
    bucket_key = struct("token", "label", "set.size", "rest").alias("kind")
    tokens = postings.groupBy("token").agg(
        _pivot_value("label")["label"].alias("main"),
        (F.min("label") != F.max("label")).alias("mixed"),
    )
    bucketed = workspace.keep(
        join_lookup(postings, tokens.filter("mixed"), "token").select(
            bucket_key, "set", "main"
        ),
        "postings",
    )

    buckets = bucketed.select("kind", "main").distinct()
    non_pivot = buckets.filter(col("kind.label") != col("main")).select(
        "kind.token", col("kind").alias("other")
    )
    is_ordered = (col("kind.label") == col("main")) | (
        col("kind.label") < col("other.label")
    )
    is_candidate = _passes_candidate_filters(
        "kind.size", "kind.rest", "other.size", "other.rest", percent
    )
    bucket_pairs = join_skewed(
        buckets.withColumn("token", col("kind.token")),
        non_pivot,
        "token",
        is_ordered & is_candidate,
    )
    members = bucketed.select("kind", "set")
    pairs = join_skewed(
        bucket_pairs.join(members, "kind"), members.toDF("other", "other_set"), "other"
    )
    return _distinct_pairs(pairs, "set", "other_set")


def _pivot_value(*columns: str) -> Column:
    """Return an aggregate selecting `columns` from a token's pivot.

    The pivot is the set in which the token appears earliest relative to set size, i.e. the set with the smallest
    fraction of rarer shingles.
    """
    return F.max(struct(col("rest") / col("set.size"), *columns))


def _min_overlap(percent: int) -> Column:
    return expr(f"(bigint(set.size) * {percent} + 99) div 100")


def _passes_candidate_filters(
    size: str, remaining: str, other_size: str, other_remaining: str, percent: int
) -> Column:
    """Return a predicate combining the length and positional filters.

    The positional filter requires both sets to have enough tokens remaining from their first common token onwards.
    """
    min_size = least(size, other_size).cast("long")
    max_size = greatest(size, other_size).cast("long")
    max_overlap = least(remaining, other_remaining).cast("long")
    return (100 * min_size >= percent * max_size) & (
        (100 + percent) * max_overlap >= percent * (min_size + max_size)
    )


def _distinct_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    pair_key = least(one, other).alias("a"), greatest(one, other).alias("b")
    return pairs.groupBy(*pair_key).agg(F.min("token").alias("token"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the `overlap` of each pair (`a`, `b`) sharing a `token`, or 0 if it is below the similarity threshold."""

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            size_sums = (
                batch["a"].field("size").to_numpy().astype(np.int64)
                + batch["b"].field("size").to_numpy()
            )
            min_overlaps = -(-percent * size_sums // (100 + percent))
            rows = zip(
                batch["a_tokens"].to_numpy(False),
                batch["b_tokens"].to_numpy(False),
                batch["token"].to_numpy(),
            )
            overlaps = [
                _verify_overlap(*row, min_overlap)
                for row, min_overlap in zip(rows, min_overlaps.tolist())
            ]
            yield batch.select(["a", "b"]).append_column(
                "overlap", pa.array(overlaps, pa.int64())
            )

    for side in ("a", "b"):
        pairs = join_lookup(pairs, sets.toDF(side, f"{side}_tokens"), side, "left")
    return pairs.mapInArrow(verify, f"a {SET}, b {SET}, overlap long")


def _verify_overlap(a: np.ndarray, b: np.ndarray, token: int, needed: int) -> int:
    i = a.searchsorted(token) + 1
    j = b.searchsorted(token) + 1
    overlap = _count_overlap(a[:i], b[:j])
    if overlap + _overlap_upper_bound(a[i:], b[j:], _SUFFIX_FILTER_DEPTH) < needed:
        return 0
    overlap += _count_overlap(a[i:], b[j:])
    return overlap if overlap >= needed else 0


def _overlap_upper_bound(a: np.ndarray, b: np.ndarray, depth: int) -> int:
    """Compute the suffix filter's upper bound on the overlap.

    Both arrays are split recursively at the median token of `b`. On each side, the shorter slice bounds the overlap.
    """
    if not (depth and len(a) and len(b)):
        return min(len(a), len(b))
    j = len(b) // 2
    i = a.searchsorted(b[j])
    return _overlap_upper_bound(a[:i], b[:j], depth - 1) + _overlap_upper_bound(
        a[i:], b[j:], depth - 1
    )


def _count_overlap(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))

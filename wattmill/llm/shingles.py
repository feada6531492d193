"""Represent documents as sets of 64-bit word shingle hashes, and find the shingles shared by multiple sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, desc, xxhash64

from wattmill.llm.arrays import (
    Batches,
    split_bytes,
    iter_groups,
    flatten_bytes,
    slice_batches,
    counts_to_offsets,
    counts_to_run_ids,
    run_bounds,
)
from wattmill.llm.corpus import ROW_KEY
from wattmill.llm.hashing import (
    NOT_SPACE,
    hash_ngrams,
    combine_hashes_by_run,
    hash_words,
)

# A set's fingerprint is its size and a hash of its members, so duplicate texts map to the same set.
SET = "struct<size: int, digest: long>"

_SLICE_BYTES = 2**21
_SHINGLES_PER_BUCKET = 2**20
_MAX_FREQUENT = 2**20
_OWNER = np.dtype([("digest", "<u8"), ("size", "<i4"), ("count", "<i4")])


def shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return the `key` and `set` fingerprint of each row in `texts`, the output of `select_keyed_texts`."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", 2**18):
            shingles, sizes = extract_distinct_shingles(batch["text"], shingle_size)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "set": _build_set_fingerprints(
                        sizes, combine_hashes_by_run(shingles, sizes)
                    ),
                }
            )

    return texts.mapInArrow(compute_fingerprints, f"key {ROW_KEY}, set {SET}")


def shared_shingles(
    texts: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return each `set` with the `shingles` it may share with other sets. `texts` comes from `select_keyed_texts`.

    Nearly all shingles in a corpus are unique, and one row per shingle would be several times the size of the text.
    They are therefore shuffled as packed arrays into buckets of bounded size, and only shared ones are expanded to
    rows. Frequent shingles are assumed to be shared and are salted by document to avoid bucket skew.
    """
    n_buckets = total_shingles // _SHINGLES_PER_BUCKET + 1
    frequent_shingles = _sample_frequent_shingles(texts, shingle_size)

    def assign_buckets(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingles, sizes = extract_distinct_shingles(batch["text"], shingle_size)
            row_ids = counts_to_run_ids(sizes)
            salts = batch["salt"].to_numpy().view(np.uint64)
            buckets = (
                np.where(
                    _isin_sorted(shingles, frequent_shingles), salts[row_ids], shingles
                )
                % n_buckets
            )
            order = np.argsort(
                buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            buckets = buckets[order].view(np.int64)
            row_ids = row_ids[order]
            bucket_bounds = run_bounds(buckets)
            owner_bounds = run_bounds(buckets, row_ids)
            owners = np.empty(len(owner_bounds) - 1, _OWNER)
            owners["size"], owners["digest"] = (
                sizes[row_ids[owner_bounds[:-1]]],
                combine_hashes_by_run(shingles, sizes)[row_ids[owner_bounds[:-1]]],
            )
            owners["count"] = np.diff(owner_bounds)
            yield pa.record_batch(
                {
                    "bucket": buckets[bucket_bounds[:-1]],
                    "shingles": split_bytes(shingles[order], bucket_bounds),
                    "owners": split_bytes(
                        owners, np.searchsorted(owner_bounds, bucket_bounds)
                    ),
                }
            )

    def find_shared_in_buckets(batches: Batches) -> Batches:
        for bucket in iter_groups(batches, "bucket"):
            shingles = flatten_bytes(bucket["shingles"])[0].view(np.uint64)
            owners = flatten_bytes(bucket["owners"])[0].view(_OWNER)
            order = np.argsort(shingles)
            shingles = shingles[order]
            owner_ids = counts_to_run_ids(owners["count"])[order]
            shingle_bounds = run_bounds(shingles)
            pair_bounds = run_bounds(shingles, owners["digest"][owner_ids])
            is_shared = (
                np.diff(np.searchsorted(pair_bounds, shingle_bounds)) > 1
            ) | _isin_sorted(shingles[shingle_bounds[:-1]], frequent_shingles)
            shared_indices = pair_bounds[:-1][
                np.repeat(is_shared, np.diff(shingle_bounds))[pair_bounds[:-1]]
            ]
            fingerprints = _build_set_fingerprints(
                owners["size"][owner_ids[shared_indices]],
                owners["digest"][owner_ids[shared_indices]],
            )
            yield pa.record_batch(
                {
                    "set": fingerprints,
                    "shingle": shingles[shared_indices].view(np.int64),
                }
            )

    return (
        texts.select("text", xxhash64("key").alias("salt"))
        .mapInArrow(assign_buckets, "bucket long, shingles binary, owners binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_shared_in_buckets, f"set {SET}, shingle long")
        .groupBy("set")
        .agg(collect_set("shingle").alias("shingles"))
    )


def extract_distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles, and the count per text."""
    shingles, counts = hash_ngrams(*hash_words(texts, NOT_SPACE), shingle_size)
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    shingle_bounds = run_bounds(shingles, counts_to_run_ids(counts))
    return shingles[shingle_bounds[:-1]], np.diff(
        np.searchsorted(shingle_bounds, offsets)
    )


def _sample_frequent_shingles(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Return the most frequent shingles (at most 8 MB) in a 1% sample of the texts. Used only for load balancing."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "shingle": extract_distinct_shingles(batch["text"], shingle_size)[
                        0
                    ].view(np.int64)
                }
            )

    sample = texts.filter(xxhash64("key.doc_id") % 100 == 0).mapInArrow(
        explode_shingles, "shingle long"
    )
    counts = sample.groupBy("shingle").count().filter("count >= 8")
    top_shingles = counts.orderBy(desc("count"), "shingle").limit(_MAX_FREQUENT)
    return np.sort(top_shingles.toArrow()["shingle"].to_numpy().view(np.uint64))


def _isin_sorted(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    if not len(sorted_lookup):
        return np.zeros(len(values), bool)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def _build_set_fingerprints(sizes: np.ndarray, digests: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [sizes.astype(np.int32), digests.view(np.int64)], ["size", "digest"]
    )

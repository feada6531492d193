"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using suffix arrays.

A single suffix array would need eight times the corpus size on one machine. Only equal *windows* of `min_bytes`
need to be colocated, so the corpus is sharded by content instead:

1. A window's *anchor* is its minimizer: the smallest hash among its substrings of a fixed, shorter length. Equal
   windows therefore have equal anchors. Consecutive windows with the same anchor form a *segment*.
2. A segment whose anchor occurs only once has no duplicates. This filters out most text, having shuffled only hashes.
3. The remaining segments are deduplicated, keeping a copy count, and sharded by anchor. In a shard's suffix array,
   adjacent windows are equal if their longest common prefix (LCP) reaches `min_bytes`. A window with two or more
   copies is a duplicate.
4. A skewed anchor, shared by many distinct segments (e.g. at the boundary of a licence text), would overload its
   shard, so it is salted across several. Each shard finds its local duplicates and emits one digest per distinct
   window, packed into arrays, so that cross-shard duplicates are detected too.

Segments, and windows in different shards, are treated as identical when their anchors and 64-bit digests match.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattmill.llm.arrays import (
    Batches,
    split_bytes,
    iter_groups,
    flatten_bytes,
    slice_batches,
    align_batches_by_key,
    counts_to_run_ids,
    concat_ranges,
    run_bounds,
)
from wattmill.llm.corpus import (
    ROW_KEY,
    pack_keyed_rows,
    select_keyed_texts,
    unpack_with_text,
)
from wattmill.llm.hashing import GOLDEN_RATIO_64, mix64
from wattmill.llm.suffix_array import build_lcp_array, build_suffix_array
from wattmill.operators.joins import join_lookup
from wattmill.sinks.scratch import Workspace, materialize, releasing_shuffles

MIN_BYTES = 200
MAX_SEGMENTS_PER_ANCHOR = 512

_WINDOWS_PER_BATCH = 2**16
_POSITION_BITS = 24
_SHARD_BYTES = 2**20
_WINDOWS_PER_BUCKET = 2**18
_SEGMENT_KEY = ["anchor", "digest"]
_REPEATS_SCHEMA = "anchor long, digest long, start long, end long"
# A window's digest and location. A start of -1 marks a window already known to be a duplicate.
_WINDOW_DTYPE = np.dtype(
    [("window", "<u8"), ("anchor", "<i8"), ("digest", "<i8"), ("start", "<i4")]
)


def remove_duplicate_substrings(docs: DataFrame, **options: int) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` and `kept` bytes, which may contain partial characters.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs at another position
    in any document. All occurrences are removed. Spans are maximal and sorted, and `end` is exclusive.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicate rows count as separate
    occurrences, and rows with a null id are processed normally. Other columns are ignored; empty input returns no rows.
    """
    texts = join_lookup(
        select_keyed_texts(docs), repeated_spans(docs, **options), "key", "left"
    )
    data = col("text").cast("binary")
    return texts.select(
        "key.doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(_remove_spans(data, whole_characters=False), data).alias("kept"),
    )


def deduplicate_text_column(docs: DataFrame, **options: int) -> DataFrame:
    """Return `docs` with `text` deduplicated as in `remove_duplicate_substrings`.

    Partially removed characters are dropped entirely. Rows whose text becomes empty are retained.
    """
    rows = join_lookup(
        pack_keyed_rows(docs), repeated_spans(docs, **options), "key", "left"
    )
    return unpack_with_text(
        rows,
        _remove_spans(col("row.text").cast("binary"), whole_characters=True).cast(
            "string"
        ),
    )


def repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return the row `key` and `spans` of each text with duplicates. `max_segments_per_anchor` only affects shard size."""
    texts = select_keyed_texts(docs).select(
        "key", col("text").cast("binary").alias("data")
    )
    with releasing_shuffles(docs.sparkSession), Workspace() as workspace:
        segments = workspace.keep(
            _segments(texts, min_bytes, anchor_bytes=max(1, min_bytes // 4)), "segments"
        )
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum(1 + col("recurs").cast("int")).alias("count")
        )
        candidates = workspace.keep(
            join_lookup(
                segments, anchor_counts.filter("count > 1").select("anchor"), "anchor"
            ),
            "shared",
        )
        workspace.release(segments)
        distinct_segments = workspace.keep(
            _deduplicate_segments(candidates, texts), "distinct-segments"
        )
        duplicates = _find_duplicate_spans(
            distinct_segments, min_bytes, max_segments_per_anchor, workspace
        )
        doc_offsets = [
            (col("position") + col(bound)).alias(bound) for bound in ("start", "end")
        ]
        return materialize(
            _merged(
                join_lookup(candidates, duplicates, _SEGMENT_KEY).select(
                    "key", *doc_offsets
                )
            ),
            "repeated-spans",
        )


def _segments(texts: DataFrame, window_bytes: int, anchor_bytes: int) -> DataFrame:
    """Split texts into segments and return the location, anchor and digest of each.

    `recurs` flags a segment that contains its anchor more than once, and so may have internal duplicates.
    """

    def extract_segments(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "data"):
            data, offsets = flatten_bytes(batch["data"])
            for block_start in range(
                0, len(data) - window_bytes + 1, _WINDOWS_PER_BATCH
            ):
                block = data[
                    block_start : block_start + _WINDOWS_PER_BATCH + window_bytes - 1
                ]
                rows, starts, ends, anchors, recurs = _segment_block(
                    block, offsets - block_start, window_bytes, anchor_bytes
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "position": starts + block_start - offsets[rows],
                        "length": ends - starts,
                        "anchor": anchors.view(np.int64),
                        "digest": _hash_segments(block, starts, ends).view(np.int64),
                        "recurs": recurs,
                    }
                )

    schema = f"key {ROW_KEY}, position long, length long, anchor long, digest long, recurs boolean"
    return texts.mapInArrow(extract_segments, schema)


def _segment_block(
    block: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Group the windows in `block` into segments, excluding windows that cross a text boundary in `offsets`."""
    hashes = _substring_hashes(block, anchor_bytes)
    hashes_per_window = window_bytes - anchor_bytes + 1
    sliding_min = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        covered = covered + step
    anchor_positions = (sliding_min & 2**_POSITION_BITS - 1).view(np.int64)
    anchors = hashes[anchor_positions]

    text_bounds = np.concatenate([offsets, offsets - window_bytes + 1]).clip(
        0, len(anchors)
    )
    bounds = np.union1d(run_bounds(anchors), text_bounds)
    # The anchor never changes in periodic text, so split long runs to bound the segment length.
    n_parts = -(-np.diff(bounds) // hashes_per_window)
    starts = np.repeat(bounds[:-1], n_parts) + hashes_per_window * concat_ranges(
        0, n_parts
    )
    last_starts = np.append(starts[1:], len(anchors)) - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = last_starts + window_bytes <= offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    last_starts = last_starts[in_bounds]
    return (
        rows,
        starts,
        last_starts + window_bytes,
        anchors[starts],
        anchor_positions[starts] != anchor_positions[last_starts],
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly combining the hashes of two shorter substrings."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = (hashes ^ hashes >> 29)[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        covered = covered + step
    return mix64(hashes)


def _hash_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    raw = data.tobytes()
    return np.array(
        [
            xxhash.xxh3_64_intdigest(raw[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ],
        np.uint64,
    )


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its occurrence count in `copies` and its bytes in `data`."""

    def extract_segment_bytes(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "data"):
            data, offsets = flatten_bytes(batch["data"])
            locations = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = (
                offsets[counts_to_run_ids(batch["wanted"].value_lengths().to_numpy())]
                + locations["position"].to_numpy()
            )
            payloads = [
                data[start : start + length].tobytes()
                for start, length in zip(starts, locations["length"].tolist())
            ]
            yield locations.select([*_SEGMENT_KEY, "copies"]).append_column(
                "data", pa.array(payloads, pa.binary())
            )

    first_occurrence = F.min(struct("key", "position", "length")).alias("first")
    distinct_segments = segments.groupBy(*_SEGMENT_KEY).agg(
        count("*").alias("copies"), first_occurrence
    )
    location = struct(*_SEGMENT_KEY, "copies", "first.position", "first.length")
    locations_by_key = distinct_segments.groupBy("first.key").agg(
        collect_list(location).alias("wanted")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(lit(0)))
    source_texts = (
        texts.join(locations_by_key.hint("merge"), "key")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return source_texts.select("data", "wanted").mapInArrow(
        extract_segment_bytes, "anchor long, digest long, copies long, data binary"
    )


def _find_duplicate_spans(
    segments: DataFrame, window_bytes: int, skew_threshold: int, workspace: Workspace
) -> DataFrame:
    """Return the spans (`start`, `end`) within each segment that are covered by duplicate windows."""
    skewed_anchors = workspace.keep(
        segments.groupBy("anchor").count().filter(col("count") > skew_threshold),
        "crowded-anchors",
    )
    n_buckets = (
        skewed_anchors.agg(F.sum("count")).first()[0] or 0
    ) * window_bytes // _WINDOWS_PER_BUCKET + 1

    def search_shards(batches: Batches) -> Batches:
        for batch in align_batches_by_key(batches, "part"):
            part_bounds = run_bounds(batch["part"].to_numpy())
            shard_ids = (
                flatten_bytes(batch["data"])[1][part_bounds[:-1]] // _SHARD_BYTES
            )
            for start, end in pairwise(part_bounds[run_bounds(shard_ids)]):
                shard = _SuffixArrayShard(batch.slice(start, end - start), window_bytes)
                tables = [shard.repeats(), shard.windows_of_split_anchors(n_buckets)]
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    shards = (
        join_lookup(segments, skewed_anchors, "anchor", "left")
        .withColumn(
            "part",
            xxhash64("anchor", pmod("digest", ceil(col("count") / skew_threshold))),
        )
        .withColumn("is_split", col("count").isNotNull())
        .repartition("part")
        .sortWithinPartitions("part")
    )
    shard_results = workspace.keep(
        shards.mapInArrow(
            search_shards, f"{_REPEATS_SCHEMA}, bucket long, windows binary"
        ),
        "repeats",
    )
    cross_shard_spans = _find_cross_shard_duplicates(
        shard_results.select("bucket", "windows").dropna(), window_bytes
    )
    return (
        shard_results.select(*cross_shard_spans.columns)
        .dropna()
        .union(cross_shard_spans)
    )


class _SuffixArrayShard:
    """A shard of segments that uses a suffix array to group identical windows."""

    def __init__(self, segments: pa.RecordBatch, window_bytes: int):
        self._segments = segments
        self._window = window_bytes
        self._data, self._offsets = flatten_bytes(segments["data"])
        n_windows = np.diff(self._offsets) - window_bytes + 1
        copies = np.zeros(len(self._data), np.int8)
        copies[concat_ranges(self._offsets[:-1], n_windows)] = np.repeat(
            segments["copies"].to_numpy().clip(max=2), n_windows
        )

        suffixes = build_suffix_array(self._data, window_bytes)
        windows = suffixes[copies[suffixes] > 0]
        group_starts = np.flatnonzero(
            np.append(
                True, build_lcp_array(self._data, windows, window_bytes) < window_bytes
            )
        )
        occurrences = np.add.reduceat(copies[windows], group_starts, dtype=np.int64)
        self._distinct = windows[group_starts]
        self._is_repeat = np.zeros(len(self._data), bool)
        self._is_repeat[windows] = np.repeat(
            occurrences > 1, np.diff(group_starts, append=len(windows))
        )

    def repeats(self) -> pa.Table:
        bounds = np.union1d(run_bounds(self._is_repeat), self._offsets)
        is_duplicate = self._is_repeat[bounds[:-1]]
        rows, starts = self._located(bounds[:-1][is_duplicate])
        ends = starts + np.diff(bounds)[is_duplicate] + self._window - 1
        return pa.table(
            {name: self._segments[name].take(rows) for name in _SEGMENT_KEY}
            | {"start": starts, "end": ends}
        )

    def windows_of_split_anchors(self, n_buckets: int) -> pa.Table:
        """Return one `_WINDOW_DTYPE` record per distinct window that may also occur in other shards, packed by bucket."""
        is_split = (
            self._segments["is_split"].to_numpy(False).repeat(np.diff(self._offsets))
        )
        positions = self._distinct[is_split[self._distinct]]
        rows, starts = self._located(positions)
        windows = np.empty(len(positions), _WINDOW_DTYPE)
        windows["window"] = _hash_segments(
            self._data, positions, positions + self._window
        )
        windows["anchor"], windows["digest"] = (
            self._segments[name].to_numpy()[rows] for name in _SEGMENT_KEY
        )
        windows["start"] = np.where(self._is_repeat[positions], -1, starts)
        windows = windows[np.argsort(windows["window"] % n_buckets)]
        buckets = (windows["window"] % n_buckets).view(np.int64)
        bounds = run_bounds(buckets)
        return pa.table(
            {"bucket": buckets[bounds[:-1]], "windows": split_bytes(windows, bounds)}
        )

    def _located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.searchsorted(self._offsets, positions, "right") - 1
        return rows, positions - self._offsets[rows]


def _find_cross_shard_duplicates(
    packed_windows: DataFrame, window_bytes: int
) -> DataFrame:
    """Return the windows that are unique within their own shard but also occur in another."""

    def match_windows(batches: Batches) -> Batches:
        for bucket in iter_groups(batches, "bucket"):
            windows = flatten_bytes(bucket["windows"])[0].view(_WINDOW_DTYPE)
            windows = windows[np.lexsort((windows["anchor"], windows["window"]))]
            n_shards = np.diff(run_bounds(windows["anchor"], windows["window"]))
            new_duplicates = windows[
                np.repeat(n_shards > 1, n_shards) & (windows["start"] >= 0)
            ]
            anchor, digest, start = (
                new_duplicates[name].astype(np.int64)
                for name in (*_SEGMENT_KEY, "start")
            )
            yield pa.record_batch(
                {
                    "anchor": anchor,
                    "digest": digest,
                    "start": start,
                    "end": start + window_bytes,
                }
            )

    return (
        packed_windows.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(match_windows, _REPEATS_SCHEMA)
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
        .withColumn("number", count_if("opens").over(window_spec))
        .groupBy("key", "number")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(data: Column, whole_characters: bool) -> Column:
    """Return `data` with the row's `spans` removed, or null if the row has no spans."""

    def remove_from_value(value: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(value)]
        parts = [value[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    def remove_from_batch(values: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(values.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                remove_from_value(value, row_spans) if row_spans else None
                for value, row_spans in rows
            ],
            pa.binary(),
        )

    return arrow_udf(remove_from_batch, "binary")(
        when(col("spans").isNotNull(), data), "spans"
    )

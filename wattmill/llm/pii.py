"""Detect personal data (PII) with fixed rules, then discover more by bootstrapping context patterns.

Rule-based matches are the *seeds*. The one or two words before a seed, and the two after it, are *patterns*, and every
code, handle or obfuscated email address that fills a pattern's slot is an *instance*. Confidence is propagated over the
bipartite graph of patterns and instances (Agichtein and Gravano, "Snowball", 2000): patterns are scored by the
instances they match, and instances by their patterns. An accepted instance is reported wherever it occurs, and supports
new patterns in the next iteration. Short codes and rare ordinary words are ambiguous out of context, so they are
reported only where a trusted pattern matches.

A pattern is scored on all of its slot fillers in the corpus: distinct instances against distinct ordinary words, so
duplicates do not affect the score. A generic pattern such as `the`, which precedes many different words, scores low.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from wattmill.llm.arrays import (
    Batches,
    as_strings,
    slice_batches,
    counts_to_offsets,
    counts_to_run_ids,
)
from wattmill.llm.corpus import (
    ROW_KEY,
    pack_keyed_rows,
    select_keyed_texts,
    unpack_with_text,
)
from wattmill.llm.hashing import ALPHANUMERIC, hash_ngrams, hash_words
from wattmill.llm.pii_rules import (
    KINDS,
    MENTION_PREFILTER_PATTERN,
    base_spans,
    find_candidates,
    mask_spans,
)
from wattmill.operators.joins import join_lookup
from wattmill.sinks.scratch import Workspace, materialize, releasing_shuffles

DISCOVERED_KIND = "identifier"

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_CONTEXT_CHARACTERS = 100
_FILTER_BITS = 2**26
_MAX_BUFFERED_COUNTS = 2**21
# Weight of an unknown instance as negative evidence for a pattern. An ordinary word has weight 1.
_UNKNOWN_WEIGHT = 0.1
# Candidates below this length are short. They get a marker prefix to avoid colliding with a seed with the same digits.
_MIN_DISTINCTIVE_CHARACTERS = 6
_SHORT_MARKER = "#"
# Maximum document frequency of a rare word, as a fraction of the distinct texts.
_RARE_WORD_FREQUENCY = 1e-4
_PATTERN_COLUMNS = ["context", "side"]
_SLOT_TYPE = "struct<context: long, filler: long>"
_MENTIONS_SCHEMA = f"key {ROW_KEY}, kind string, start long, end long, instance string, slots array<{_SLOT_TYPE}>"
_FILLERS_SCHEMA = "context long, side int, fillers array<long>, counts array<long>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings. A trusted pattern needs at least `min_confidence` and `min_instances` distinct known instances."""

    iterations: int = 3
    min_confidence: float = 0.8
    min_instances: int = 3


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`: structs of `kind`, `start`, `end` and `confidence`.

    Offsets are in code points, end-exclusive. The kinds are email, ip, card and phone, with confidence 1, and
    `identifier` for spans discovered by bootstrapping. Spans are sorted by start, then by kind in that order.

    A null or empty text has no spans. Duplicate rows and rows with null ids are preserved, and duplicates do not
    affect pattern scores. Other columns are ignored, and empty input returns no rows.
    """
    rows = join_lookup(
        select_keyed_texts(docs).select("key"),
        _detect_spans(docs, bootstrap),
        "key",
        "left",
    )
    return rows.select("key.doc_id", coalesce("spans", array()).alias("spans"))


def mask_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with a placeholder such as `[EMAIL]`, preserving all rows."""

    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_tuples = (
            [(span["kind"], span["start"], span["end"]) for span in row_spans or []]
            for row_spans in spans.to_pylist()
        )
        rows = zip(as_strings(texts), span_tuples)
        return pa.array(
            [
                mask_spans(text, row_spans) if row_spans else None
                for text, row_spans in rows
            ],
            pa.string(),
        )

    rows = join_lookup(
        pack_keyed_rows(docs), _detect_spans(docs, bootstrap), "key", "left"
    )
    text_to_mask = when(col("spans").isNotNull(), col("row.text").cast("string"))
    return unpack_with_text(
        rows, arrow_udf(mask_texts, "string")(text_to_mask, "spans")
    )


def _detect_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    with releasing_shuffles(docs.sparkSession), Workspace() as workspace:
        mentions = workspace.keep(
            texts.mapInArrow(_extract_mentions, _MENTIONS_SCHEMA), "mentions"
        )
        graph = workspace.keep(
            _build_pattern_graph(mentions, texts, bootstrap, workspace), "graph"
        )
        known_instances, trusted_patterns = _run_bootstrap(graph, bootstrap, workspace)
        candidates = mentions.filter("kind is null").withColumn(
            "kind", lit(DISCOVERED_KIND)
        )
        matches = join_lookup(candidates, known_instances, "instance")
        matches = matches.unionByName(
            mentions.filter("kind is not null").withColumn("confidence", lit(1.0))
        )
        if trusted_patterns is not None:
            matches = matches.unionByName(
                _match_trusted_patterns(trusted_patterns, mentions, texts, workspace),
                allowMissingColumns=True,
            )

        kind_rank = array_position(lit([*KINDS, DISCOVERED_KIND]), col("kind"))
        sortable_span = struct(
            "start",
            kind_rank,
            struct("kind", "start", "end", "confidence").alias("span"),
        )
        spans = matches.groupBy("key").agg(
            sort_array(collect_set(sortable_span))["span"].alias("spans")
        )
        return materialize(spans, "personal-data")


def _extract_mentions(batches: Batches) -> Batches:
    """Yield each seed and candidate with its three `slots`. Candidates have a null kind.

    A slot holds the hash of a `context` (null if missing) and the hash of the mention's word adjacent to it.
    """
    for batch in slice_batches(batches, "text", 2**22):
        batch = batch.filter(
            pc.match_substring_regex(
                batch["text"].cast(pa.binary()), MENTION_PREFILTER_PATTERN
            )
        )
        mentions, phrases = [], []
        for row, text in enumerate(as_strings(batch["text"])):
            seeds = base_spans(text)
            for kind, start, end in [
                *seeds,
                *((None, *span) for span in find_candidates(text, seeds)),
            ]:
                words = _WORD_PATTERN.findall(text, start, end)
                is_short = (
                    not kind
                    and sum(map(str.isalnum, text[start:end]))
                    < _MIN_DISTINCTIVE_CHARACTERS
                )
                mentions.append(
                    (
                        row,
                        kind,
                        start,
                        end,
                        _SHORT_MARKER * is_short + "".join(words).lower(),
                    )
                )
                before = _WORD_PATTERN.findall(
                    text, max(0, start - _CONTEXT_CHARACTERS), start
                )[-2:]
                after = _WORD_PATTERN.findall(text, end, end + _CONTEXT_CHARACTERS)[:2]
                left_bigram, right_bigram = (
                    pair if len(pair) == 2 else [] for pair in (before, after)
                )
                phrases += map(
                    " ".join,
                    (
                        before[-1:],
                        words[:1],
                        left_bigram,
                        words[:1],
                        right_bigram,
                        words[-1:],
                    ),
                )
        if mentions:
            rows, kinds, *columns = zip(*mentions)
            hashes, counts = hash_ngrams(
                *hash_words(pa.array(phrases), ALPHANUMERIC), 2
            )
            hashes = pa.array(hashes.view(np.int64)).take(
                pa.array(np.cumsum(counts) - 1, mask=counts == 0)
            )
            slots = pa.StructArray.from_arrays(
                [hashes[::2], hashes[1::2]], ["context", "filler"]
            )
            slots_by_mention = pa.ListArray.from_arrays(
                np.arange(0, len(slots) + 1, 3), slots
            )
            columns = [
                batch["key"].take(pa.array(rows)),
                pa.array(kinds, pa.string()),
                *map(pa.array, columns),
            ]
            yield pa.record_batch(
                [*columns, slots_by_mention],
                ["key", "kind", "start", "end", "instance", "slots"],
            )


def _explode_slots(mentions: DataFrame) -> DataFrame:
    slots = mentions.select(
        "key", "start", "end", "instance", posexplode("slots").alias("side", "slot")
    )
    return slots.select("*", "slot.*").drop("slot").filter("context is not null")


def _build_pattern_graph(
    mentions: DataFrame,
    texts: DataFrame,
    bootstrap: BootstrapConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return (`pattern`, `instance`) edges with the instance's `is_seed` flag and the pattern's distinct `ordinary` word count."""
    slot_counts = workspace.keep(
        _explode_slots(mentions)
        .groupBy(*_PATTERN_COLUMNS, "instance", "filler")
        .count(),
        "uses",
    )
    edges = slot_counts.select(*_PATTERN_COLUMNS, "instance").distinct()
    patterns = (
        slot_counts.groupBy(*_PATTERN_COLUMNS, "instance")
        .count()
        .groupBy(*_PATTERN_COLUMNS)
        .agg(count("*").alias("instances"), F.sum("count").alias("spellings"))
    )
    patterns = workspace.keep(
        patterns.filter(col("instances") >= bootstrap.min_instances), "patterns"
    )
    patterns = patterns.join(
        _count_ordinary_words(patterns, slot_counts, texts, bootstrap),
        _PATTERN_COLUMNS,
        "left",
    )
    seed_flags = mentions.groupBy("instance").agg(
        bool_or(col("kind").isNotNull()).alias("is_seed")
    )
    return join_lookup(
        join_lookup(edges, patterns, _PATTERN_COLUMNS), seed_flags, "instance"
    ).select(
        struct(*_PATTERN_COLUMNS).alias("pattern"),
        "instance",
        "is_seed",
        coalesce("ordinary", lit(0)).alias("ordinary"),
    )


def _count_ordinary_words(
    patterns: DataFrame,
    slot_counts: DataFrame,
    texts: DataFrame,
    bootstrap: BootstrapConfig,
) -> DataFrame:
    """Count each pattern's distinct `ordinary` words: slot fillers that are not part of a mention.

    If a single task sees enough of them that the pattern would be rejected even if all its instances were seeds, that
    lower bound is used instead, which avoids shuffling the words.
    """
    filler_lists = join_lookup(
        _collect_fillers(patterns, texts), patterns, _PATTERN_COLUMNS
    )
    filler_lists = filler_lists.withColumn(
        "at_least", greatest(size("fillers") - col("spellings"), lit(0))
    )
    max_confidence = F.round(col("instances") / (col("instances") + col("at_least")), 6)
    filler_counts = explode_outer(
        when(
            max_confidence >= bootstrap.min_confidence,
            map_from_arrays("fillers", "counts"),
        )
    )
    negated_mention_counts = slot_counts.select(
        *_PATTERN_COLUMNS,
        lit(0).alias("at_least"),
        "filler",
        (-col("count")).alias("count"),
    )
    return (
        filler_lists.select(
            *_PATTERN_COLUMNS, "at_least", filler_counts.alias("filler", "count")
        )
        .unionByName(negated_mention_counts)
        .groupBy(*_PATTERN_COLUMNS, "filler")
        .agg(
            F.max("at_least").alias("at_least"),
            (F.sum("count") > 0).alias("is_ordinary"),
        )
        .groupBy(*_PATTERN_COLUMNS)
        .agg(greatest(count_if("is_ordinary"), F.max("at_least")).alias("ordinary"))
    )


def _collect_fillers(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return lists of distinct slot fillers per pattern, with partial `counts` to be summed across lists."""
    pattern_filter = _build_pattern_filter(patterns)

    def extract_fillers(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", 2**19):
            yield from (
                slots.select([*_PATTERN_COLUMNS, "filler"])
                for slots in _iter_slot_fillers(batch["text"], pattern_filter)
            )

    return texts.select("text").mapInArrow(
        lambda batches: _aggregate_filler_counts(extract_fillers(batches)),
        _FILLERS_SCHEMA,
    )


class _BitFilter:
    """An 8 MB single-hash Bloom filter. False positives are dropped by a later join."""

    def __init__(self, rows: DataFrame, hash_col: Column):
        bit = pmod(hash_col, lit(_FILTER_BITS))
        mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
        bitmap_words = rows.groupBy(shiftright(bit, 6)).agg(bit_or(mask)).toArrow()
        self._places = bitmap_words[0].to_numpy()
        self._values = bitmap_words[1].to_numpy()

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(_FILTER_BITS // 64, np.int64)
        table[self._places] = self._values
        return table

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._table[(hashes & _FILTER_BITS - 1) >> 6] >> (hashes & 63) & 1
        ).astype(bool)


def _build_pattern_filter(patterns: DataFrame) -> _BitFilter:
    return _BitFilter(patterns, col("context").bitwiseXOR(col("side")))


def _iter_slot_fillers(
    texts: pa.Array, pattern_filter: _BitFilter
) -> Iterator[pa.RecordBatch]:
    """Yield each `filler` whose pattern passes the filter, with its `row` index and its `word` index in that text."""
    hashes, counts = hash_words(texts, ALPHANUMERIC)
    unigrams = _hash_sliding_ngrams(hashes, 1)
    bigrams = _hash_sliding_ngrams(hashes, 2)
    row_ids = counts_to_run_ids(counts)
    row_offsets = counts_to_offsets(counts)
    sides = [(unigrams, 1, 0, 1), (bigrams, 2, 0, 2), (bigrams, 2, 1, 0)]
    for side, (ngrams, width, context_offset, filler_offset) in enumerate(sides):
        starts = np.flatnonzero(row_ids[:-width] == row_ids[width:])
        starts = starts[pattern_filter.passes(ngrams[starts + context_offset] ^ side)]
        filler_indices = starts + filler_offset
        filler_rows = row_ids[starts]
        columns = [
            ngrams[starts + context_offset],
            np.full(len(starts), side, np.int32),
            unigrams[filler_indices],
        ]
        yield pa.record_batch(
            [*columns, filler_rows, filler_indices - row_offsets[filler_rows]],
            [*_PATTERN_COLUMNS, "filler", "row", "word"],
        )


def _hash_sliding_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sliding window of `n` words, including windows that cross text boundaries."""
    return hash_ngrams(word_hashes, np.array([len(word_hashes)]), n)[0].view(np.int64)


def _aggregate_filler_counts(fillers: Batches) -> Batches:
    """Pre-aggregate filler counts per pattern, flushing whenever the buffer exceeds `_MAX_BUFFERED_COUNTS` rows."""
    buffer, n_buffered = [], 0
    for batch in chain(fillers, [None]):
        if buffer and (batch is None or n_buffered > _MAX_BUFFERED_COUNTS):
            grouped = pa.Table.from_batches(buffer).group_by(
                [*_PATTERN_COLUMNS, "filler"], use_threads=False
            )
            filler_lists = grouped.aggregate([([], "count_all")]).group_by(
                _PATTERN_COLUMNS, use_threads=False
            )
            filler_lists = filler_lists.aggregate(
                [("filler", "list"), ("count_all", "list")]
            )
            yield from filler_lists.rename_columns(
                [*_PATTERN_COLUMNS, "fillers", "counts"]
            ).to_batches()
            buffer, n_buffered = [], 0
        if batch is not None:
            buffer.append(batch)
            n_buffered += len(batch)


def _run_bootstrap(
    graph: DataFrame, bootstrap: BootstrapConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the known instances and the trusted patterns (None if there are none), each with its `confidence`.

    Seeds have confidence 1. Other instances take the highest confidence among their trusted patterns.
    """
    seeds = graph.filter("is_seed").select("instance", lit(1.0).alias("confidence"))
    known_instances, n_trusted = seeds.distinct(), 0
    for _ in range(bootstrap.iterations):
        support = F.sum("confidence")
        penalty = _UNKNOWN_WEIGHT * (count("*") - support + 1) + F.max("ordinary")
        trusted_patterns = (
            join_lookup(graph, known_instances, "instance", "left")
            .groupBy("pattern")
            .agg(
                F.round(support / (support + penalty), 6).alias("confidence"),
                count("confidence").alias("known"),
            )
            .filter(
                (col("confidence") >= bootstrap.min_confidence)
                & (col("known") >= bootstrap.min_instances)
            )
        )
        trusted_patterns = workspace.keep(trusted_patterns, "trusted-patterns")
        prev_n_trusted = n_trusted
        n_trusted = trusted_patterns.count()
        if n_trusted == prev_n_trusted:
            break
        distinctive_edges = graph.filter(~col("instance").startswith(_SHORT_MARKER))
        accepted_instances = join_lookup(
            distinctive_edges, trusted_patterns, "pattern"
        ).select("instance", "confidence")
        known_instances = (
            accepted_instances.union(seeds)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
    return known_instances, trusted_patterns if n_trusted else None


def _match_trusted_patterns(
    trusted_patterns: DataFrame,
    mentions: DataFrame,
    texts: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Return the spans of short candidates and rare words that fill a trusted pattern's slot."""
    patterns = trusted_patterns.select("pattern.*", "confidence")
    short_candidates = _explode_slots(
        mentions.filter(col("instance").startswith(_SHORT_MARKER))
    ).drop("instance")
    word_spans = workspace.keep(
        join_lookup(
            _find_non_mention_spans(patterns, texts), patterns, _PATTERN_COLUMNS
        ),
        "plain-words",
    )
    return (
        join_lookup(short_candidates, patterns, _PATTERN_COLUMNS)
        .unionByName(
            join_lookup(word_spans, _find_rare_fillers(word_spans, texts), "filler")
        )
        .groupBy("key", "start", "end")
        .agg(
            F.max("confidence").alias("confidence"), lit(DISCOVERED_KIND).alias("kind")
        )
    )


def _find_non_mention_spans(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the spans of words that fill a pattern's slot and do not overlap a mention."""
    pattern_filter = _build_pattern_filter(patterns)

    def get_uncovered_word_spans(
        text: str,
    ) -> list[tuple[int, int] | tuple[None, None]]:
        seeds = base_spans(text)
        mention_mask = bytearray(len(text))
        for *_, start, end in [*seeds, *find_candidates(text, seeds)]:
            mention_mask[start:end] = b"\1" * (end - start)
        return [
            (None, None) if 1 in mention_mask[slice(*word.span())] else word.span()
            for word in _WORD_PATTERN.finditer(text)
        ]

    def locate_fillers(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", 2**19):
            slots = pa.concat_batches(
                list(_iter_slot_fillers(batch["text"], pattern_filter))
            )
            if len(slots):
                rows, strings = slots["row"].to_pylist(), as_strings(batch["text"])
                spans_by_row = {
                    row: get_uncovered_word_spans(strings[row]) for row in set(rows)
                }
                bounds = zip(
                    *(
                        spans_by_row[row][word_index]
                        for row, word_index in zip(rows, slots["word"].to_pylist())
                    )
                )
                columns = [
                    batch["key"].take(slots["row"]),
                    *(pa.array(offsets, pa.int64()) for offsets in bounds),
                ]
                names = ["key", "start", "end", *_PATTERN_COLUMNS, "filler"]
                yield pa.record_batch([*columns, *slots.columns[:3]], names).drop_null()

    return texts.mapInArrow(
        locate_fillers,
        f"key {ROW_KEY}, start long, end long, context long, side int, filler long",
    )


def _find_rare_fillers(word_spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each `filler` in `word_spans` that occurs in at most `_RARE_WORD_FREQUENCY` of the distinct texts."""
    filler_filter = _BitFilter(word_spans, col("filler"))
    texts = texts.select("key.text_hash", "text")

    def find_occurrences(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", 2**19):
            hashes, counts = hash_words(batch["text"], ALPHANUMERIC)
            fillers = _hash_sliding_ngrams(hashes, 1)
            hits = filler_filter.passes(fillers)
            pairs = pa.table(
                {
                    "filler": fillers[hits],
                    "text_hash": batch["text_hash"].take(
                        counts_to_run_ids(counts)[hits]
                    ),
                }
            )
            yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    max_doc_count = _RARE_WORD_FREQUENCY * texts.select("text_hash").distinct().count()
    doc_counts = (
        texts.mapInArrow(find_occurrences, "filler long, text_hash long")
        .distinct()
        .groupBy("filler")
        .count()
    )
    return doc_counts.filter(col("count") <= max_doc_count).select("filler")

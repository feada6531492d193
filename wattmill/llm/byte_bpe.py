"""Byte-level BPE that distributes long texts across tasks and produces the same ids as sequential encoding.

A long text is split into overlapping chunks that are pre-tokenized independently. A chunk may start inside a
pre-token, so its first boundaries can be wrong, but once it shares a boundary with the previous chunk, the two stay
aligned. The *chunk boundary* is a pre-token boundary near the end of the overlap, found by pre-tokenizing only the
overlap, so both chunks can compute it independently. The earlier chunk verifies that it has the same boundary, and
each chunk encodes the pre-tokens between its two chunk boundaries.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from wattmill.llm.arrays import (
    Batches,
    as_strings,
    split_bytes,
    flatten_bytes,
    slice_batches,
)
from wattmill.llm.bpe_merges import PieceEncoder
from wattmill.llm.corpus import ROW_KEY, select_keyed_texts
from wattmill.llm.tokenizing import ID_TYPE

# The GPT-2 pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Truncation can change this many of a chunk's trailing pre-tokens: `'l` is two pre-tokens, while `'ll` is one.
_UNSTABLE_TAIL_PIECES = 2


def encode_documents(
    docs_df: DataFrame,
    ranks: dict[bytes, int],
    *,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 16384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Tokenize each row and return its `doc_id` and packed `ids`, without special tokens.

    `pattern` must match every character and must not use lookbehind. Texts that fit in one chunk are encoded without
    a shuffle. If two chunks do not align within their overlap, for example inside a very long word, the whole text is
    re-encoded in a single pass, so the chunk and overlap sizes never affect the ids.

    Null and empty texts produce empty ids. Duplicate rows and rows with a null id are preserved, other columns are
    ignored, and empty input produces no rows.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk.")
    window_chars = chunk_chars + overlap_chars

    def split_into_chunks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            chunks = [
                (
                    row,
                    start,
                    start + window_chars >= len(text),
                    text[start : start + window_chars],
                )
                for row, text in enumerate(as_strings(batch["text"]))
                for start in range(0, max(len(text) - overlap_chars, 1), chunk_chars)
            ]
            row_indices, *columns = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                [batch["key"].take(row_indices), *columns],
                ["key", "start", "is_last", "text"],
            )

    def encode_chunks(batches: Batches) -> Batches:
        splitter, encoder = regex.compile(pattern), None
        for batch in slice_batches(batches, "text"):
            encoder = encoder or PieceEncoder(ranks)
            chunks = zip(
                as_strings(batch["text"]),
                batch["start"].to_pylist(),
                batch["is_last"].to_pylist(),
            )
            pretokenized = [
                _pretokenize_chunk(text, start == 0, is_last, splitter, overlap_chars)
                for text, start, is_last in chunks
            ]
            pieces, is_aligned = map(list, zip(*pretokenized))
            columns = [
                batch["key"],
                batch["start"],
                pa.array(is_aligned),
                pa.array(encoder.encode(pieces)),
            ]
            yield pa.record_batch(columns, ["key", "start", "in_step", "ids"])

    def merge_chunks(batches: Batches) -> Batches:
        encoder = None
        for batch in batches:
            ids = [b"".join(parts.as_py()) for parts in batch["parts"]]
            for row in np.flatnonzero(~batch["in_step"].to_numpy(False)):
                if encoder is None:
                    encoder = PieceEncoder(ranks)
                    vocab = _tokens_by_id(ranks)
                (text,) = as_strings(_decode(pa.array([ids[row]]), vocab))
                (ids[row],) = encoder.encode([regex.findall(pattern, text)])
            yield batch.select(["doc_id", "copies"]).append_column(
                "ids", pa.array(ids, pa.binary())
            )

    texts_df = select_keyed_texts(docs_df)
    encoded_schema = f"key {ROW_KEY}, start long, in_step boolean, ids binary"
    fits_one_chunk = octet_length("text") <= window_chars
    short_texts_df = texts_df.filter(fits_one_chunk).withColumns(
        {"start": lit(0).cast("long"), "is_last": lit(True)}
    )
    chunks_df = texts_df.filter(~fits_one_chunk).mapInArrow(
        split_into_chunks, f"key {ROW_KEY}, start long, is_last boolean, text string"
    )
    merged_df = (
        chunks_df.repartition("key", "start")
        .mapInArrow(encode_chunks, encoded_schema)
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "ids"))).alias("chunks"),
            count_if(col("start") == 0).alias("copies"),
            bool_and("in_step").alias("in_step"),
        )
        .withColumn(
            "parts", F.filter("chunks.ids", lambda _, index: index % col("copies") == 0)
        )
        .select("key.doc_id", "copies", "in_step", "parts")
        .mapInArrow(merge_chunks, "doc_id long, copies long, ids binary")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    return (
        short_texts_df.mapInArrow(encode_chunks, encoded_schema)
        .select("key.doc_id", "ids")
        .union(merged_df.select("doc_id", "ids"))
    )


def decode_documents(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add or replace `decoded` with the concatenated token bytes of the packed `ids`, even if not valid UTF-8.

    Null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    encoded_df = encoded_df.drop("decoded")

    def decode(batches: Batches) -> Batches:
        vocab = _tokens_by_id(ranks)
        for batch in slice_batches(batches, "ids"):
            yield batch.append_column("decoded", _decode(batch["ids"], vocab))

    return encoded_df.mapInArrow(
        decode, StructType([*encoded_df.schema, StructField("decoded", BinaryType())])
    )


def _pretokenize_chunk(
    chunk: str,
    is_first: bool,
    is_last: bool,
    splitter: regex.Pattern,
    overlap_chars: int,
) -> tuple[list[str], bool]:
    """Return the pre-tokens this chunk must encode, and whether its end boundary aligns with the next chunk."""
    start = 0 if is_first else _find_chunk_boundary(chunk[:overlap_chars], splitter)
    pieces = splitter.findall(chunk, start, concurrent=False)
    if is_last:
        return pieces, True
    end = (
        len(chunk)
        - overlap_chars
        + _find_chunk_boundary(chunk[-overlap_chars:], splitter)
    )
    bounds = list(accumulate(map(len, pieces[:-_UNSTABLE_TAIL_PIECES]), initial=start))
    n_pieces = bisect_left(bounds, end)
    if bounds[n_pieces : n_pieces + 1] == [end]:
        return pieces[:n_pieces], True
    # The whole text will be re-encoded, so these ids only need to decode back to the original characters.
    return list(chunk[start:end]), False


def _find_chunk_boundary(overlap_text: str, splitter: regex.Pattern) -> int:
    return sum(map(len, splitter.findall(overlap_text)[:-_UNSTABLE_TAIL_PIECES]))


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(list(map(tokens.get, range(max(tokens) + 1))), pa.large_binary())


def _decode(packed_ids: pa.Array, vocab: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed_ids)
    tokens = vocab.take(data.view(ID_TYPE))
    if tokens.null_count:
        raise IndexError("An id is not in the vocabulary.")
    text, token_offsets = flatten_bytes(tokens)
    return split_bytes(text, token_offsets[offsets // ID_TYPE.itemsize])

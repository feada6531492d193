"""Tests that packing places each token exactly once, respects all limits and uses a near-minimal sequence count."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_same_rows,
    documents,
    load_reference_encoder,
    make_edge_case_rows,
    read_sample_documents,
    tuples_of,
)
from wattmill.llm.packing import (
    PackingLimits,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from wattmill.llm.queries import load_packing_encoder, sequence_layout


def expected_pieces(rows, max_length):
    encode = load_reference_encoder("word_bpe_49k.json", 1)
    for doc_id, text in rows:
        ids = np.array(encode(text), "<u4")
        for piece, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece, start, len(
                ids[start : start + max_length]
            ), zlib.crc32(ids[start : start + max_length])


def validate_sequence_lengths(packed_df, limits):
    """Assert that each sequence is contiguous and within the limits, and return the piece lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        tuples_of(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert (
            [sum(lengths), len(lengths), sum(np.square(lengths))] <= limits.capacity
        ).all()
    return list(sequences.values())


def pack_lengths(spark, lengths, limits, n_groups=1):
    pieces_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(lengths)), "length": lengths})
    )
    return validate_sequence_lengths(place_pieces(pieces_df, limits, n_groups), limits)


def test_sample_corpus_packs_into_near_minimal_sequence_count(spark, medium_tables):
    layout_df = sequence_layout(spark, medium_tables)
    assert_same_rows(
        layout_df.drop("sequence_id", "offset"),
        expected_pieces(read_sample_documents(medium_tables), 4096),
    )
    sequences = validate_sequence_lengths(layout_df, PackingLimits())
    assert len(sequences) <= sum(map(sum, sequences)) / 4096 + 2


def test_edge_case_rows_are_split_packed_and_assembled(spark):
    limits = PackingLimits(tokens=500)
    packed_df = spark.createDataFrame(
        pack_documents(
            documents(spark, make_edge_case_rows()), load_packing_encoder(), limits
        ).toArrow()
    )
    expected = list(expected_pieces(make_edge_case_rows(), 500))
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    sequences = tuples_of(assemble_sequences(packed_df))
    assert sorted(row[3] for row in sequences) == sorted(
        validate_sequence_lengths(packed_df, limits)
    )
    checksums = [
        zlib.crc32(ids[4 * (end - length) : 4 * end])
        for _, ids, _, lengths in sequences
        for length, end in zip(lengths, accumulate(lengths))
    ]
    assert sorted(checksums) == sorted(row[4] for row in expected)


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_pieces_are_placed_by_weighted_best_fit(spark, rule):
    assert pack_lengths(spark, [7, 4, 4, 2], PackingLimits(10, rule=rule)) == [
        [7],
        [4, 4, 2],
    ]
    assert pack_lengths(
        spark, [7, 4, 4, 2], PackingLimits(10, weights=(0, 0, 1), rule=rule)
    ) == [[7, 2], [4, 4]]


def test_document_and_attention_limits_are_enforced(spark):
    assert pack_lengths(spark, [1] * 5, PackingLimits(10, documents=2)) == [
        [1, 1],
        [1, 1],
        [1],
    ]
    assert pack_lengths(spark, [5, 5, 3, 3], PackingLimits(10, attention=0.4)) == [
        [5, 3],
        [5, 3],
    ]


def test_packing_groups_independently_adds_few_sequences(spark):
    rng = random.Random(3)
    lengths = [min(512, 1 + int(rng.expovariate(1 / 120))) for _ in range(6000)]
    sequences = pack_lengths(spark, lengths, PackingLimits(512), n_groups=5)
    assert (
        sorted(sum(sequences, [])) == sorted(lengths)
        and len(sequences) <= sum(lengths) / 512 + 6
    )


def test_attention_limit_caps_piece_length_and_invalid_limits_raise():
    assert PackingLimits(4096, attention=0.25).longest_piece == 2048
    for options in ({"documents": 0}, {"attention": 0}, {"rule": "first_fit"}):
        with pytest.raises(ValueError):
            PackingLimits(**options)


def test_empty_input_returns_no_pieces(spark):
    assert tuples_of(pack_documents(documents(spark, []), load_packing_encoder())) == []

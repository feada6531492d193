"""Tests that chunked BPE encoding matches tiktoken and that decoding restores the original bytes."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.support import (
    assert_same_rows,
    documents,
    make_edge_case_rows,
    read_sample_documents,
    tuples_of,
)
from wattmill.llm.bpe_merges import PieceEncoder, read_ranks
from wattmill.llm.byte_bpe import SPLIT_PATTERN, decode_documents, encode_documents
from wattmill.llm.queries import encoding_round_trip
from wattmill.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("chunk, overlap", [(16384, 256), (64, 24), (7, 5)])
def test_token_ids_are_independent_of_chunking(spark, ranks, chunk, overlap):
    rng = random.Random(chunk)
    fragments = [*"  \n\t.'1lsé語\u00a0", "'ll", "'re", "word"]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for n in range(1500)
    ]
    encoded_df = encode_documents(
        documents(spark, rows), ranks, chunk_chars=chunk, overlap_chars=overlap
    )
    encode = make_reference_encoder(ranks)
    assert_same_rows(
        decode_documents(encoded_df, ranks),
        [(n, encode(text), (text or "").encode()) for n, text in rows],
    )


def test_short_and_long_pieces_merge_in_rank_order():
    rng = random.Random(0)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(150)}
    )
    rng.shuffle(tokens)
    synthetic_ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    pieces = ["".join(rng.choices("aabc", k=rng.randint(1, 300))) for _ in range(400)]
    assert PieceEncoder(synthetic_ranks).encode([[piece] for piece in pieces]) == list(
        map(make_reference_encoder(synthetic_ranks, ".+"), pieces)
    )


def test_sample_corpus_round_trips(spark, small_tables, ranks):
    encode = make_reference_encoder(ranks)
    expected = [
        (
            doc_id,
            len(encode(text)) // 4,
            *(
                hashlib.sha256(data).hexdigest()
                for data in (encode(text), text.encode())
            ),
        )
        for doc_id, text in read_sample_documents(small_tables)
    ]
    assert_same_rows(encoding_round_trip(spark, small_tables), expected)


def test_decoding_concatenates_raw_bytes_and_rejects_unknown_ids(spark, ranks):
    def decode(*values):
        input_df = spark.createDataFrame(
            [(ids, "old") for ids in values], "ids binary, decoded string"
        ).coalesce(1)
        return [row[1] for row in tuples_of(decode_documents(input_df, ranks))]

    assert decode(
        np.array([ranks[b"\xc3"], ranks[b" the"]], "<u4").tobytes(), None
    ) == [b"\xc3 the", b""]
    with pytest.raises(Exception, match="IndexError"):
        decode(np.array([99_999], "<u4").tobytes())


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        tuples_of(
            decode_documents(encode_documents(documents(spark, []), ranks), ranks)
        )
        == []
    )

"""Tests for token file round trips, frame-level random access and corruption detection."""

import io
import random
import zlib

import numpy as np
import pytest
import zstandard

from tests.llm.support import (
    assert_same_rows,
    documents,
    load_reference_encoder,
    make_edge_case_rows,
    read_sample_documents,
    tuples_of,
)
from wattmill.llm.queries import token_file_round_trip
from wattmill.llm.seekable import SeekableFrameReader, SeekableFrameWriter
from wattmill.llm.token_files import read_token_files, write_token_files
from wattmill.llm.tokenizing import TextEncoder, vocabulary_path

DATA = random.Random(0).randbytes(1050)


def make_seekable_file(data):
    buffer = io.BytesIO()
    writer = SeekableFrameWriter(buffer, frame_bytes=100)
    for start in range(0, len(data), 230):
        writer.write(data[start : start + 230])
    writer.finish()
    return buffer.getvalue()


def test_seekable_file_supports_range_reads_and_standard_decompression():
    compressed = make_seekable_file(DATA)
    reader = SeekableFrameReader(io.BytesIO(compressed))
    for start, size in [(0, 1050), (99, 2), (100, 100), (1049, 1), (1050, 0), (5, 0)]:
        assert reader.read(start, size) == DATA[start : start + size]
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
        == DATA
    )
    assert compressed[-9:] == bytes.fromhex("0b000000 80 b1ea928f")


def test_corruption_is_detected_and_isolated_to_its_frame():
    # Simulate corruption: a flipped bit in the first frame, and a truncated file.
    compressed = bytearray(make_seekable_file(DATA))
    compressed[50] ^= 1
    reader = SeekableFrameReader(io.BytesIO(compressed))
    assert reader.read(100, 950) == DATA[100:]
    truncated = io.BytesIO(compressed[:-1])
    for failing_call in (
        lambda: reader.read(0, 1),
        lambda: reader.read(1000, 51),
        lambda: SeekableFrameReader(truncated),
    ):
        with pytest.raises(OSError):
            failing_call()


def test_sample_corpus_round_trips_in_order(spark, small_tables):
    encode = load_reference_encoder("byte_bpe_50k.json", 2)
    expected = []
    offset = 0
    for doc_id, text in sorted(read_sample_documents(small_tables)):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(token_file_round_trip(spark, small_tables), expected)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_across_files_support_full_scan_and_lookup_by_id(
    spark, settings, tmp_path, end_id
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "token files é"
    encode = load_reference_encoder("byte_bpe_50k.json", end_id)
    encoder = TextEncoder(vocabulary_path("byte_bpe_50k.json"), end_id)
    write_token_files(
        documents(spark, make_edge_case_rows()),
        encoder,
        str(output_dir),
        frame_bytes=1001,
    )
    assert len(list(output_dir.glob("frames/*.zst"))) > 2
    # Simulate a partial file left by a lost executor.
    (output_dir / "frames/0000000000-lost.zst").write_bytes(b"half a frame")

    stored_rows = sorted(
        tuples_of(read_token_files(spark, str(output_dir))), key=lambda row: row[1]
    )
    expected = [
        (doc_id, np.array(encode(text), "<u4").tobytes())
        for doc_id, text in make_edge_case_rows()
    ]
    assert sorted((row[::3] for row in stored_rows), key=str) == sorted(
        expected, key=str
    )
    assert [row[0] for row in stored_rows] == [
        *sorted(row[0] for row in expected if row[0]),
        None,
    ]
    assert [row[1] for row in stored_rows] == [
        0,
        *np.cumsum([row[2] for row in stored_rows[:-1]]),
    ]

    subset_df = read_token_files(
        spark,
        str(output_dir),
        documents(spark, [(3, ""), (3, ""), (None, ""), (99, "")]),
    )
    assert_same_rows(subset_df, [row for row in stored_rows if row[0] in (3, None)])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, ["more"]), encoder, str(output_dir))


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        TextEncoder(vocabulary_path("byte_bpe_50k.json"), 2),
        str(tmp_path),
    )
    assert tuples_of(read_token_files(spark, str(tmp_path))) == []

"""End-to-end pipeline tests on a synthetic corpus with one case per stage. Toxic words and addresses are fictional."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    assert_same_rows,
    documents,
    load_reference_encoder,
    make_edge_case_rows,
    generate_text,
    tuples_of,
)


def write_corpus(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    columns = {
        "doc_id": pa.array(list(labels), pa.int64()),
        "toxic": pa.array(list(labels.values()), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(100 + n, generate_text(70, n)) for n in range(60)]
    toxic_rows = [
        (200 + n, f"{generate_text(30, -n - 1)} grobble snarfwit") for n in range(15)
    ]
    original = generate_text(300, "original")
    passage = generate_text(60, "passage")
    prefix = generate_text(30, "before")
    suffix = generate_text(30, "after")
    stage_cases = [
        (300, original),
        (301, f"{original} too"),
        (302, f"{prefix}|{passage}|"),
        (303, f"/{passage}/{suffix}"),
    ]
    stage_cases += [(304, "Write to someone@mail.example.com today.")]
    labels = {
        doc_id: int(doc_id >= 200) for doc_id, _ in clean_rows[:50] + toxic_rows[:10]
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*make_edge_case_rows(), *clean_rows, *toxic_rows, *stage_cases],
        labels,
    )

    expected_rows = [
        *set(make_edge_case_rows()),
        *clean_rows,
        (300, original),
        (302, f"{prefix}||"),
        (303, f"//{suffix}"),
    ]
    expected_rows += [(304, "Write to [EMAIL] today.")]
    # Document 13 consists mostly of long repetitive runs, which substring deduplication removes.
    expected_rows = [
        (doc_id, "\n" * 70 + "'s" * 90 if doc_id == 13 else text)
        for doc_id, text in expected_rows
    ]
    encode = load_reference_encoder("word_bpe_49k.json", 1)
    encoded_rows = [
        (doc_id, np.array(encode(text), "<u4")) for doc_id, text in expected_rows
    ]
    expected_chunks = [
        (doc_id, ids[i : i + 4096].tobytes())
        for doc_id, ids in encoded_rows
        for i in range(0, len(ids), 4096)
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "ids"), expected_chunks
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        tuples_of(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {})))
        == []
    )

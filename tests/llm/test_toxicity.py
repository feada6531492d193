"""Tests for block-max search against a matrix product, and for toxicity scores against held-out labels."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, make_edge_case_rows, generate_text, tuples_of
from wattmill.llm.block_max import BlockMaxIndex
from wattmill.llm.queries import toxicity_scores
from wattmill.llm.terms import count_terms
from wattmill.llm.toxicity import drop_toxic, fit_toxicity, score_documents

# Nonsense words used as placeholders for real insults.
INSULTS = ["grobble", "snarfwit", "plonkish", "zonkhead"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_text(60, n) + " " + " ".join(rng.choices(INSULTS, k=3 * (n % 5 == 0)))
        for n in range(200)
    ]
    labels = [(100 + n, int(n % 5 == 0)) for n in range(200)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 0),
        (3, 0),
        (99, 1),
    ]
    return fit_toxicity(
        documents(spark, [*make_edge_case_rows(), *enumerate(texts, 100)]),
        make_labels_df(spark, labels),
    )


@pytest.mark.parametrize("count", [1, 9, 5000])
def test_search_returns_exact_top_k_with_stable_tie_breaking(count):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 9, (3000, 60)) * (rng.random((3000, 60)) < 0.05) / 8
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix.nonzero()], n_terms=61)
    for query in matrix[:60]:
        dot_products = matrix @ query
        expected_ids = np.argsort(-dot_products, kind="stable")[
            : min(count, np.count_nonzero(dot_products))
        ]
        actual_ids, scores = index.search(
            np.append(query.nonzero()[0], 60), np.append(query[query > 0], 1), count
        )
        assert (
            actual_ids.tolist() == expected_ids.tolist()
            and scores.tolist() == dot_products[expected_ids].tolist()
        )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        np.arange(32_000), np.zeros(32_000, int), np.linspace(1, 2, 32_000), n_terms=1
    )
    scored_lists, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda lists, factors: scored_lists.extend(lists)
        or original_score(lists, factors),
    )
    assert (
        index.search(np.array([0]), np.array([1.0]), 2)[0].tolist() == [31_999, 31_998]
        and len(scored_lists) <= 4
    )


def test_terms_are_lowercase_words_and_stems():
    texts = pa.array(["“Élan”—élans, ÉLAN!", None, "éla"])
    vocabulary = pa.array(["élan", "éla-", "élan-"])
    assert [array.tolist() for array in count_terms(texts, vocabulary)] == [
        [0] * 4,
        [0, 1, 2, 3],
        [2, 3, 1, 3],
    ]


def test_insult_in_long_text_is_detected_with_terms_and_neighbours(spark, model):
    texts = [
        generate_text(30_000, "long") + " GROBBLE, Snarfwit!",
        generate_text(50, "kind"),
        "",
        None,
    ]
    (_, score, terms, neighbours), *non_toxic_rows = sorted(
        tuples_of(score_documents(documents(spark, texts), model))
    )
    assert score > 0.9 and {"grobble", "snarfwit"} <= set(terms)
    similarities = [neighbour["cosine"] for neighbour in neighbours]
    assert (
        len(similarities) == 25
        and similarities == sorted(similarities, reverse=True)
        and 0.5 < similarities[0] < 1
    )
    assert all(
        neighbour["toxic"] and neighbour["doc_id"] % 5 == 0 for neighbour in neighbours
    )
    assert all(0 < row[1] < 0.05 and row[2:] == ([], []) for row in non_toxic_rows)


def test_model_learns_rare_insult_among_many_toxic_examples(spark):
    insults = ["zonkhead"] * 8 + ["grobble"] * 1992 + [""] * 10_000
    train_df = documents(
        spark, [f"{generate_text(8, n)} {insult}" for n, insult in enumerate(insults)]
    )
    model = fit_toxicity(
        train_df,
        make_labels_df(
            spark, [(n, int(bool(insult))) for n, insult in enumerate(insults)]
        ),
    )
    held_out_df = documents(
        spark,
        [f"{generate_text(8, f'unseen {n}')} zonkhead" for n in range(20)]
        + [generate_text(8, "kind")],
    )
    assert [row[0] for row in tuples_of(drop_toxic(held_out_df, model))] == [20]


def test_filtering_preserves_non_toxic_edge_case_rows_and_columns(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (None, "plonkish zonkhead")])
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and [row[:2] for row in tuples_of(filtered_df)] == make_edge_case_rows()
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 1)], 2 / 3)]
)
def test_insufficient_training_data_falls_back_to_base_rate(spark, labels, score):
    docs_df = documents(spark, ["one text", "another"])
    scores = tuples_of(
        score_documents(docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels)))
    )
    assert [row[1] for row in scores] == pytest.approx([score] * 2)


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    assert (
        tuples_of(
            score_documents(
                docs_df, fit_toxicity(docs_df, make_labels_df(spark, [(1, 1)]))
            )
        )
        == []
    )


def test_held_out_documents_are_scored_accurately_without_label_leakage(
    spark, medium_tables, tmp_path
):
    labels = pq.read_table(Path(medium_tables, "labels.parquet"))
    ground_truth = dict(zip(labels["doc_id"].to_pylist(), labels["toxic"].to_pylist()))
    result = sorted(tuples_of(toxicity_scores(spark, medium_tables)))
    held_out_ids = {
        doc_id for doc_id, *_ in result if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {row[0] for row in result if row[1]} == held_out_ids
    actual, scores, predicted = np.array(
        [
            (ground_truth[row[0]], *row[2:4])
            for row in result
            if row[1] and row[0] in ground_truth
        ]
    ).T
    assert 2 * (actual @ predicted) / (actual.sum() + predicted.sum()) >= 0.85
    assert np.mean((scores - actual) ** 2) < 0.04

    flipped_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in ground_truth.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(ground_truth), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(Path(medium_tables, "documents.parquet")),
        tmp_path / "documents.parquet",
    )
    assert sorted(tuples_of(toxicity_scores(spark, str(tmp_path)))) == result

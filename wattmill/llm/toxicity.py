"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

With a full vocabulary, the nearest neighbours would simply share a topic and language. Vectors are therefore limited
to terms associated with toxicity in the examples, plus a total word count feature that distinguishes an isolated term
in a long text from sustained abuse. Neighbours cast a similarity-weighted vote, which Platt scaling converts to a
probability.

The training sample is bounded in size, so its index is sent to every task and the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from wattmill.llm.arrays import Batches, slice_batches, run_bounds
from wattmill.llm.block_max import BlockMaxIndex
from wattmill.llm.corpus import select_texts
from wattmill.llm.terms import count_terms, count_document_frequencies
from wattmill.sinks.scratch import materialized, releasing_shuffles

TOXICITY_THRESHOLD = 0.7

_SLICE_BYTES = 2**21
# Minimum G-test statistic (twice the log-likelihood ratio) for a term to be selected.
_MIN_LLR_SCORE = 16.0
# Weight of a non-toxic pseudo-neighbour, which dominates the vote when all real neighbours have low similarity.
_VOTE_SMOOTHING = 0.5
_PREDICTION_SCHEMA = "score double, terms array<string>, neighbours array<struct<doc_id: long, cosine: double, toxic: boolean>>"
_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.bool_()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A k-NN classifier over indexed training examples. Predictions depend only on the model and the input text."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    n_neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the `score` and its evidence: the matched `terms` and the `neighbours`, nearest first."""

        def predict(texts: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
            )
            return pa.array(
                [
                    prediction
                    for batch in batches
                    for prediction in self._verdicts(batch["text"])
                ],
                _PREDICTION_TYPE,
            )

        return arrow_udf(predict, _PREDICTION_SCHEMA)(make_valid_utf8(text))

    def vote(self, neighbours: np.ndarray, cosines: np.ndarray) -> float:
        """Return the smoothed fraction of toxic neighbours, weighted by squared cosine similarity."""
        weights = cosines**2
        return weights[self.is_toxic[neighbours]].sum() / (
            weights.sum() + _VOTE_SMOOTHING
        )

    def _verdicts(self, texts: pa.Array) -> list[tuple]:
        predictions = [(_logistic(self.intercept), [], [])] * len(texts)
        for row, terms, weights in _iter_sparse_vectors(
            *_compute_normalised_tfidf(*count_terms(texts, self.vocabulary), self.idf)
        ):
            indices, cosines = self.index.search(terms, weights, self.n_neighbours)
            neighbours = list(
                zip(
                    self.example_ids[indices].tolist(),
                    cosines.tolist(),
                    self.is_toxic[indices].tolist(),
                )
            )
            score = _logistic(self.intercept + self.slope * self.vote(indices, cosines))
            predictions[row] = (
                score,
                self.vocabulary.take(terms[:-1]).to_pylist(),
                neighbours,
            )
        return predictions


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and supporting `terms` and `neighbours`.

    Text with no vocabulary terms, including null or empty text, has no neighbours and gets the lowest score. Ties
    between neighbours are broken deterministically. Duplicate rows and null ids each produce a row, other columns are
    ignored, and empty input returns no rows.
    """
    return (
        select_texts(docs)
        .select("doc_id", model.verdict("text").alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` whose text scores below `threshold`, preserving all columns."""
    return docs.filter(model.verdict(col("text").cast("string"))["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_terms: int = 2048,
    n_neighbours: int = 25,
) -> ToxicityModel:
    """Fit a model on the documents in `labels` (`doc_id`, `toxic` 0 or 1). Document frequencies cover all `docs`.

    Training uses a deterministic sample of at most `max_examples` ids. Together with `max_terms`, this bounds the data
    that is broadcast and collected. Null labels and unknown ids are ignored, an id or text with conflicting labels is
    treated as toxic, and duplicates count once. With no examples, every text scores 0.5.
    """
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    examples = _sample_training_examples(texts, labels, max_examples)
    with releasing_shuffles(docs.sparkSession), materialized(
        examples, "examples"
    ) as sample:
        n_examples, n_toxic = sample.agg(F.count("*"), count_if("toxic")).first()
        vocabulary = _select_discriminative_terms(
            sample, n_examples, n_toxic, max_terms
        )
        term_counts = _collect_example_term_counts(sample, vocabulary)
    idf = _compute_idf(texts, vocabulary)

    # Cluster examples into blocks by their most discriminative term to keep the block-max bounds tight.
    term_counts = term_counts.sort_by(
        [("first_term", "ascending"), ("doc_id", "ascending"), ("term", "ascending")]
    )
    doc_ids, is_toxic, terms, counts = (
        term_counts[name].to_numpy() for name in ("doc_id", "toxic", "term", "count")
    )
    bounds = run_bounds(doc_ids)
    vectors = _compute_normalised_tfidf(
        np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), terms, counts, idf
    )
    index = BlockMaxIndex(*vectors, len(vocabulary))
    model = ToxicityModel(
        vocabulary,
        idf,
        index,
        doc_ids[bounds[:-1]],
        is_toxic[bounds[:-1]],
        n_neighbours,
    )
    return _calibrate_model(model, vectors, n_examples, n_toxic)


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("toxic").cast("boolean").alias("toxic"),
    )
    labels = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"), F.max("text").alias("text"))
    )


def _select_discriminative_terms(
    examples: DataFrame, n_examples: int, n_toxic: int, limit: int
) -> pa.Array:
    """Select terms strongly associated with toxicity using a likelihood-ratio test, highest score first."""
    if not 0 < n_toxic < n_examples:
        return pa.array([], pa.string())

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", 4 * _SLICE_BYTES):
            yield from count_document_frequencies(
                batch["text"], batch["toxic"].to_numpy(False)
            )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        )

    toxic, total = F.sum("n_marked"), F.sum("n_texts")
    alt_log_likelihood = log_likelihood(toxic, total) + log_likelihood(
        n_toxic - toxic, n_examples - total
    )
    llr_score = 2 * (alt_log_likelihood - log_likelihood(lit(n_toxic), lit(n_examples)))
    has_high_toxic_rate = toxic / total >= (1 + n_toxic / n_examples) / 2
    top_terms = (
        examples.mapInArrow(count_partition, "term string, n_texts long, n_marked long")
        .groupBy("term")
        .agg(llr_score.alias("surprise"), has_high_toxic_rate.alias("is_typical"))
        .filter(col("is_typical") & (col("surprise") >= _MIN_LLR_SCORE))
        .orderBy(desc("surprise"), "term")
        .limit(limit)
    )
    return top_terms.toArrow()["term"].combine_chunks()


def _collect_example_term_counts(examples: DataFrame, vocabulary: pa.Array) -> pa.Table:
    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            rows, terms, counts = count_terms(batch["text"], vocabulary)
            columns = [
                *batch.select(["doc_id", "toxic"]).take(rows).columns,
                terms[np.searchsorted(rows, rows)],
            ]
            yield pa.record_batch(
                [*columns, terms, counts],
                ["doc_id", "toxic", "first_term", "term", "count"],
            )

    return examples.mapInArrow(
        count_partition,
        "doc_id long, toxic boolean, first_term long, term long, count long",
    ).toArrow()


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            terms, n_texts = np.unique(
                count_terms(batch["text"], vocabulary)[1], return_counts=True
            )
            yield pa.record_batch({"term": terms, "n_texts": n_texts})

    counts = (
        texts.select("text")
        .mapInArrow(count_partition, "term long, n_texts long")
        .groupBy("term")
        .sum("n_texts")
        .toArrow()
    )
    doc_frequencies = np.zeros(len(vocabulary) + 1)
    doc_frequencies[counts[0].to_numpy()] = counts[1].to_numpy()
    return np.log((1 + texts.count()) / (1 + doc_frequencies[:-1])) + 1


def _compute_normalised_tfidf(
    rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute L2-normalised TF-IDF weights using the square root of each term count.

    The total word count uses the cube root instead, so that padding a text cannot mask toxic terms.
    """
    weights = np.where(
        terms < len(idf), np.sqrt(counts) * np.append(idf, 0)[terms], np.cbrt(counts)
    )
    return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _iter_sparse_vectors(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    for start, end in pairwise(run_bounds(rows)):
        yield rows[start], terms[start:end], weights[start:end]


def _calibrate_model(
    model: ToxicityModel, vectors: tuple[np.ndarray, ...], n_examples: int, n_toxic: int
) -> ToxicityModel:
    """Calibrate the model with Platt scaling (Platt, 1999) on the leave-one-out vote for each example."""
    votes = np.zeros(n_examples)
    is_toxic = np.zeros(n_examples, bool)
    for row, terms, weights in _iter_sparse_vectors(*vectors):
        indices, cosines = model.index.search(terms, weights, model.n_neighbours + 1)
        non_self = np.flatnonzero(indices != row)[: model.n_neighbours]
        votes[row], is_toxic[row] = (
            model.vote(indices[non_self], cosines[non_self]),
            model.is_toxic[row],
        )
    # Examples with no vocabulary terms are not indexed, so their vote stays at zero.
    is_toxic[len(model.is_toxic) :][: n_toxic - model.is_toxic.sum()] = True

    targets = np.where(
        is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_examples - n_toxic + 2)
    )
    features = np.column_stack([np.ones(n_examples), votes])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _logistic(features @ coefficients)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + 0.01 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features.T @ (targets - predicted))
    return replace(model, intercept=coefficients[0], slope=max(coefficients[1], 0.0))


def _logistic(logit: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(logit / 2)) / 2

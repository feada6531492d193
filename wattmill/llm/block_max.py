"""A block-max inverted index for exact top-k search over sparse vectors that skips most postings.

Postings are split into blocks of consecutive vectors, and each term stores its maximum weight per block (Ding and Suel,
2011). These maxima bound every score in a block, so blocks are scored best first until none can improve the top k.
"""

from __future__ import annotations

import numpy as np

from wattmill.llm.arrays import counts_to_offsets, concat_ranges, run_bounds

# Upper bounds and scores sum the same products in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-12


class BlockMaxIndex:
    """An inverted index built from sparse vector entries: parallel arrays of vector id, term id and positive weight."""

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 32,
    ):
        order = np.lexsort((vector_ids, terms))
        self._vectors = vector_ids[order].astype(np.int32)
        self._weights = weights[order]
        terms = terms[order]
        bounds = run_bounds(terms, self._vectors // block_size)
        self._starts = bounds[:-1]
        self._sizes = np.diff(bounds)
        self._blocks = self._vectors[self._starts] // block_size
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._term_bounds = counts_to_offsets(
            np.bincount(terms[self._starts], minlength=n_terms)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of up to `k` vectors with the largest positive dot products. Lower ids win ties."""
        n_lists = self._term_bounds[terms + 1] - self._term_bounds[terms]
        list_ids = concat_ranges(self._term_bounds[terms], n_lists)
        query_weights = np.repeat(weights, n_lists)
        blocks = self._blocks[list_ids]
        upper_bounds = np.bincount(blocks, self._maxima[list_ids] * query_weights)
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            is_selected = np.zeros(len(upper_bounds), bool)
            is_selected[pending_blocks[:batch_size]] = True
            candidate_ids, candidate_scores = self._score(
                list_ids[is_selected[blocks]], query_weights[is_selected[blocks]]
            )
            top_ids = np.concatenate([top_ids, candidate_ids])
            scores = np.concatenate([scores, candidate_scores])
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + _ROUNDING_TOLERANCE >= scores[-1]
                ]
        return top_ids, scores

    def _score(
        self, list_ids: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[list_ids]
        postings = concat_ranges(self._starts[list_ids], sizes)
        scores = np.bincount(
            self._vectors[postings],
            self._weights[postings] * np.repeat(query_weights, sizes),
        )
        vector_ids = np.flatnonzero(scores > 0)
        return vector_ids, scores[vector_ids]

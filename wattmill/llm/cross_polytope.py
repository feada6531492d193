"""Multi-probe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is randomly rotated and hashed to the nearest signed axis (vertex). The rotation is approximated by three
rounds of random sign flips and a fast Hadamard transform. Each table combines several hashes into a bucket id. Besides
its *home* bucket, a vector *probes* the buckets where one of its lowest-margin hashes uses the second-nearest vertex.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattmill.llm.hashing import hash_with_tags


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH scheme where more `hashes` per table shrink buckets; more `tables` and `probes` (<= `hashes`) raise recall."""

    tables: int = 10
    hashes: int = 4
    probes: int = 2
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.probes <= self.hashes:
            raise ValueError(
                "Each probe changes another hash, so there cannot be more probes than hashes."
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the home bucket followed by the probe buckets, for each row of `vectors` and each table."""
        padded_dim = 1 << (vectors.shape[1] - 1).bit_length()
        padded = np.zeros((padded_dim, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        signs = np.random.RandomState(self.seed).choice(
            np.float32([-1, 1]), (self.tables * self.hashes, 3, padded_dim, 1)
        )
        vertex_results = [
            _find_two_nearest_vertices(rotate(padded, flips)) for flips in signs
        ]
        nearest, second_nearest, margin = (
            np.transpose(values).reshape(-1, self.tables, self.hashes)
            for values in zip(*vertex_results)
        )

        hash_ids = np.arange(self.tables * self.hashes).reshape(
            self.tables, self.hashes
        )
        nearest, second_nearest = (
            hash_with_tags(vertices.astype(np.uint64), hash_ids)
            for vertices in (nearest, second_nearest)
        )
        home_buckets = nearest.sum(axis=2, keepdims=True)
        probe_indices = np.argsort(margin, axis=2, kind="stable")[:, :, : self.probes]
        probe_buckets = home_buckets + np.take_along_axis(
            second_nearest - nearest, probe_indices, axis=2
        )
        return np.concatenate([home_buckets, probe_buckets], axis=2).view(np.int64)


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply row sign flips and a Hadamard transform for each set of `signs`. The row count must be a power of two."""
    dim, n_vectors = columns.shape
    for flips in signs:
        columns = columns * (flips / dim**0.5)
        for level in range(dim.bit_length() - 1):
            halves = columns.reshape(-1, 2, n_vectors << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns


def _find_two_nearest_vertices(
    columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two nearest signed axes for each column vector, and the margin between their scores."""
    scores = np.hstack([columns.T, -columns.T])
    vector_indices = np.arange(columns.shape[1])
    nearest = scores.argmax(axis=1)
    best_scores = scores[vector_indices, nearest]
    scores[vector_indices, nearest] = -np.inf
    second_nearest = scores.argmax(axis=1)
    return nearest, second_nearest, best_scores - scores[vector_indices, second_nearest]

"""NumPy and Arrow kernels that the models run on executors."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTANCES_PER_BATCH = 4_000_000


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix, mapping null to NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists, mapping NaN to null."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def find_nearest_rows(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of up to `k` nearest candidates for each query, nearest first."""
    k = min(k, len(candidates))
    # Centring keeps the squared-distance expansion numerically stable for points that are very close together.
    origin = candidates.mean(axis=0)
    candidates = candidates - origin
    squared_norms = (candidates**2).sum(axis=1)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(candidates))
    results = []
    for start in range(0, len(queries), batch_size):
        scores = (
            squared_norms
            - 2 * (queries[start : start + batch_size] - origin) @ candidates.T
        )
        top_k = np.argpartition(scores, k - 1, axis=1)[:, :k]
        order = np.lexsort((top_k, np.take_along_axis(scores, top_k, axis=1)))
        results.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(results)


def find_nearest_pairs(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Pair each query meter with its `k` nearest candidates and their exact distances. Self-matches are allowed."""
    results = (
        [_search_knn(as_matrix(queries["shape"]), as_matrix(candidates["shape"]), k)]
        if len(candidates)
        else []
    )
    return _select_top_k_pairs(queries, candidates, results, k)


def find_nearest_in_cells(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Like `find_nearest_pairs`, but search only candidates whose single `cells` entry is in the query's `cells`."""
    results = []
    if len(queries) and len(candidates):
        query_shapes = as_matrix(queries["shape"])
        candidate_shapes = as_matrix(candidates["shape"])
        probes = queries["cells"].combine_chunks()
        candidate_cells = as_matrix(candidates["cells"])[:, 0]
        probe_query_rows = probes.value_parent_indices().to_numpy()
        probe_cells = probes.flatten().to_numpy()
        for cell in np.intersect1d(probe_cells, candidate_cells):
            query_rows = probe_query_rows[probe_cells == cell]
            candidate_rows = np.flatnonzero(candidate_cells == cell)
            query_idx, candidate_idx, distances = _search_knn(
                query_shapes[query_rows], candidate_shapes[candidate_rows], k
            )
            results.append(
                (query_rows[query_idx], candidate_rows[candidate_idx], distances)
            )
    return _select_top_k_pairs(queries, candidates, results, k)


def _search_knn(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nearest = find_nearest_rows(queries, candidates, k)
    distances = np.linalg.norm(queries[:, None] - candidates[nearest], axis=2)
    return (
        np.arange(len(queries)).repeat(nearest.shape[1]),
        nearest.ravel(),
        distances.ravel(),
    )


def _select_top_k_pairs(
    queries: pa.Table,
    candidates: pa.Table | pa.RecordBatch,
    results: list[tuple],
    k: int,
) -> pa.Table:
    empty_result = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    query_rows, candidate_rows, distances = map(
        np.concatenate, zip(empty_result, *results)
    )
    order = np.lexsort((distances, query_rows))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_rows[order], query_rows[order])
        < k
    ]
    return pa.table(
        {
            "meterpoint_id": queries["meterpoint_id"].take(query_rows[top_k]),
            "neighbour_id": candidates["meterpoint_id"].take(candidate_rows[top_k]),
            "distance": distances[top_k],
        }
    )

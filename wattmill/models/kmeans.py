"""K-means over load shapes, as passes of one assignment and one aggregation.

MLlib's version draws its start from the rows as they happen to be partitioned, and fails if it
finds fewer distinct points than clusters. Here the start depends on the meters alone, so that a
rerun on any cluster gives the same grouping, and clusters without members simply disappear.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, log, shiftrightunsigned, xxhash64

from wattmill.functions.columns import prevent_filter_pushdown
from wattmill.functions.vectors import mean_vector
from wattmill.models.kernels import as_lists, as_matrix, find_nearest_rows
from wattmill.schemas import METER_COL

_DRAWS_PER_PASS = 32


def sample_shapes(shapes: DataFrame, size: int, seed: int) -> pa.Table:
    """A repeatable random sample of at most `size` meters with their shapes."""
    return (
        shapes.select(METER_COL, "shape")
        .orderBy(xxhash64(lit(seed), METER_COL), METER_COL)
        .limit(size)
        .toArrow()
    )


def init_centres(shapes: DataFrame, count: int) -> np.ndarray:
    """Up to `count` well-spread shapes to start from, chosen among all of them; there has to be one.

    This is scalable k-means++ (Bahmani et al., 2012). Each pass draws a few meters with a chance in
    proportion to their squared distance from those drawn before, so even a tiny segment that lies
    far off is drawn. The lots are hashes of the meters, which makes the draws repeatable.
    """
    drawn = as_matrix(sample_shapes(shapes, 1, seed=0)["shape"])
    for seed in range(1, count):
        lot = -log(
            (shiftrightunsigned(xxhash64(lit(seed), METER_COL), 11) + 0.5) / 2**53
        )
        apart = shapes.withColumn("squared", _squared_distance_to(drawn)).filter(
            "squared > 0"
        )
        more = (
            apart.orderBy(lot / col("squared"), METER_COL)
            .limit(_DRAWS_PER_PASS)
            .toArrow()
        )
        if not len(more):
            break
        drawn = np.unique(np.concatenate([drawn, as_matrix(more["shape"])]), axis=0)
    nearest = (
        shapes.groupBy(nearest_centres(shapes, drawn, 1)[0].alias("drawn"))
        .count()
        .toArrow()
        .sort_by("drawn")
    )
    return _select_greedy_centres(
        drawn[nearest["drawn"].to_numpy()], nearest["count"].to_numpy(), count
    )


def refine_centres(
    shapes: DataFrame, centres: np.ndarray, max_passes: int, tolerance: float = 0.0
) -> tuple[np.ndarray, bool]:
    """Move each centre to the mean of the shapes nearest to it, until none moves by over `tolerance`.

    Returns the centres that the last pass assigned to, so each is certain to be some shape's nearest,
    and whether they had settled within `max_passes`.
    """
    for _ in range(max_passes):
        clusters = shapes.groupBy(
            nearest_centres(shapes, centres, 1)[0].alias("cluster")
        )
        means = (
            clusters.agg(mean_vector("shape").alias("mean"))
            .toArrow()
            .sort_by("cluster")
        )
        used = centres[means["cluster"].to_numpy()]
        centres = as_matrix(means["mean"])
        if np.linalg.norm(centres - used, axis=1).max() <= tolerance:
            return used, True
    return used, False


def _select_greedy_centres(
    points: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Up to `count` of a few weighted points, each the one that most reduces the squared distances left."""
    squared = np.array([((points - row) ** 2).sum(axis=1) for row in points])
    left, chosen = np.full(len(points), np.inf), []
    while len(chosen) < count and left.any():
        chosen.append((np.minimum(left, squared) @ weights).argmin())
        left = np.minimum(left, squared[chosen[-1]])
    return points[chosen]


def _squared_distance_to(points: np.ndarray) -> Column:
    @arrow_udf("double")
    def squared(vectors: pa.Array) -> pa.Array:
        rows = as_matrix(vectors)
        return pa.array(
            ((rows - points[find_nearest_rows(rows, points, 1)[:, 0]]) ** 2).sum(axis=1)
        )

    return prevent_filter_pushdown(squared("shape"))


def nearest_centres(shapes: DataFrame, centres: np.ndarray, count: int) -> Column:
    """For each of `shapes`, the row numbers of the `count` nearest centres, nearest first."""
    shared = shapes.sparkSession.sparkContext.broadcast(centres)

    @arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        return as_lists(
            find_nearest_rows(as_matrix(vectors), shared.value, count).astype(np.int32)
        )

    return nearest("shape")

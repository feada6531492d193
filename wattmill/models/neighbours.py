"""Approximate nearest-neighbour search over load shapes, avoiding an all-pairs comparison.

Uses an inverted-file (IVF) index (Jégou, Douze and Schmid, 2011). K-means partitions the shapes into
small cells of a fixed target size. Each meter is assigned to its nearest cell and probes its nearest
few. The probe count depends on the data, so it is calibrated: an exact search on a sample of meters
determines how many probes reach the target recall, and that count is used for all meters.
Nearby cells are grouped into districts, and a shape is shuffled once per district that it probes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    transform,
)

from wattmill.models.kernels import (
    as_matrix,
    find_nearest_in_cells,
    find_nearest_pairs,
    find_nearest_rows,
)
from wattmill.models.kmeans import nearest_centres, refine_centres, sample_shapes
from wattmill.operators.joins import join_lookup
from wattmill.schemas import METER_COL
from wattmill.sinks.scratch import materialize

_METERS_PER_CELL = 16
_CELLS_PER_DISTRICT = 128
# Caps the broadcast centres at 12 MB (48 doubles each). Beyond this limit, cells hold more meters.
_MAX_CELLS = 32_768
_CELL_PASSES = 3
_CALIBRATION_METERS = 256
# Approximate number of a district's candidates, and of its queries, that a task holds at a time.
_BLOCK_ROWS = 20_000

_PAIRS = "meterpoint_id string, neighbour_id string, distance double"


def find_nearest_meters(
    shapes: DataFrame, count: int, recall: float = 0.94
) -> DataFrame:
    """Return `count` neighbours per meter as `neighbour_id`, with their rank (`place`) and exact `distance`.

    `recall` is the target fraction of true nearest neighbours; 1 makes the search exhaustive.
    `shapes` is read several times, so it should be materialized.
    """
    # Index at most `count + 1` meters per identical shape: further duplicates cannot be any nearer.
    duplicate_rank = row_number().over(Window.partitionBy("shape").orderBy(METER_COL))
    indexed = materialize(
        shapes.withColumn("twin", duplicate_rank).filter(col("twin") <= count + 1),
        "indexed-shapes",
    )
    pairs = _pair_unindexed_duplicates(shapes, indexed, count)
    index_size = indexed.count()
    if index_size > 1:
        initial_centres = sample_shapes(
            indexed, min(index_size // _METERS_PER_CELL + 1, _MAX_CELLS), seed=0
        )
        centres = _sort_centres_spatially(
            refine_centres(indexed, as_matrix(initial_centres["shape"]), _CELL_PASSES)[
                0
            ]
        )
        num_probes = (
            len(centres)
            if recall >= 1
            else _estimate_probe_count(indexed, centres, count, recall)
        )
        with_cells = materialize(
            indexed.withColumn("cells", nearest_centres(indexed, centres, num_probes)),
            "cell-visits",
        )
        pairs = pairs.union(_search_cells(with_cells, count))
    return _select_top_k_neighbours(pairs, count).select(
        METER_COL, "neighbour_id", "place", "distance"
    )


def _pair_unindexed_duplicates(
    shapes: DataFrame, indexed: DataFrame, count: int
) -> DataFrame:
    duplicates = (
        indexed.groupBy("shape")
        .agg(collect_list(METER_COL).alias("twins"))
        .filter(size("twins") > count)
    )
    unindexed = join_lookup(shapes, duplicates, "shape").filter(
        ~array_contains("twins", col(METER_COL))
    )
    return unindexed.select(
        METER_COL, explode("twins").alias("neighbour_id"), lit(0.0).alias("distance")
    )


def _sort_centres_spatially(centres: np.ndarray) -> np.ndarray:
    """Order the centres by recursive bisection along their principal axis, splitting at district boundaries."""
    num_districts = -(-len(centres) // _CELLS_PER_DISTRICT)
    if num_districts == 1:
        return centres
    principal_axis = np.linalg.eigh(np.cov(centres.T))[1][:, -1]
    halves = np.split(
        centres[np.argsort(centres @ principal_axis, kind="stable")],
        [num_districts // 2 * _CELLS_PER_DISTRICT],
    )
    return np.concatenate([_sort_centres_spatially(half) for half in halves])


def _estimate_probe_count(
    indexed: DataFrame, centres: np.ndarray, count: int, recall: float
) -> int:
    """Estimate how many cells to probe to reach `recall`, and at least enough to contain `count` other meters."""
    min_probes = count + 1
    if len(centres) <= min_probes:
        return len(centres)
    sample = sample_shapes(indexed, _CALIBRATION_METERS, seed=1)

    def search_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_nearest_pairs(sample, batch, count + 1).to_batches()

    exact_pairs = _select_top_k_neighbours(
        indexed.select(METER_COL, "shape").mapInArrow(search_sample, _PAIRS), count
    )
    neighbour_shapes = exact_pairs.join(
        indexed.withColumnRenamed(METER_COL, "neighbour_id"), "neighbour_id"
    )
    neighbour_cells = neighbour_shapes.select(
        METER_COL, nearest_centres(indexed, centres, 1)[0]
    ).collect()
    probe_ranks = (
        find_nearest_rows(as_matrix(sample["shape"]), centres, len(centres)).argsort(
            axis=1
        )
        + 1
    )
    row_by_meter = {
        meter: row for row, meter in enumerate(sample[METER_COL].to_pylist())
    }
    required_probes = [
        probe_ranks[row_by_meter[meter], cell] for meter, cell in neighbour_cells
    ]
    return max(min_probes, int(np.quantile(required_probes, recall, method="higher")))


def _search_cells(placed: DataFrame, count: int) -> DataFrame:
    """Find each query meter's nearest candidates in its probed cells, separately for each district.

    Large districts are split into a grid of blocks. Candidates are hashed to a row and queries to a
    column, so every query-candidate pair shares a block and no task holds more than one block at a time.
    """
    districts = array_distinct(
        transform("cells", lambda cell: floor(cell / _CELLS_PER_DISTRICT))
    )
    queries = placed.select(
        METER_COL, "shape", "cells", posexplode(districts).alias("visit", "district")
    )
    grid_sizes = queries.groupBy("district").agg(
        greatest(ceil(count_if(col("visit") == 0) / _BLOCK_ROWS), lit(1)).alias("rows"),
        ceil(F.count("*") / _BLOCK_ROWS).alias("columns"),
    )

    def group_by_block(
        meters: DataFrame, cells: Column, hashed_axis: str, replicated_axis: str
    ):
        return (
            join_lookup(meters, grid_sizes, "district")
            .select(
                # Both sides of the cogroup come from one table; aliases avoid ambiguous column references.
                *[col(name).alias(name) for name in (METER_COL, "shape", "district")],
                cells.alias("cells"),
                pmod(F.hash(METER_COL), f"{hashed_axis}s").alias(hashed_axis),
                explode(sequence(lit(0), col(f"{replicated_axis}s") - 1)).alias(
                    replicated_axis
                ),
            )
            .groupBy("district", "row", "column")
        )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return find_nearest_in_cells(
            query_block, candidate_block.sort_by("meterpoint_id"), count + 1
        )

    probed_cells = F.filter(
        "cells", lambda cell: floor(cell / _CELLS_PER_DISTRICT) == col("district")
    )
    candidates = group_by_block(
        queries.filter("visit = 0"), F.slice("cells", 1, 1), "row", "column"
    )
    return (
        group_by_block(queries, probed_cells, "column", "row")
        .cogroup(candidates)
        .applyInArrow(search_block, _PAIRS)
    )


def _select_top_k_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(METER_COL).orderBy("distance", "neighbour_id")
    )
    non_self_pairs = pairs.filter(col(METER_COL) != col("neighbour_id"))
    return non_self_pairs.withColumn("place", rank).filter(col("place") <= count)

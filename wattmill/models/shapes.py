"""Compute daily load shapes and segment meters by shape similarity."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    map_values,
    struct,
    transform,
    transform_values,
)

from wattmill.functions.columns import prevent_filter_pushdown
from wattmill.functions.times import SLOTS_PER_DAY
from wattmill.functions.vectors import count_non_null, distance, mean_vector, vector_sum
from wattmill.models.kmeans import nearest_centres, refine_centres, init_centres
from wattmill.operators.readings import filter_plausible_values
from wattmill.schemas import METER_COL

log = logging.getLogger(__name__)

# Segments are about 0.1 apart, so a centre shift below this tolerance reassigns almost no meters.
_CONVERGENCE_TOLERANCE = 1e-4


def compute_load_shapes(sheets: DataFrame) -> DataFrame:
    """Compute each meter's `shape`: its mean plausible reading per half-hour slot, normalised to sum to 1.

    Meters with a missing slot or zero total consumption are excluded.
    """
    return (
        filter_plausible_values(sheets)
        .groupBy(METER_COL)
        .agg(mean_vector("slot_kwh").alias("means"))
        .withColumn("day_kwh", prevent_filter_pushdown(vector_sum("means")))
        .filter((count_non_null("means") == SLOTS_PER_DAY) & (col("day_kwh") > 0))
        .select(
            METER_COL,
            transform("means", lambda kwh: kwh / col("day_kwh")).alias("shape"),
        )
    )


def fit_segments(
    shapes: DataFrame, num_segments: int, max_passes: int = 100
) -> DataFrame:
    """Cluster the shapes into at most `num_segments` segments with k-means and add a `segment` column.

    `shapes` is read once per pass, so it should be materialized. If k-means has not converged after
    `max_passes`, the last assignments are used and a warning is logged.
    """
    if shapes.isEmpty():
        return shapes.withColumn("segment", lit(0))
    centres, converged = refine_centres(
        shapes, init_centres(shapes, num_segments), max_passes, _CONVERGENCE_TOLERANCE
    )
    if not converged:
        log.warning("The segments had not settled after %d passes.", max_passes)
    return shapes.withColumn("segment", nearest_centres(shapes, centres, 1)[0])


def segment_shapes(segmented: DataFrame) -> DataFrame:
    """Return the number of `meters` and the mean `shape` of each segment."""
    return segmented.groupBy("segment").agg(
        count("*").alias("meters"), mean_vector("shape").alias("shape")
    )


def distances_to_own_segment(segmented: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each meter's `segment` and its `distance` from that segment's centre."""
    assigned_centre = _mean_by_segment(centres)[col("segment")]
    return segmented.withColumn("mean", assigned_centre).select(
        METER_COL, "segment", distance("shape", "mean").alias("distance")
    )


def assign_segments(shapes: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign new meters to the `segment` with the nearest stored centre and add the `distance` to it."""

    def build_candidate(segment: Column, centre: Column) -> Column:
        return struct(
            distance("shape", centre).alias("distance"), segment.alias("segment")
        )

    return (
        shapes.withColumn("means", _mean_by_segment(centres))
        .withColumn(
            "nearest", array_min(map_values(transform_values("means", build_candidate)))
        )
        .select(METER_COL, "nearest.segment", "nearest.distance", "shape")
    )


def compute_shape_changes(
    earlier: DataFrame, later: DataFrame, centres: DataFrame
) -> DataFrame:
    """For meters with a shape in both periods, return each period's segment and the distance between the shapes."""
    before, after = (
        assign_segments(shapes, centres).alias(name)
        for name, shapes in (("earlier", earlier), ("later", later))
    )
    return before.join(after, METER_COL).select(
        METER_COL,
        col("earlier.segment").alias("earlier_segment"),
        col("later.segment").alias("later_segment"),
        distance("earlier.shape", "later.shape").alias("shape_change"),
    )


def _mean_by_segment(centres: DataFrame) -> Column:
    """Return a small map of segment to mean shape as a scalar subquery, avoiding a join on a low-cardinality key."""
    return centres.agg(
        map_from_entries(collect_list(struct("segment", "shape")))
    ).scalar()

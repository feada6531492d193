"""Jobs that train and apply models on meter readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattmill.models import (
    anomalies,
    meter_forecast,
    neighbours,
    region_forecast,
    shapes,
)
from wattmill.operators.consumption import compute_region_demand
from wattmill.operators.readings import build_plausible_profiles
from wattmill.operators.sheets import build_clean_day_blocks
from wattmill.sinks.lake import Lake
from wattmill.sinks.scratch import materialize
from wattmill.sources.tables import InputTables

HELD_OUT_FROM = date(2021, 1, 4)
HELD_OUT_TO = date(2021, 1, 10)


def similar_meters(
    spark: SparkSession, data_dir: str, *, count: int = 5, recall: float = 0.94
) -> DataFrame:
    """Find each meter's nearest neighbours by daily load shape, for peer comparison."""
    return neighbours.find_nearest_meters(
        _materialize_shapes(spark, data_dir), count, recall
    )


def load_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    max_passes: int = 100,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster meters by daily load shape, and store the centroids for assigning new meters to segments."""
    assignments = shapes.fit_segments(
        _materialize_shapes(spark, data_dir), segments, max_passes
    )
    centroid_table = Lake(spark, output_dir).segment_shapes
    centroid_table.overwrite(shapes.segment_shapes(assignments))
    return shapes.distances_to_own_segment(assignments, centroid_table.read())


def load_shape_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2020, 12, 28),
    segments: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each meter's load shape and segment before and from `since`, to detect new heating or charging loads.

    Uses the stored centroids. If the output directory has none, they are fitted on the earlier load shapes.
    """
    day_blocks = materialize(_load_day_blocks(spark, data_dir), "sheets")
    is_recent = col("date") >= lit(since)
    baseline_shapes = materialize(
        shapes.compute_load_shapes(day_blocks.filter(~is_recent)), "shapes"
    )
    centroid_table = Lake(spark, output_dir).segment_shapes
    if not centroid_table.exists():
        centroid_table.overwrite(
            shapes.segment_shapes(shapes.fit_segments(baseline_shapes, segments))
        )
    return shapes.compute_shape_changes(
        baseline_shapes,
        shapes.compute_load_shapes(day_blocks.filter(is_recent)),
        centroid_table.read(),
    )


def meter_day_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HELD_OUT_FROM,
    last_day: date = HELD_OUT_TO,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a day-ahead model on readings before `first_day`, store it, and score it on the holdout period."""
    profiles = _materialize_profiles(spark, data_dir)
    model_table = Lake(spark, output_dir).day_ahead_weights
    model_table.overwrite(meter_forecast.train(profiles, before=first_day))
    return meter_forecast.score_period(
        profiles, model_table.read(), first_day, last_day
    )


def meter_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = date(2021, 1, 11),
    max_silent_days: int = 28,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast half-hourly consumption on a day with no readings yet, for each recently reporting meter.

    Uses the stored model. If the output directory has none, one is trained on the readings before `day`.
    """
    profiles = _materialize_profiles(spark, data_dir)
    model_table = Lake(spark, output_dir).day_ahead_weights
    if not model_table.exists():
        model_table.overwrite(meter_forecast.train(profiles, before=day))
    return meter_forecast.forecast_day(
        profiles, model_table.read(), day, max_silent_days
    )


def region_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HELD_OUT_FROM,
    last_day: date = HELD_OUT_TO,
    half_life_days: float = 28.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit each region's demand curves on readings before `first_day`, store them, and forecast the holdout period."""
    tables = InputTables(spark, data_dir)
    demand = materialize(
        compute_region_demand(
            build_clean_day_blocks(tables.raw_readings()), tables.read("meterpoint")
        ),
        "demand",
    )
    curve_table = Lake(spark, output_dir).region_curves
    curve_table.overwrite(region_forecast.train(demand, first_day, half_life_days))
    return region_forecast.score_period(curve_table.read(), demand, first_day, last_day)


def anomalous_meter_days(
    spark: SparkSession, data_dir: str, *, min_score: float = 5.0
) -> DataFrame:
    """Fit a baseline per meter, and rank anomalous days that suggest a fault, tampering or a vacant property."""
    return anomalies.anomalous_days(_load_day_blocks(spark, data_dir), min_score)


def _load_day_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_day_blocks(InputTables(spark, data_dir).raw_readings())


def _materialize_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        shapes.compute_load_shapes(_load_day_blocks(spark, data_dir)), "shapes"
    )


def _materialize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        build_plausible_profiles(_load_day_blocks(spark, data_dir)), "profiles"
    )

"""Per-meter outlier detection and baselines, using statistics that are robust to faulty readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from wattmill.functions.columns import prevent_filter_pushdown
from wattmill.functions.energy import mean_kwh
from wattmill.functions.times import month_start, slot_start
from wattmill.functions.vectors import all_slots, sorted_array_median
from wattmill.operators.joins import join_lookup
from wattmill.operators.readings import build_day_profiles
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL

# The median absolute deviation of normally distributed values, in standard deviations.
MAD_PER_SIGMA = 0.6745

# A value that differs from nine equal values is exactly three standard deviations from the mean.
# This tolerance stops floating-point error from clipping it.
_ROUNDING_MARGIN = 1 + 1e-12


def find_slot_outliers(
    day_blocks: DataFrame, min_readings: int, max_score: float
) -> DataFrame:
    """Find readings whose absolute modified z-score, per meter and half-hour slot, exceeds `max_score`.

    Medians are exact. Each group has at most one value per day, however many rows the meter sends.
    Clean day blocks are already deduplicated, so a single shuffle by meter serves all steps.
    """
    sorted_values = sort_array(array_compact(flatten("months.values")))
    abs_deviations = sort_array(
        transform("ordered", lambda value: F.abs(value - col("median_kwh")))
    )
    z_score = try_divide(
        MAD_PER_SIGMA * (col(VALUE_COL) - col("median_kwh")), "mad_kwh"
    )
    return (
        _collect_slot_histories(build_day_profiles(day_blocks.repartition(METER_COL)))
        .withColumn("ordered", prevent_filter_pushdown(sorted_values))
        .filter(size("ordered") >= min_readings)
        .withColumn("median_kwh", sorted_array_median("ordered"))
        .withColumn("deviations", prevent_filter_pushdown(abs_deviations))
        .withColumn("mad_kwh", sorted_array_median("deviations"))
        .select(METER_COL, "slot", "median_kwh", "mad_kwh", inline("months"))
        .select("*", posexplode("values").alias("day", VALUE_COL))
        .filter(F.abs(z_score) > max_score)
        .withColumn(TIME_COL, slot_start(get("dates", "day"), col("slot")))
        .select(
            METER_COL,
            TIME_COL,
            VALUE_COL,
            "median_kwh",
            "mad_kwh",
            z_score.alias("score"),
        )
    )


def _collect_slot_histories(profiles: DataFrame) -> DataFrame:
    """Collect the history of each meter and `slot` into `months`, an array of (`dates`, `values`) structs.

    Profiles are transposed one month at a time, so no row holds a meter's full history. Each slot's values
    are projected before grouping, because the aggregation sorts its input and would otherwise sort each
    month 48 times.
    """
    slot_values = transform("days", lambda day: day["slot_kwh"][col("slot")])
    return (
        profiles.groupBy(METER_COL, month_start("date"))
        .agg(collect_list(struct("date", "slot_kwh")).alias("days"))
        .withColumn("dates", col("days.date"))
        .withColumn("slot", explode(all_slots()))
        .select(
            METER_COL,
            "slot",
            prevent_filter_pushdown(struct("dates", slot_values.alias("values"))).alias(
                "month"
            ),
        )
        .groupBy(METER_COL, "slot")
        .agg(collect_list("month").alias("months"))
    )


def compute_sigma_clipped_baseline(
    day_blocks: DataFrame, num_stddevs: float, max_iterations: int
) -> DataFrame:
    """Compute each meter's mean and standard deviation after iterative sigma clipping at `num_stddevs`.

    Retained values always lie between two bounds, so each iteration only updates one row of bounds per
    meter, and a meter's values can be spread over any number of tasks. `rounds` counts the iterations
    that dropped values. `day_blocks` is scanned once per iteration, so it should be materialized.
    """
    all_readings = day_blocks.withColumn(VALUE_COL, explode("slot_kwh")).filter(
        col(VALUE_COL).isNotNull()
    )
    stats = _compute_moments(all_readings, readings=count("*"), rounds=lit(0))
    for _ in range(max_iterations):
        readings_with_bounds = join_lookup(
            day_blocks, _narrow_clip_bounds(stats, num_stddevs), METER_COL
        ).withColumn(VALUE_COL, explode("slot_kwh"))
        inliers = readings_with_bounds.filter(
            col(VALUE_COL).between(col("low"), col("high"))
        )
        stats = _compute_moments(
            inliers, readings=F.max("readings"), rounds=F.max("rounds")
        )
    return stats.select(
        METER_COL, "readings", "kept", "rounds", "mean_kwh", "stddev_kwh"
    )


def _compute_moments(df: DataFrame, readings: Column, rounds: Column) -> DataFrame:
    all_equal = F.min(VALUE_COL) == F.max(VALUE_COL)
    return df.groupBy(METER_COL).agg(
        readings.alias("readings"),
        rounds.alias("rounds"),
        count("*").alias("kept"),
        F.min(VALUE_COL).alias("least"),
        F.max(VALUE_COL).alias("greatest"),
        when(all_equal, F.min(VALUE_COL))
        .otherwise(mean_kwh(VALUE_COL))
        .alias("mean_kwh"),
        when(all_equal, 0.0).otherwise(stddev_pop(VALUE_COL)).alias("stddev_kwh"),
    )


def _narrow_clip_bounds(stats: DataFrame, num_stddevs: float) -> DataFrame:
    max_deviation = col("stddev_kwh") * (num_stddevs * _ROUNDING_MARGIN)
    low = greatest("least", col("mean_kwh") - max_deviation)
    high = least("greatest", col("mean_kwh") + max_deviation)
    has_outliers = (low > col("least")) | (high < col("greatest"))
    rounds = col("rounds") + has_outliers.cast("int")
    return stats.select(
        METER_COL,
        "readings",
        rounds.alias("rounds"),
        low.alias("low"),
        high.alias("high"),
    )

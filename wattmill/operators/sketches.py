"""Approximate distinct counts and quantiles, using fixed-size sketches that merge across tasks and days."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from wattmill.functions.times import month_start, utc_date, week_start
from wattmill.operators.agreements import with_region
from wattmill.operators.joins import join_lookup
from wattmill.operators.raw_rows import get_valid_rows
from wattmill.operators.sheets import unpack_day_blocks
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL

# 2^14 registers: a standard error of 0.8% from a sketch of at most 16 KB.
_SKETCH_BITS = 14
# A quantile's rank error is at most 0.1% of its group's row count.
_QUANTILE_ACCURACY = 1000


def daily_meter_sketches(raw: DataFrame, weights: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the reporting meters per tariff name and day."""
    reporting_meters = (
        get_valid_rows(raw)
        .select(METER_COL, utc_date(TIME_COL).alias("date"))
        .distinct()
    )
    # Hash the id because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(METER_COL), _SKETCH_BITS)
    return (
        join_lookup(reporting_meters, weights, METER_COL)
        .groupBy("display_name", "date")
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_meters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct meters per tariff name at day, week and month grain by merging the daily sketches."""
    period_starts = {
        "day": col("date"),
        "week": week_start("date"),
        "month": month_start("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("display_name", "sketch", inline(array(*periods)))
        .groupBy("display_name", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("meterpoint_estimate"))
    )


def estimate_region_day_quantiles(
    day_blocks: DataFrame, meterpoint: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Count non-null readings and estimate the named `quantiles`, one column each, per region and day."""
    estimates = percentile_approx(
        VALUE_COL, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        unpack_day_blocks(with_region(day_blocks, meterpoint))
        .filter(col(VALUE_COL).isNotNull())
        .groupBy("region", "date")
        .agg(
            count("*").alias("readings"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )

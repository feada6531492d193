"""Settlement volumes per region and half hour, including estimates for non-reporting meters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from wattmill.functions.energy import mean_kwh, sum_kwh, sum_kwh_or_zero
from wattmill.functions.times import SLOTS_PER_DAY, slot_start
from wattmill.functions.vectors import null_vector, per_slot_array
from wattmill.operators.agreements import with_region
from wattmill.operators.joins import join_lookup
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL


def compute_settlement_volumes(
    profiles: DataFrame, supplied_days: DataFrame, meterpoint: DataFrame
) -> DataFrame:
    """Compute metered and estimated energy per region and half hour for the meter days in `supplied_days`.

    A missing reading is estimated as the mean of all meters at that time, scaled by the ratio of the meter's own
    readings to those means; a meter with no readings gets a factor of 1. `profiles` is the output of
    `build_plausible_profiles` for the period. It is read three times, so callers should materialize it.
    Meter data is joined at day grain, never per individual reading.
    """
    slot_means = (
        _explode_half_hours(profiles)
        .groupBy("date", "slot")
        .agg(mean_kwh(VALUE_COL).alias("mean"))
    )
    mean_curves = slot_means.groupBy("date").agg(
        per_slot_array("max(mean) FILTER (WHERE slot = {slot})").alias("curve")
    )
    scale_factors = (
        _explode_half_hours(join_lookup(profiles, mean_curves, "date"))
        .filter(col(VALUE_COL).isNotNull())
        .groupBy(METER_COL)
        .agg(
            try_divide(sum_kwh(VALUE_COL), F.sum(get("curve", "slot"))).alias("factor")
        )
    )
    meter_days = with_region(
        join_lookup(supplied_days, scale_factors, METER_COL, "left"), meterpoint
    )
    meter_days = meter_days.join(profiles, [METER_COL, "date"], "left")
    is_missing = col(VALUE_COL).isNull()
    return (
        _explode_half_hours(
            meter_days.withColumn(
                "slot_kwh", coalesce("slot_kwh", null_vector(SLOTS_PER_DAY))
            )
        )
        .groupBy("region", "date", "slot")
        .agg(
            count("*").alias("supplied_meters"),
            count_if(is_missing).alias("estimated_meters"),
            sum_kwh_or_zero(VALUE_COL).alias("metered_kwh"),
            F.sum(when(is_missing, coalesce("factor", lit(1.0)))).alias("factors"),
        )
        .join(slot_means, ["date", "slot"], "left")
        .withColumn("estimated_kwh", coalesce(col("factors") * col("mean"), lit(0.0)))
        .select(
            "region",
            slot_start("date", col("slot")).alias(TIME_COL),
            "supplied_meters",
            "estimated_meters",
            "metered_kwh",
            "estimated_kwh",
            (col("metered_kwh") + col("estimated_kwh")).alias("settled_kwh"),
        )
    )


def _explode_half_hours(profiles: DataFrame) -> DataFrame:
    return profiles.select("*", posexplode_outer("slot_kwh").alias("slot", VALUE_COL))

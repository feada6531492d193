"""Compute the inputs to bills and network charges, and find unbilled consumption."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    desc,
    min_by,
    struct,
    try_divide,
    when,
)

from wattmill.functions.energy import kwh_to_kw, mean_kwh, sum_kwh, sum_kwh_or_zero
from wattmill.functions.times import is_weekend, month_start
from wattmill.operators.attribution import join_agreement_in_force
from wattmill.operators.readings import meter_days, get_plausible_readings
from wattmill.operators.sheets import unpack_day_blocks
from wattmill.operators.spans import merge_spans
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL


@dataclass(frozen=True)
class PriceBands:
    """Time-of-use band boundaries in UTC hours. Night starts at midnight, and peak applies only on weekdays."""

    night_until: int = 7
    peak_from: int = 16
    peak_until: int = 19

    def __post_init__(self) -> None:
        if not 0 <= self.night_until <= self.peak_from <= self.peak_until <= 24:
            raise ValueError(
                "the night has to end before the peak, and the peak within the day"
            )

    def totals(self) -> list[Column]:
        """Return the `night_kwh`, `day_kwh` and `peak_kwh` aggregate expressions for unpacked readings."""
        hour = col("slot") / 2
        is_night = hour < self.night_until
        is_peak = (
            (hour >= self.peak_from) & (hour < self.peak_until) & ~is_weekend("date")
        )
        bands = {"night": is_night, "day": ~is_night & ~is_peak, "peak": is_peak}
        return [
            sum_kwh_or_zero(when(in_band, col(VALUE_COL))).alias(f"{band}_kwh")
            for band, in_band in bands.items()
        ]


def compute_time_of_use_totals(
    day_blocks: DataFrame, timeline: DataFrame, bands: PriceBands
) -> DataFrame:
    """Count readings and sum each price band per account and month. All readings count, so the bands sum to the total."""
    return (
        unpack_day_blocks(
            join_agreement_in_force(day_blocks, timeline).withColumn(
                "month_start", month_start("date")
            )
        )
        .groupBy("account_id", "month_start")
        .agg(count("*").alias("readings"), *bands.totals())
    )


def find_unbilled_periods(day_blocks: DataFrame, timeline: DataFrame) -> DataFrame:
    """Find each meter's runs of consecutive days that have readings but no agreement in force."""
    days = join_agreement_in_force(
        meter_days(unpack_day_blocks(day_blocks)), timeline, "left"
    ).filter(col("agreement_id").isNull())
    spans = days.withColumns({"span_start": col("date"), "span_end": col("date")})
    totals = [
        F.sum("readings").alias("readings"),
        sum_kwh("total_kwh").alias("total_kwh"),
    ]
    return merge_spans(spans, [METER_COL], reach=1, totals=totals).select(
        METER_COL,
        col("span_start").alias("first_date"),
        col("span_end").alias("last_date"),
        "readings",
        "total_kwh",
    )


def find_system_peaks(day_blocks: DataFrame, num_peaks: int) -> DataFrame:
    """Find the `num_peaks` half hours with the highest total demand, at most one per day. Ties go to the earliest."""
    return (
        get_plausible_readings(day_blocks)
        .groupBy("date", TIME_COL)
        .agg(F.round(sum_kwh(VALUE_COL), 3).alias("kwh"))
        .groupBy("date")
        .agg(
            min_by(TIME_COL, struct(-col("kwh"), TIME_COL)).alias(TIME_COL),
            F.max("kwh").alias("kwh"),
        )
        .orderBy(desc("kwh"), TIME_COL)
        .limit(num_peaks)
    )


def compute_coincident_demand(day_blocks: DataFrame, num_peaks: int) -> DataFrame:
    """Compute each meter's mean demand during the system peaks, its own peak demand, and their ratio.

    `day_blocks` is read twice, so it should be materialized.
    """
    peak_times = (
        find_system_peaks(day_blocks, num_peaks).agg(collect_list(TIME_COL)).scalar()
    )
    return (
        get_plausible_readings(day_blocks)
        .withColumn(
            "at_peak", when(array_contains(peak_times, col(TIME_COL)), col(VALUE_COL))
        )
        .groupBy(METER_COL)
        .agg(
            count("at_peak").alias("peaks_read"),
            kwh_to_kw(mean_kwh("at_peak")).alias("coincident_kw"),
            kwh_to_kw(F.max(VALUE_COL)).alias("own_peak_kw"),
        )
        .withColumn("coincidence_factor", try_divide("coincident_kw", "own_peak_kw"))
    )

"""Delivery quality metrics for meter readings: completeness, latency and excess volume."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
)

from wattmill.functions.energy import sum_kwh
from wattmill.functions.masks import holds, mask_position_range
from wattmill.functions.times import (
    HOUR_SECONDS,
    SLOTS_PER_DAY,
    add_hours,
    slot_start,
    utc_date,
)
from wattmill.operators.agreements import get_active_spans, is_active
from wattmill.operators.ordering import exact_percentiles
from wattmill.operators.raw_rows import split_by_grid, get_valid_rows
from wattmill.operators.readings import get_grid_readings, meter_days
from wattmill.operators.sheets import (
    DAY_BLOCK_KEY,
    combine_day_blocks,
    deduplicate_day_blocks,
    pack_day_blocks,
    pack_last_rows,
    resolve_slot_conflicts,
    unpack_day_blocks,
)
from wattmill.schemas import DELIVERY_ORDER, METER_COL, TIME_COL, VALUE_COL


def compute_daily_completeness(
    day_blocks: DataFrame, agreements: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count how many of the 48 expected values arrived per day in a period, for each meter with an active agreement."""
    expected = (
        get_active_spans(agreements, first_day, last_day)
        .select(
            METER_COL, explode(sequence("first_active", "last_active")).alias("date")
        )
        .distinct()
    )
    received = meter_days(get_grid_readings(day_blocks)).filter(
        col("date").between(first_day, last_day)
    )
    reading_count = coalesce("readings", lit(0))
    status = (
        when(reading_count == SLOTS_PER_DAY, "complete")
        .when(reading_count == 0, "missing")
        .otherwise("partial")
    )
    # Use a sort-merge join, since both sides have a row per meter and day.
    return expected.join(received.hint("merge"), [METER_COL, "date"], "left").select(
        METER_COL, "date", reading_count.alias("present"), status.alias("status")
    )


def find_silent_meters(
    raw: DataFrame, agreements: DataFrame, report_day: date, lookback_days: int
) -> DataFrame:
    """Find the meters active on `report_day` with no reading in the `lookback_days` up to and including it."""
    readings_to_date = get_valid_rows(raw).filter(utc_date(TIME_COL) <= lit(report_day))
    last_seen = readings_to_date.groupBy(METER_COL).agg(
        F.max(TIME_COL).alias("last_interval")
    )
    active_meters = (
        agreements.filter(is_active(report_day)).select(METER_COL).distinct()
    )
    return (
        active_meters.join(last_seen, METER_COL, "left")
        .withColumn("silent_days", datediff(lit(report_day), utc_date("last_interval")))
        .filter(col("silent_days").isNull() | (col("silent_days") >= lookback_days))
    )


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Return day blocks without values, where `slots` marks the readings that first arrived at `received_at`."""
    return resolve_slot_conflicts(
        pack_day_blocks(get_valid_rows(raw), ["received_at"]),
        ["received_at"],
        least_wins=True,
    )


def compute_delivery_latency(firsts: DataFrame, deadline_hours: float) -> DataFrame:
    """Compute exact percentiles of first-delivery latency and the number of late readings per reading date.

    `firsts` is the output of `first_deliveries`. It is read three times, so it should be materialized.
    """
    daily_stats = (
        _compute_delays(firsts)
        .groupBy("date")
        .agg(
            count("*").alias("readings"),
            count_if(col("delay") > deadline_hours * HOUR_SECONDS).alias(
                "late_readings"
            ),
            F.max("delay").alias("max_seconds"),
        )
    )
    percentiles = exact_percentiles(
        firsts,
        ["date"],
        "delay",
        {"p50_seconds": 50, "p95_seconds": 95},
        _compute_delays,
    )
    return daily_stats.join(percentiles, "date").select(
        "date", "readings", "late_readings", "p50_seconds", "p95_seconds", "max_seconds"
    )


def _compute_delays(firsts: DataFrame) -> DataFrame:
    interval_start = slot_start("date", col("slot"), col("offset"))
    readings = firsts.withColumn(
        "slot", explode_outer(mask_position_range("slots"))
    ).filter(holds("slots", "slot"))
    return readings.withColumn(
        "delay", unix_seconds("received_at") - unix_seconds(interval_start)
    )


def compute_restatements(raw: DataFrame, first_report_hours: float) -> DataFrame:
    """Compare each day's readings as of `first_report_hours` after the start of the day with the final readings."""
    on_grid, off_grid = split_by_grid(raw)
    before_cutoff = col("received_at") < add_hours(
        slot_start(utc_date(TIME_COL), 0), first_report_hours
    )
    return (
        _get_versions_on_grid(on_grid, before_cutoff)
        .unionByName(_get_versions_off_grid(off_grid, before_cutoff))
        .groupBy("date")
        .agg(
            count_if("was_known").alias("early_readings"),
            count("*").alias("final_readings"),
            count_if(
                col("was_known") & ~col("early_value").eqNullSafe(col(VALUE_COL))
            ).alias("corrected_readings"),
            sum_kwh("early_value").alias("early_kwh"),
            sum_kwh(VALUE_COL).alias("final_kwh"),
        )
    )


def _get_versions_on_grid(df: DataFrame, before_cutoff: Column) -> DataFrame:
    """Return each reading's `date` and final value, with `was_known` and `early_value` as of the cutoff."""

    def build_day_blocks(source_df: DataFrame) -> DataFrame:
        return combine_day_blocks(deduplicate_day_blocks(pack_last_rows(source_df)))

    early = build_day_blocks(df.filter(before_cutoff)).withColumnsRenamed(
        {"slots": "early_slots", "slot_kwh": "early_values"}
    )
    was_known = holds("early_slots", "slot")
    early_value = get("early_values", "slot")
    readings = unpack_day_blocks(
        build_day_blocks(df).join(early.hint("merge"), list(DAY_BLOCK_KEY), "left")
    )
    return readings.select(
        "date",
        VALUE_COL,
        was_known.alias("was_known"),
        early_value.alias("early_value"),
    )


def _get_versions_off_grid(df: DataFrame, before_cutoff: Column) -> DataFrame:
    """Like `_get_versions_on_grid`, but for rows with clock drift, which would each need their own day block."""
    delivery = struct(*DELIVERY_ORDER, VALUE_COL)
    early = F.max(when(before_cutoff, delivery))
    readings = df.groupBy(METER_COL, TIME_COL).agg(
        F.max(delivery)[VALUE_COL].alias(VALUE_COL),
        early.isNotNull().alias("was_known"),
        early[VALUE_COL].alias("early_value"),
    )
    return readings.select(
        utc_date(TIME_COL).alias("date"), VALUE_COL, "was_known", "early_value"
    )


def find_heavy_hitters(raw: DataFrame, min_percent: float) -> DataFrame:
    """Find the meters that sent at least `min_percent` of a day's rows.

    The counts are exact: each file holds one meter, so map-side aggregation leaves about one row
    per file and a sketch would save little. At most 100 / `min_percent` meters can reach the
    threshold, so only that many candidates per task and day are kept to compare with the daily total.
    """
    counts = (
        raw.filter(col(METER_COL).isNotNull())
        .groupBy(utc_date("received_at").alias("received_date"), METER_COL)
        .agg(count("*").alias("row_estimate"))
    )
    daily_totals = counts.groupBy("received_date").agg(
        F.sum("row_estimate").alias("day_rows")
    )
    rank = row_number().over(
        Window.partitionBy("received_date").orderBy(desc("row_estimate"), METER_COL)
    )
    return (
        counts.withColumn("place", rank)
        .filter(col("place") <= math.ceil(100 / min_percent))
        .join(daily_totals, "received_date")
        .filter(col("row_estimate") * 100 >= col("day_rows") * min_percent)
        .drop("place")
    )

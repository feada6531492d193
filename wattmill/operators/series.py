"""Time series operators on meter readings: run detection, gap detection and imputation.

These operators avoid sorting a meter's individual readings. They work on one row per meter and day,
which holds a 48-element array or a 48-bit mask.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    bit_count,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    get,
    inline,
    lead,
    lit,
    sequence,
    shiftleft,
    size,
    struct,
    timestamp_seconds,
    unix_date,
    weekday,
    when,
    zip_with,
)

from wattmill.functions.columns import prevent_filter_pushdown
from wattmill.functions.masks import holds, bitmask_agg, single_bit, clear_bits
from wattmill.functions.times import SLOT_SECONDS, SLOTS_PER_DAY, slot_start
from wattmill.functions.vectors import (
    all_slots,
    null_vector,
    count_non_null,
    mean_vector,
    vector_sum,
)
from wattmill.operators.readings import (
    build_day_profiles,
    get_grid_readings,
    build_plausible_profiles,
)
from wattmill.operators.spans import merge_spans
from wattmill.schemas import METER_COL, TIME_COL

_FIRST_AND_LAST_SLOT = 1 | 1 << (SLOTS_PER_DAY - 1)


def build_profiles_with_totals(day_blocks: DataFrame) -> DataFrame:
    """Build day profiles with their non-null value count (`present`) and daily total (`total_kwh`)."""
    total = when(array_max("slot_kwh").isNotNull(), vector_sum("slot_kwh"))
    return build_day_profiles(day_blocks).withColumns(
        {"present": count_non_null("slot_kwh"), "total_kwh": total}
    )


def find_reading_gaps(day_blocks: DataFrame) -> DataFrame:
    """Find runs of missing half hours between a meter's non-null readings."""
    runs = _find_half_hour_runs(
        get_grid_readings(day_blocks), [METER_COL], min_length=1
    )
    return runs.filter(col("previous_end").isNotNull()).select(
        METER_COL,
        _half_hour_to_timestamp(col("previous_end") + 1).alias("gap_start"),
        _half_hour_to_timestamp(col("span_start") - 1).alias("gap_end"),
        (col("span_start") - col("previous_end") - 1).alias("missing_intervals"),
    )


def find_stuck_runs(day_blocks: DataFrame, min_intervals: int) -> DataFrame:
    """Find runs of at least `min_intervals` consecutive half hours in which a meter reported the same value.

    Only the few readings that equal the next one are grouped into runs. This excludes the last
    reading of each run, so the run is extended by one interval afterwards.
    """
    if min_intervals < 2:
        raise ValueError("a run has at least two readings")
    repeated = _explode_slots(build_day_profiles(day_blocks, lookahead=1)).filter(
        _lead_slot_value(0) == _lead_slot_value(1)
    )
    runs = _find_half_hour_runs(
        repeated.withColumn("stuck_kwh", _lead_slot_value(0)),
        [METER_COL, "stuck_kwh"],
        min_intervals - 1,
    )
    return runs.select(
        METER_COL,
        _half_hour_to_timestamp(col("span_start")).alias("run_start"),
        _half_hour_to_timestamp(col("span_end") + 1).alias("run_end"),
        (col("length") + 1).alias("intervals"),
        "stuck_kwh",
    )


def interpolate_short_gaps(day_blocks: DataFrame, max_gap: int) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap` half hours between plausible readings."""
    gap_length = coalesce(
        *[
            when(_lead_slot_value(length + 1).isNotNull(), length)
            for length in range(max_gap + 1)
        ]
    )
    prev_kwh = _lead_slot_value(0)
    next_kwh = _lead_slot_value(col("gap_length") + 1)
    step = col("step")
    return (
        _explode_slots(build_plausible_profiles(day_blocks, lookahead=max_gap + 1))
        .filter(prev_kwh.isNotNull() & _lead_slot_value(1).isNull())
        .withColumn("gap_length", gap_length)
        .withColumn("step", explode(sequence(lit(1), "gap_length")))
        .select(
            METER_COL,
            slot_start("date", col("slot") + step).alias(TIME_COL),
            (prev_kwh + (next_kwh - prev_kwh) * step / (col("gap_length") + 1)).alias(
                "estimated_kwh"
            ),
            "gap_length",
        )
    )


def find_high_usage_windows(
    day_blocks: DataFrame, window_slots: int, limit_kwh: float
) -> DataFrame:
    """Find sliding windows of `window_slots` half hours in which a meter's plausible readings total over `limit_kwh`."""
    values = [_lead_slot_value(offset) for offset in range(window_slots)]
    window_kwh = sum(coalesce(value, lit(0.0)) for value in values)
    # Rounding is slow and adds at most half a watt-hour, so filter out most days and windows first.
    prefilter_kwh = limit_kwh - 0.001
    candidate_days = build_plausible_profiles(
        day_blocks, lookahead=window_slots - 1
    ).filter(array_max("slot_kwh") * window_slots > prefilter_kwh)
    return (
        _explode_slots(candidate_days)
        .filter(window_kwh > prefilter_kwh)
        .select(
            METER_COL,
            slot_start("date", col("slot")).alias("window_start"),
            F.round(window_kwh, 3).alias("window_kwh"),
            sum(value.isNotNull().cast("long") for value in values).alias("readings"),
        )
        .filter(col("window_kwh") > limit_kwh)
    )


def impute_meter_days(
    day_blocks: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return actual and imputed totals per meter and day in a period.

    A missing half hour is imputed as the mean of the meter's plausible readings for that weekday and time
    in the period. Output runs from the meter's first to its last day with a plausible reading. Each meter and
    weekday group collects at most one row per week of the period, regardless of input volume.
    """
    profiles = build_plausible_profiles(
        day_blocks.filter(col("date").between(first_day, last_day))
    )
    next_profile_date = lead("date").over(Window.partitionBy(METER_COL).orderBy("date"))
    dense_profiles = (
        profiles.withColumn("until", coalesce(date_sub(next_profile_date, 1), "date"))
        .withColumn("day", explode(sequence("date", "until")))
        .select(
            METER_COL,
            col("day").alias("date"),
            when(col("day") == col("date"), col("slot_kwh"))
            .otherwise(null_vector(SLOTS_PER_DAY))
            .alias("slot_kwh"),
        )
    )
    estimates = zip_with(
        "slot_kwh",
        "usual_kwh",
        lambda actual, estimate: when(actual.isNull(), estimate),
    )
    non_null_values = struct(
        array_compact("slot_kwh").alias("actual"),
        array_compact(estimates).alias("estimated"),
    )
    actual_count = size("found.actual").cast("long")
    estimated_count = size("found.estimated").cast("long")
    return (
        dense_profiles.groupBy(METER_COL, weekday("date"))
        .agg(
            collect_list(struct("date", "slot_kwh")).alias("days"),
            mean_vector("slot_kwh").alias("usual_kwh"),
        )
        .select(METER_COL, "usual_kwh", inline("days"))
        .withColumn("found", prevent_filter_pushdown(non_null_values))
        .select(
            METER_COL,
            "date",
            actual_count.alias("actual_intervals"),
            estimated_count.alias("estimated_intervals"),
            (SLOTS_PER_DAY - actual_count - estimated_count).alias(
                "unfilled_intervals"
            ),
            vector_sum("found.actual").alias("actual_kwh"),
            vector_sum("found.estimated").alias("estimated_kwh"),
        )
    )


def _find_half_hour_runs(
    half_hours: DataFrame, keys: Sequence[str], min_length: int
) -> DataFrame:
    """Find runs of consecutive (`date`, `slot`) values per key, as merged spans in half hours since the Unix epoch."""
    mask = col("mask")
    daily_masks = half_hours.groupBy(*keys, "date").agg(
        bitmask_agg("slot").alias("mask")
    )
    may_be_long_enough = (bit_count(mask) >= min_length) | (
        mask.bitwiseAND(_FIRST_AND_LAST_SLOT) != 0
    )
    run_starts = clear_bits(mask, shiftleft(mask, 1))
    # Adding a run's first bit carries through the run, which clears exactly the run's bits.
    run_bits = clear_bits(mask, mask + single_bit("slot"))
    start_half_hour = unix_date("date").cast("long") * SLOTS_PER_DAY + col("slot")
    intraday_runs = (
        _explode_slots(daily_masks.filter(may_be_long_enough))
        .filter(holds(run_starts, "slot"))
        .select(
            *keys,
            start_half_hour.alias("span_start"),
            (start_half_hour + bit_count(run_bits) - 1).alias("span_end"),
        )
    )
    return (
        merge_spans(intraday_runs, keys, reach=1)
        .withColumn("length", col("span_end") - col("span_start") + 1)
        .filter(col("length") >= min_length)
    )


def _explode_slots(days: DataFrame) -> DataFrame:
    return days.withColumn("slot", explode(all_slots()))


def _lead_slot_value(offset: Column | int) -> Column:
    return get("slot_kwh", col("slot") + offset)


def _half_hour_to_timestamp(half_hour: Column) -> Column:
    return timestamp_seconds(half_hour * SLOT_SECONDS)

"""Convert clean day blocks to individual readings, daily totals and daily profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from wattmill.functions.energy import is_plausible, sum_kwh
from wattmill.functions.masks import holds
from wattmill.functions.times import SLOTS_PER_DAY, utc_now
from wattmill.functions.vectors import null_vector, coalesce_vectors
from wattmill.operators.sheets import unpack_day_blocks
from wattmill.schemas import METER_COL, READINGS, VALUE_COL


def to_reading_rows(day_blocks: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per reading with its meter, timestamp, value and source file, followed by `extra_cols`."""
    return unpack_day_blocks(day_blocks).select(*READINGS.names, *extra_cols)


def stage_readings(
    day_blocks: DataFrame, ingestion_date: date | None = None
) -> DataFrame:
    """Return the readings with an `ingestion_date` column, which defaults to the current UTC date."""
    return to_reading_rows(
        day_blocks, lit(ingestion_date or utc_now().date()).alias("ingestion_date")
    )


def get_changed_readings(changes: DataFrame) -> DataFrame:
    """Unpack `get_day_block_changes` output into readings with `change_type` (insert or update) and `previous_kwh`."""
    change_type = when(holds("stored_slots", "slot"), "update").otherwise("insert")
    return to_reading_rows(
        changes,
        change_type.alias("change_type"),
        get("stored_kwh", "slot").alias("previous_kwh"),
    )


def get_grid_readings(day_blocks: DataFrame) -> DataFrame:
    """Return unpacked readings on the half-hour grid with non-null values, plausible or not."""
    return unpack_day_blocks(_filter_on_grid(day_blocks)).filter(
        col(VALUE_COL).isNotNull()
    )


def get_plausible_readings(day_blocks: DataFrame) -> DataFrame:
    """Return unpacked readings on the half-hour grid with values in the plausible range."""
    return unpack_day_blocks(_filter_on_grid(day_blocks)).filter(
        is_plausible(VALUE_COL)
    )


def meter_days(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate unpacked readings by meter and date into a `readings` count, `total_kwh`, `max_kwh` and `extra_aggs`.

    Each day block's readings are aggregated map-side as they are unpacked, so only the totals are shuffled.
    """
    return readings.groupBy(METER_COL, "date").agg(
        count("*").alias("readings"),
        sum_kwh(VALUE_COL).alias("total_kwh"),
        F.max(VALUE_COL).alias("max_kwh"),
        *extra_aggs,
    )


def build_day_profiles(day_blocks: DataFrame, lookahead: int = 0) -> DataFrame:
    """Build `slot_kwh`, an array of nullable half-hourly values, for each meter and date with an on-grid reading.

    `lookahead` extends each profile that many slots into the next day, so patterns spanning midnight
    fit in one row. In that case, the day before each day with readings also gets a profile.
    """
    if not 0 <= lookahead <= SLOTS_PER_DAY:
        raise ValueError("a profile can look ahead by at most a day")

    def build_partial_profile(day: Column, *arrays: Column) -> Column:
        return struct(day.alias("date"), concat(*arrays).alias("slot_kwh"))

    partial_profiles = _filter_on_grid(day_blocks)
    if lookahead:
        current_day_profile = build_partial_profile(
            col("date"), col("slot_kwh"), null_vector(lookahead)
        )
        previous_day_profile = build_partial_profile(
            date_sub("date", 1),
            null_vector(SLOTS_PER_DAY),
            F.slice("slot_kwh", 1, lookahead),
        )
        partial_profiles = partial_profiles.select(
            METER_COL, inline(array(current_day_profile, previous_day_profile))
        )
    return partial_profiles.groupBy(METER_COL, "date").agg(
        coalesce_vectors(collect_list("slot_kwh")).alias("slot_kwh")
    )


def build_plausible_profiles(day_blocks: DataFrame, lookahead: int = 0) -> DataFrame:
    """Build day profiles with implausible values set to null, dropping profiles that are entirely null."""
    return build_day_profiles(filter_plausible_values(day_blocks), lookahead).filter(
        array_max("slot_kwh").isNotNull()
    )


def filter_plausible_values(day_blocks: DataFrame) -> DataFrame:
    """Return on-grid day blocks with implausible values set to null, dropping the now stale `slots` bitmask."""
    all_plausible = is_plausible(array_min("slot_kwh")) & is_plausible(
        array_max("slot_kwh")
    )
    plausible_values = transform(
        "slot_kwh", lambda value: when(is_plausible(value), value)
    )
    slot_values = when(all_plausible, col("slot_kwh")).otherwise(plausible_values)
    return _filter_on_grid(day_blocks).withColumn("slot_kwh", slot_values).drop("slots")


def _filter_on_grid(day_blocks: DataFrame) -> DataFrame:
    return day_blocks.filter(col("offset") == 0)

"""Timestamp parsing and filtering for raw rows, before deduplication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, ltrim

from wattmill.functions.columns import prevent_filter_pushdown
from wattmill.functions.times import parse_time, is_slot_aligned_text
from wattmill.schemas import METER_COL, TIME_COL


def parse_rows(raw: DataFrame) -> DataFrame:
    """Parse each row's timestamp, using null if it is invalid. Keep the original string as `time_text`."""
    return raw.withColumnRenamed(TIME_COL, "time_text").withColumn(
        TIME_COL, prevent_filter_pushdown(parse_time("time_text"))
    )


def has_key() -> Column:
    """Check whether a parsed row has both a meter ID and a valid timestamp."""
    return col(METER_COL).isNotNull() & col(TIME_COL).isNotNull()


def get_valid_rows(raw: DataFrame) -> DataFrame:
    """Return parsed rows that have a meter ID and a valid timestamp, including duplicates."""
    return parse_rows(raw).filter(has_key()).drop("time_text")


def split_by_grid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid rows into those on the half-hour grid, which are worth packing into day blocks, and the rest."""
    is_on_grid = is_slot_aligned_text(TIME_COL)
    return get_valid_rows(raw.filter(is_on_grid)), get_valid_rows(
        raw.filter(~is_on_grid)
    )


def filter_date_range(
    raw: DataFrame, first_day: date, last_day: date = date.max
) -> DataFrame:
    """Filter raw rows to an inclusive date range. Rows with invalid timestamps may also pass.

    Valid timestamp strings sort chronologically, so the bounds are pushed down to the Parquet scan to skip whole
    row groups. Only timestamps with leading spaces, which sort first, have to be checked row by row.
    """
    time_text = col(TIME_COL)
    lower_bound = first_day.isoformat()
    upper_bound = f"{last_day.isoformat()}~"
    return raw.filter(
        (time_text.between(lower_bound, upper_bound) | time_text.startswith(" "))
        & ltrim(time_text).between(lower_bound, upper_bound)
    )

"""Merging of overlapping or adjacent time spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    nullif,
    unix_date,
    when,
)

from wattmill.functions.columns import ColumnOrName

_OPEN_END = 2**31 - 1


def day_number(date_col: ColumnOrName) -> Column:
    """Convert a date to epoch days for use as a span bound. Null means open-ended and sorts after every date."""
    return coalesce(unix_date(date_col), lit(_OPEN_END))


def day_number_to_date(epoch_day: ColumnOrName) -> Column:
    """Convert a `day_number` back to a date, or to null if it is open-ended."""
    return date_from_unix_date(nullif(epoch_day, lit(_OPEN_END)))


def merge_spans(
    spans: DataFrame, keys: Sequence[str], reach: int = 0, totals: Sequence[Column] = ()
) -> DataFrame:
    """Per key, merge every span that starts at most `reach` after the end of earlier ones (gaps and islands).

    `span_start` and `span_end` must be non-null integers or dates. The result has both columns, plus
    `previous_end` (the end of the key's previous merged span) and the `totals` aggregates over the merged rows.

    All spans for a key are sorted in one task. Callers pre-aggregate them by day or week, so the
    span count is bounded by the date range rather than the input row count.
    """
    span_window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    max_previous_end = F.max("span_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = col("covered_to").isNull() | (
        col("span_start") > col("covered_to") + reach
    )
    merged_start = F.max(when(is_new_span, col("span_start"))).over(
        span_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("covered_to", max_previous_end)
        .withColumn("merged_start", merged_start)
        .groupBy(*keys, "merged_start")
        .agg(
            F.max("span_end").alias("span_end"),
            F.max(when(is_new_span, col("covered_to"))).alias("previous_end"),
            *totals,
        )
        .withColumnRenamed("merged_start", "span_start")
    )

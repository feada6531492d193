"""Ranking, percentile and lag operations for groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from wattmill.operators.joins import join_lookup


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    band: Column,
    needed: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Add `position`, the exact 1-based row number within each group, and `group_size`.

    `band` splits each group into ranges and must be non-decreasing in the sort order. Row counts
    give each band its starting offset, so bands can be sorted independently. A band is pruned if
    `needed(position, group_size)` is false for its first position.
    """
    # Use a struct as the join key: unlike separate columns, it still matches when a key is null.
    banded_rows = df.withColumn("_band", struct(*keys, band.alias("_number")))
    group_window = Window.partitionBy(col("_band").withField("_number", lit(0)))
    band_offsets = _with_cumulative_counts(
        banded_rows.groupBy("_band").count(), group_window, "_band._number"
    ).drop("count")
    if needed:
        band_offsets = band_offsets.filter(
            needed(col("_before") + 1, col("group_size"))
        )
    band_window = Window.partitionBy("_band").orderBy(*order_by)
    return (
        join_lookup(banded_rows, band_offsets, "_band")
        .withColumn("position", col("_before") + row_number().over(band_window))
        .drop("_band", "_before")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, with one column per entry in `percentiles`.

    `value_col` must hold integers. The first pass counts rows in bands of 1,024 consecutive values;
    the second counts individual values only in bands containing a target rank. If a row represents
    multiple values, `expand` explodes it into one row per value. It is applied just before
    aggregation, so the exploded rows are never shuffled.
    """
    band = shiftright(value_col, 10)
    band_counts = expand(df).groupBy(*keys, band.alias("_band")).count()
    target_ranks = (
        _with_cumulative_counts(band_counts, Window.partitionBy(*keys), "_band")
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("_place", expr("(group_size * _percent + 99) div 100 - _before"))
        .filter(col("_place").between(1, col("count")))
        .select(struct(*keys).alias("_group"), "_band", "_percent", "_place")
    )
    value_counts = (
        expand(
            join_lookup(df.withColumn("_group", struct(*keys)), target_ranks, "_group")
        )
        .filter(band == col("_band"))
        .groupBy(*keys, "_percent", "_place", value_col)
        .count()
    )
    return (
        _with_cumulative_counts(
            value_counts, Window.partitionBy(*keys, "_percent"), value_col
        )
        .filter(col("_before") < col("_place"))
        .groupBy(*keys)
        .agg(
            *[
                F.max(when(col("_percent") == percent, col(value_col))).alias(name)
                for name, percent in percentiles.items()
            ]
        )
    )


def _with_cumulative_counts(
    counts: DataFrame, group_window: WindowSpec, order_col: str
) -> DataFrame:
    """Add the exclusive running total of `count` per group as `_before`, and the group total as `group_size`."""
    preceding_count = F.sum("count").over(group_window.orderBy(order_col)) - col(
        "count"
    )
    return counts.withColumns(
        {"_before": preceding_count, "group_size": F.sum("count").over(group_window)}
    )


def pair_adjacent_items(
    df: DataFrame, key: str, item: Column, bands: Sequence[Column]
) -> DataFrame:
    """Pair consecutive items per key as `earlier` and `later`, like `lag` but with hot keys split across tasks.

    `item` is a struct that defines the sort order. `bands` split that order into ranges, from coarsest
    to finest. Items are paired within the finest bands first. Only the first and last item of each band
    are passed to the next coarser level, where they are paired across band boundaries.
    """
    band_cols = [f"_band{level}" for level in range(len(bands))]
    ranges = df.select(key, *bands, item, item).toDF(key, *band_cols, "first", "last")
    pairs = []
    for depth in reversed(range(len(bands) + 1)):
        group_cols = [key, *band_cols[:depth]]
        previous_item = lag("last").over(
            Window.partitionBy(*group_cols).orderBy("first")
        )
        pairs.append(
            ranges.select(
                key, previous_item.alias("earlier"), col("first").alias("later")
            )
        )
        ranges = ranges.groupBy(*group_cols).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return reduce(lambda left, right: left.union(right), pairs).filter(
        col("earlier").isNotNull()
    )

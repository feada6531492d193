"""Joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from wattmill.functions.columns import prevent_filter_pushdown

_ROWS_PER_PART = 256


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join `facts`, which may have skewed keys, to an aggregated lookup with few rows per key.

    Lookups such as meter regions grow with the data, so no broadcast hint is used. Adaptive query
    execution (AQE) measures the lookup and broadcasts it if it is small. Otherwise it splits the
    skewed partitions of `facts` across tasks, but only if both sides come directly from a shuffle,
    which an aggregate on the join key does not. The rebalance hint adds that shuffle to the lookup.
    """
    if how != "inner":
        return facts.join(lookup.hint("rebalance"), on, how)
    # Readings take two or three bytes each in Parquet, so file size estimates would lead Spark to broadcast
    # millions of them. Use a left join and filter, since Spark never broadcasts the left side of a left join.
    joined = join_lookup(facts, lookup.withColumn("_found", lit(True)), on, "left")
    return (
        joined.withColumn("_found", prevent_filter_pushdown(col("_found")))
        .filter("_found")
        .drop("_found")
    )


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    key: str,
    condition: Column | None = None,
    *,
    rarely_crowded: bool = False,
) -> DataFrame:
    """Perform a salted inner join on a key that may be skewed on both sides.

    AQE detects skew from a join's input size, so it cannot see the fan-out of a hot key. Each key's
    `right` rows are therefore hashed into salt buckets of a few hundred rows, and `left` rows are
    replicated once per bucket, so only keys with several buckets are copied. `condition` is evaluated
    inside the join, so pairs that fail it are compared but never materialized.

    Set `rarely_crowded` when few keys are hot. Only keys with several buckets are then looked up, so AQE
    can broadcast or eliminate that lookup instead of shuffling both sides for it. Unmatched `left` rows
    are then dropped by the join itself rather than before it.
    """
    bucket_counts = right.groupBy(key).agg(
        ceil(count("*") / _ROWS_PER_PART).alias("_parts")
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        if not rarely_crowded:
            return join_lookup(df, bucket_counts, key)
        hot_keys = bucket_counts.filter(col("_parts") > 1)
        return join_lookup(df, hot_keys, key, "left").withColumn(
            "_parts", coalesce("_parts", lit(1))
        )

    salted_right = with_bucket_count(right).withColumn(
        "_part", pmod(F.hash(*right.columns), "_parts") + 1
    )
    replicated_left = with_bucket_count(left).withColumn(
        "_part", explode(sequence(lit(1), "_parts"))
    )
    join_keys = [key, "_parts", "_part"]
    if condition is None:
        return join_lookup(replicated_left, salted_right, join_keys).drop(
            "_parts", "_part"
        )
    return (
        replicated_left.join(salted_right.hint("merge"), join_keys)
        .filter(condition)
        .drop("_parts", "_part")
    )

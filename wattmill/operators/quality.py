"""Data quality checks on raw rows: validation failures, conflicting duplicates and file lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from wattmill.functions.columns import prevent_filter_pushdown, first_matching_reason
from wattmill.functions.energy import MAX_PLAUSIBLE_KWH, is_plausible, sum_kwh
from wattmill.functions.masks import holds, bitmask_agg
from wattmill.functions.times import SLOT_SECONDS, on_grid, utc_date
from wattmill.operators.deliveries import first_deliveries
from wattmill.operators.joins import join_lookup
from wattmill.operators.raw_rows import has_key, parse_rows, get_valid_rows
from wattmill.operators.sheets import build_clean_day_blocks, unpack_day_blocks
from wattmill.schemas import DELIVERY_ORDER, METER_COL, READING_KEY, TIME_COL, VALUE_COL

_SLOTS_PER_BUCKET = 16


def failed_rows(raw: DataFrame) -> DataFrame:
    """Return the distinct raw rows that fail validation, with their original values and the first failure `reason`.

    `rejected` rows lack a meter ID or valid timestamp and are excluded from staging; the rest are warnings.
    """
    value = col(VALUE_COL)
    reason = first_matching_reason(
        {
            "null_meter": col(METER_COL).isNull(),
            "null_time": col("time_text").isNull(),
            "bad_time": col(TIME_COL).isNull(),
            "future_time": col(TIME_COL) > col("received_at"),
            "off_grid": ~on_grid(TIME_COL),
            "null_value": value.isNull(),
            "negative_value": value < 0,
            "huge_value": value > MAX_PLAUSIBLE_KWH,
        }
    )
    return (
        parse_rows(raw)
        .withColumns({"reason": reason, "rejected": ~has_key()})
        .filter(col("reason").isNotNull())
        .select(
            *DELIVERY_ORDER,
            METER_COL,
            col("time_text").alias(TIME_COL),
            VALUE_COL,
            "reason",
            "rejected",
        )
        .distinct()
    )


def compute_daily_quality(raw: DataFrame) -> DataFrame:
    """Count null, malformed, out-of-range and duplicate rows per delivery date."""
    received_date = utc_date("received_at").alias("received_date")
    count_conditions = {
        "null_meters": col(METER_COL).isNull(),
        "bad_times": col(TIME_COL).isNull(),
        "off_grid": ~on_grid(TIME_COL),
        "null_values": col(VALUE_COL).isNull(),
        "out_of_range": ~is_plausible(VALUE_COL),
    }
    daily_counts = (
        parse_rows(raw)
        .groupBy(received_date)
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("files"),
            count_if(has_key()).alias("valid"),
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )
    new_key_counts = (
        first_deliveries(raw)
        .groupBy(received_date)
        .agg(F.sum(bit_count("slots")).alias("new_keys"))
    )
    duplicate_count = col("valid") - coalesce("new_keys", lit(0))
    return daily_counts.join(new_key_counts, "received_date", "left").select(
        "received_date",
        "row_count",
        "files",
        *count_conditions,
        duplicate_count.alias("repeats"),
    )


def find_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Find (meter, timestamp) keys delivered with different values, and the value kept by deduplication.

    Conflicts are rare, so a cheap aggregation finds candidate slots and distinct counts are computed only
    for their rows. A hash join selects those rows, so the remaining rows are never sorted.
    """
    # Treat null as a distinct value. Infinity is a safe sentinel because no real value is infinite.
    comparable_value = coalesce(VALUE_COL, lit(float("inf")))
    epoch_slot = floor(unix_seconds(TIME_COL) / SLOT_SECONDS)
    slot_index = pmod(epoch_slot, _SLOTS_PER_BUCKET).cast("int")
    bucket = floor(epoch_slot / _SLOTS_PER_BUCKET).alias("stretch")
    valid_rows = get_valid_rows(raw).select(
        *READING_KEY, *DELIVERY_ORDER, VALUE_COL, bucket
    )
    conflict_masks = _find_conflicting_slots(
        valid_rows.select(
            METER_COL,
            "stretch",
            slot_index.alias("place"),
            comparable_value.alias(VALUE_COL),
        )
    )
    rows_with_masks = join_lookup(
        valid_rows, conflict_masks.hint("shuffle_hash"), [METER_COL, "stretch"], "left"
    )
    candidates = rows_with_masks.filter(
        holds(coalesce("mixed", lit(0)), slot_index)
    ).drop("stretch", "mixed")
    return _summarise_versions(candidates).filter("distinct_values > 1")


def _summarise_versions(df: DataFrame) -> DataFrame:
    """Return distinct row, file and value counts, the value range, and the latest value and file per reading key.

    Files are counted by flagging each file's first row for a key, which avoids a distinct count.
    """
    partition_cols = [TIME_COL, METER_COL, "source_file"]
    return (
        df.repartition(*partition_cols)
        .distinct()
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy(*partition_cols).orderBy("row_pos"))
            == 1,
        )
        .groupBy(TIME_COL, METER_COL, VALUE_COL)
        .agg(
            count("*").alias("copies"),
            count_if("is_first").alias("files"),
            F.max(struct(*DELIVERY_ORDER, VALUE_COL)).alias("last"),
        )
        .groupBy(*READING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("files").alias("files"),
            count("*").alias("distinct_values"),
            F.min(VALUE_COL).alias("min_kwh"),
            F.max(VALUE_COL).alias("max_kwh"),
            F.max("last")[VALUE_COL].alias("kept_kwh"),
            F.max("last")["source_file"].alias("kept_file"),
        )
    )


def _find_conflicting_slots(df: DataFrame) -> DataFrame:
    """Return `mixed`, a bitmask of slots with conflicting values, for each meter and time bucket that has any.

    All slots in a bucket (`stretch`) are aggregated in one group, indexed by `place`. Off-grid timestamps map to
    their enclosing slot, so neither clock drift nor row order within a file increases the number of groups.
    """
    df = df.withColumn("place", prevent_filter_pushdown(col("place")))
    bit_exprs = [
        f"if(min({VALUE_COL}) FILTER (WHERE place = {slot_index}) < max({VALUE_COL}) FILTER (WHERE place = {slot_index}), {2**slot_index}, 0)"
        for slot_index in range(_SLOTS_PER_BUCKET)
    ]
    return (
        df.groupBy(METER_COL, "stretch")
        .agg(expr(" | ".join(bit_exprs)).alias("mixed"))
        .filter("mixed != 0")
    )


def count_distinct_rows(raw: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count distinct row positions as `row_count`, grouped by `source_file` and the `by` columns.

    Positions are consecutive, so packing 64 into each bitmask shuffles 1/64 as much data as
    `count_distinct`. The bitmasks also spread a very large file over many tasks.
    """
    positions = raw.select("source_file", *by, "row_pos")
    keys = positions.columns[:-1]
    return (
        positions.groupBy(*keys, shiftright("row_pos", 6))
        .agg(bitmask_agg(col("row_pos").bitwiseAND(63)).alias("mask"))
        .groupBy(*keys)
        .agg(F.sum(bit_count("mask")).alias("row_count"))
    )


def compute_file_lineage(raw: DataFrame) -> DataFrame:
    """Count the invalid, superseded and retained rows and the distinct meters in each file."""
    delivered_stats = (
        count_distinct_rows(parse_rows(raw), by=[METER_COL, has_key().alias("valid")])
        .groupBy("source_file")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(col("valid"), 0).otherwise(col("row_count"))).alias(
                "invalid_rows"
            ),
            count_distinct(METER_COL).alias("meterpoint_count"),
        )
    )
    retained_stats = (
        unpack_day_blocks(build_clean_day_blocks(raw))
        .groupBy("source_file")
        .agg(
            count("*").alias("winners"),
            sum_kwh(VALUE_COL).alias("kept_kwh"),
            F.min(TIME_COL).alias("first_interval"),
            F.max(TIME_COL).alias("last_interval"),
        )
    )
    retained_count = coalesce("winners", lit(0))
    return delivered_stats.join(retained_stats, "source_file", "left").select(
        "source_file",
        "row_count",
        "invalid_rows",
        (col("row_count") - col("invalid_rows") - retained_count).alias(
            "superseded_rows"
        ),
        retained_count.alias("kept_rows"),
        "kept_kwh",
        "meterpoint_count",
        "first_interval",
        "last_interval",
    )

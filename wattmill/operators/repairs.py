"""Detect upstream errors that can be fixed at the source: duplicate files and misspelt meter IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    coalesce,
    col,
    isnull,
    lit,
    lower,
    pmod,
    struct,
    trim,
    xxhash64,
)

from wattmill.functions.masks import clear_bits
from wattmill.functions.times import SLOTS_PER_DAY
from wattmill.functions.vectors import count_non_null, per_slot_array
from wattmill.operators.joins import join_lookup
from wattmill.operators.raw_rows import get_valid_rows
from wattmill.operators.sheets import pack_day_blocks
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL
from wattmill.sinks.scratch import materialize


def find_duplicate_files(raw: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file row for row, reporting the earliest as `original_file`.

    Files are grouped by content fingerprint instead of compared pairwise, so the cost grows
    linearly with the number of copies.
    """
    fingerprints = materialize(_fingerprint_files(raw), "fingerprints")
    originals = fingerprints.groupBy("content").agg(
        F.min(struct("received_at", "source_file")).alias("original")
    )
    return (
        join_lookup(fingerprints, originals, "content")
        .filter(col("source_file") != col("original.source_file"))
        .select(
            "source_file",
            "received_at",
            "content.row_count",
            col("original.source_file").alias("original_file"),
            col("original.received_at").alias("original_received_at"),
        )
    )


def _fingerprint_files(raw: DataFrame) -> DataFrame:
    """Compute each file's `content` fingerprint: a 64-bit hash of its rows, the row count and the minimum meter hash.

    Rows are indexed by position in blocks of 48, which deduplicates rows that were loaded twice.
    Including the meter hash means the content hash only has to be unique among that meter's files.
    """
    hashed_rows = raw.withColumns(
        {
            "slot": pmod("row_pos", SLOTS_PER_DAY),
            "row_hash": _hash_with_nulls(TIME_COL, VALUE_COL, METER_COL),
        }
    )
    min_received_at = F.min("received_at").alias("received_at")
    min_meter_hash = F.min("meter_hash").alias("meter_hash")
    fingerprint = struct(
        bit_xor(xxhash64("row_hashes")).alias("hash"),
        F.sum(count_non_null("row_hashes")).alias("row_count"),
        min_meter_hash,
    )
    return (
        hashed_rows.withColumn("meter_hash", xxhash64(METER_COL))
        .groupBy("source_file", col("row_pos") - col("slot"))
        .agg(
            per_slot_array("max(row_hash) FILTER (WHERE slot = {slot})").alias(
                "row_hashes"
            ),
            min_received_at,
            min_meter_hash,
        )
        .groupBy("source_file")
        .agg(min_received_at, fingerprint.alias("content"))
    )


def _hash_with_nulls(*cols: str) -> Column:
    """Hash the row position and `cols`, including a null flag per column because Spark's hash skips nulls."""
    return xxhash64("row_pos", *cols, *map(isnull, cols))


def suggest_meter_id_repairs(raw: DataFrame, meterpoint: DataFrame) -> DataFrame:
    """Find unregistered meter IDs that match exactly one `registered_id` after trimming and lowercasing.

    `readings` counts each ID's readings; `recoverable` counts those at timestamps the registered meter is missing.
    """
    day_blocks = materialize(pack_day_blocks(get_valid_rows(raw), []), "reported-slots")
    normalised_id = lower(trim(METER_COL)).alias("plain_id")
    unambiguous_ids = (
        meterpoint.groupBy(normalised_id)
        .agg(F.min(METER_COL).alias("registered_id"), F.max(METER_COL).alias("last_id"))
        .filter(col("registered_id") == col("last_id"))
    )
    misspelt_blocks = join_lookup(
        day_blocks.select("*", normalised_id), unambiguous_ids, "plain_id"
    ).filter(col(METER_COL) != col("registered_id"))
    existing_blocks = day_blocks.withColumnsRenamed(
        {METER_COL: "registered_id", "slots": "known_slots"}
    )
    recoverable_slots = clear_bits("slots", coalesce("known_slots", lit(0)))
    return (
        misspelt_blocks.join(
            existing_blocks.hint("merge"), ["registered_id", "date", "offset"], "left"
        )
        .groupBy(METER_COL, "registered_id")
        .agg(
            F.sum(bit_count("slots")).alias("readings"),
            F.sum(bit_count(recoverable_slots)).alias("recoverable"),
        )
    )

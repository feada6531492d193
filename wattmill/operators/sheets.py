"""Day blocks: the packed format in which readings are deduplicated, shuffled, joined and stored.

A day block is a row holding one source file's readings for one meter and day:

    meterpoint_id, date   the meter and the UTC date
    offset                seconds past the half hour for its timestamps; 0 means on-grid
    source_file           the file the readings came from
    first_pos             the actual or implied row position of slot 0 in that file; null if not tracked
    slots                 a bitmask of the half hours that have a reading
    slot_kwh              48 values, null where the reading is missing or null

Tasks pack their rows into day blocks before any shuffle. A shuffle or join then moves about a
fortieth of the rows, and carries the meter id and file name once per day instead of once per reading.
Clean blocks are deduplicated: each reading appears in only one. Unpack them as late as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    asc,
    bit_count,
    bit_or,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    posexplode_outer,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

from wattmill.functions.masks import holds, bitmask_agg, first_seen_bits, single_bit
from wattmill.functions.times import (
    SLOT_SECONDS,
    SLOTS_PER_DAY,
    slot_index,
    slot_start,
    utc_date,
)
from wattmill.functions.vectors import null_vector, coalesce_vectors, per_slot_array
from wattmill.operators.raw_rows import split_by_grid
from wattmill.schemas import (
    DELIVERY_ORDER,
    METER_COL,
    DAILY_ARRAYS,
    TIME_COL,
    VALUE_COL,
)

DAY_BLOCK_KEY = (METER_COL, "date", "offset")

# When several blocks contain a reading, the one that sorts highest on these columns keeps it. In whole-file
# loads, a rewritten file replaces its own readings regardless of their new row positions.
POSITION_PRECEDENCE = ("source_file", "first_pos")
FILE_PRECEDENCE = ("source_file",)

_SALT_BUCKETS = 4096


def build_clean_day_blocks(
    raw: DataFrame, *, keep_positions: bool = False
) -> DataFrame:
    """Deduplicate `raw` into clean day blocks.

    For each meter and timestamp, keep the last row of the highest-sorting file, even if its value is null.
    Only on-grid rows are packed. Clock drift would put each off-grid row in its own block, so those are
    deduplicated as narrow rows. Set `keep_positions` if the result will be merged with more rows of the same files.
    """
    on_grid, off_grid = split_by_grid(raw)
    packed = pack_distinct_rows(on_grid) if keep_positions else pack_last_rows(on_grid)
    return deduplicate_day_blocks(packed).union(_deduplicate_off_grid_rows(off_grid))


def _deduplicate_off_grid_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate valid rows by meter and timestamp, returning one clean day block per reading."""
    latest = rows.groupBy(METER_COL, TIME_COL).agg(
        F.max(struct(*DELIVERY_ORDER, VALUE_COL)).alias("last")
    )
    return latest.select(
        METER_COL, TIME_COL, "last.*", slot_index(TIME_COL).alias("slot")
    ).select(
        METER_COL,
        utc_date(TIME_COL).alias("date"),
        pmod(unix_seconds(TIME_COL), SLOT_SECONDS).cast("int").alias("offset"),
        "source_file",
        (col("row_pos") - col("slot")).alias("first_pos"),
        single_bit("slot").alias("slots"),
        array_insert(
            null_vector(SLOTS_PER_DAY - 1), col("slot") + 1, col(VALUE_COL)
        ).alias("slot_kwh"),
    )


def pack_last_rows(rows: DataFrame) -> DataFrame:
    """Pack valid rows into one block per file and `DAY_BLOCK_KEY`, keeping the file's last row per timestamp."""
    values = per_slot_array(
        f"max_by({VALUE_COL}, row_pos) FILTER (WHERE slot = {{slot}})"
    )
    return pack_day_blocks(rows, FILE_PRECEDENCE, slot_kwh=values).withColumn(
        "first_pos", lit(None).cast("int")
    )


def pack_distinct_rows(rows: DataFrame) -> DataFrame:
    """Pack each distinct valid row once, preserving its file position as `first_pos` plus its slot.

    Rows share a block only if their file positions differ by the same amount as their slots, so a
    file that is not sorted by time produces more blocks than with `pack_last_rows`.
    """
    values = per_slot_array(f"max({VALUE_COL}) FILTER (WHERE slot = {{slot}})")
    return pack_day_blocks(
        rows.withColumn("first_pos", col("row_pos") - slot_index(TIME_COL)),
        POSITION_PRECEDENCE,
        slot_kwh=values,
    )


def deduplicate_day_blocks(day_blocks: DataFrame) -> DataFrame:
    """Deduplicate readings across day blocks, keeping each from the highest-sorting file and position."""
    return _nullify_superseded_values(
        resolve_slot_conflicts(day_blocks, POSITION_PRECEDENCE)
    ).select(*DAILY_ARRAYS.names)


def pack_day_blocks(
    rows: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Group valid rows by `DAY_BLOCK_KEY` and `group_cols`, computing `slots` and `aggregates`, which may use `slot`."""
    # Whole-stage codegen handles at most 100 grouping keys and buffer fields; a wider aggregation is four
    # times slower. Encoding date and offset as one key leaves room for two fields per slot.
    origin = unix_seconds(TIME_COL) - col("slot") * SLOT_SECONDS
    return (
        rows.withColumn("slot", slot_index(TIME_COL))
        .groupBy(origin.alias("origin"), METER_COL, *group_cols)
        .agg(
            bitmask_agg("slot").alias("slots"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .select(
            METER_COL,
            utc_date(timestamp_seconds("origin")).alias("date"),
            pmod("origin", SLOT_SECONDS).cast("int").alias("offset"),
            *group_cols,
            "slots",
            *aggregates,
        )
    )


def resolve_slot_conflicts(
    day_blocks: DataFrame, precedence: Sequence[str], *, least_wins: bool = False
) -> DataFrame:
    """Keep each reading only in the `slots` mask of the top-ranked block, and drop blocks left empty.

    Blocks are ranked by `precedence`, descending unless `least_wins` is set. A repeatedly redelivered
    day can have any number of blocks, so to limit skew, conflicts are first resolved within salted
    groups, each of which outputs at most 48 blocks. The result is partitioned by meter and date.
    """
    sort_order = [asc(name) if least_wins else desc(name) for name in precedence]
    candidate_blocks = _assign_slots_by_rank(
        day_blocks,
        [*DAY_BLOCK_KEY, pmod(F.hash(*precedence), _SALT_BUCKETS)],
        sort_order,
    )
    return _assign_slots_by_rank(
        candidate_blocks.repartition(METER_COL, "date"), DAY_BLOCK_KEY, sort_order
    )


def upsert_day_blocks(
    stored: DataFrame, incoming: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    """Upsert clean `incoming` blocks into clean `stored` ones. An incoming reading wins unless lower in `precedence`.

    With `POSITION_PRECEDENCE` this is equivalent to deduplicating all their rows in one pass, which makes
    the incremental and streaming jobs independent of arrival order.
    """
    return _merge_by_precedence(
        _union_stored_and_incoming(stored, incoming), precedence
    ).drop("arrived")


def get_day_block_changes(
    stored: DataFrame, incoming: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    """Return the incoming data that `upsert_day_blocks` would apply, with its day's `stored_slots` and `stored_kwh`."""
    day_window = Window.partitionBy(*DAY_BLOCK_KEY)
    is_stored = ~col("arrived")
    stored_cols = {
        "stored_slots": bit_or(when(is_stored, col("slots")).otherwise(0)).over(
            day_window
        ),
        "stored_kwh": collect_list(when(is_stored, col("slot_kwh"))).over(day_window),
    }
    changes = _merge_by_precedence(
        _union_stored_and_incoming(stored, incoming).withColumns(stored_cols),
        precedence,
    ).filter("arrived")
    return changes.withColumn("stored_kwh", coalesce_vectors(col("stored_kwh"))).drop(
        "arrived"
    )


def combine_day_blocks(day_blocks: DataFrame) -> DataFrame:
    """Combine clean blocks into one per `DAY_BLOCK_KEY`, dropping file lineage. Each key has at most 48 blocks."""
    return day_blocks.groupBy(*DAY_BLOCK_KEY).agg(
        bit_or("slots").alias("slots"),
        coalesce_vectors(collect_list("slot_kwh")).alias("slot_kwh"),
    )


def unpack_day_blocks(day_blocks: DataFrame) -> DataFrame:
    """Explode day blocks into one row per reading, with its `slot`, timestamp, value and the block's other columns."""
    # The outer variant stops Spark from inferring a filter on the array, which would evaluate it twice.
    exploded = day_blocks.select(
        "*", posexplode_outer("slot_kwh").alias("slot", VALUE_COL)
    )
    timestamp = slot_start("date", col("slot"), col("offset"))
    return (
        exploded.filter(holds("slots", "slot"))
        .withColumn(TIME_COL, timestamp)
        .drop("slots", "slot_kwh")
    )


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    tagged_blocks = stored.withColumn("arrived", lit(False)).unionByName(
        incoming.withColumn("arrived", lit(True))
    )
    return tagged_blocks.repartition(METER_COL, "date")


def _merge_by_precedence(
    tagged_blocks: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    return _nullify_superseded_values(
        _assign_slots_by_rank(
            tagged_blocks,
            DAY_BLOCK_KEY,
            [desc(name) for name in (*precedence, "arrived")],
        )
    )


def _assign_slots_by_rank(
    day_blocks: DataFrame,
    partition_cols: Sequence[Column | str],
    sort_order: Sequence[Column],
) -> DataFrame:
    assigned_slots = first_seen_bits(
        "slots", Window.partitionBy(*partition_cols).orderBy(*sort_order)
    )
    return day_blocks.withColumn("slots", assigned_slots).filter(col("slots") != 0)


def _nullify_superseded_values(day_blocks: DataFrame) -> DataFrame:
    masked_values = transform(
        "slot_kwh", lambda value, slot: when(holds("slots", slot), value)
    )
    is_complete = bit_count("slots") == SLOTS_PER_DAY
    return day_blocks.withColumn(
        "slot_kwh", when(is_complete, col("slot_kwh")).otherwise(masked_values)
    )

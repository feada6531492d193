"""Result tables that each micro-batch updates incrementally and idempotently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    log10,
    rint,
    row_number,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from wattmill.schemas import BOOLEAN, INT, LONG, VALUE_COL, extend_schema
from wattmill.sinks.lake import Lake
from wattmill.sinks.scratch import materialized
from wattmill.sinks.table import Partition, StoredTable
from wattmill.sinks.together import write_concurrently
from wattmill.streaming.job import with_batch_id

FOLDERS_PER_LEVEL = 10

_UNITS = DecimalType(38, 0)
_MEASURES = ("meters", "values", "units")


class CurrentRows:
    """A merge-on-read table that stores each batch's changes and returns the latest row per key.

    Partitions use tiered compaction. A batch writes its changes to the next level 0 partition, but every tenth
    compacts level 0 into a level 1 partition, every hundredth compacts both into a level 2 partition, and so on.
    A row is therefore rewritten once per level, and the partition count stays low however long the stream runs.
    """

    def __init__(
        self, stream_lake: Lake, name: str, columns: StructType, keys: Sequence[str]
    ):
        self.columns, self.keys = columns, keys
        storage_schema = extend_schema(
            columns, withdrawn=BOOLEAN, batch_id=LONG, folder=INT
        )
        self.table = stream_lake.table(name, storage_schema, Partition("folder", INT))

    def apply(
        self, changes_df: DataFrame, batch_id: int, withdrawn: Column | None = None
    ) -> None:
        """Write new row versions, one per key. Rows matching `withdrawn` are tombstones that delete their key."""
        level, seq_num = 0, batch_id + 1
        while seq_num % FOLDERS_PER_LEVEL == 0:
            level = level + 1
            seq_num = seq_num // FOLDERS_PER_LEVEL
        is_tombstone = lit(False) if withdrawn is None else withdrawn
        versions_df = with_batch_id(
            changes_df.select(*self.columns.names, is_tombstone.alias("withdrawn")),
            batch_id,
        )
        if level:
            versions_df = self._latest(
                versions_df.unionByName(
                    self.table.read(range(level * FOLDERS_PER_LEVEL)).drop("folder")
                )
            )
        partition_id = level * FOLDERS_PER_LEVEL + seq_num % FOLDERS_PER_LEVEL
        self.table.replace_partitions(
            versions_df.withColumn("folder", lit(partition_id))
        )

    def read(self) -> DataFrame:
        return (
            self._latest(self.table.read())
            .filter(~col("withdrawn"))
            .select(*self.columns.names)
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        )
        return versions_df.withColumn("age", version_rank).filter("age = 1").drop("age")


class RunningTotals:
    """A summary `table` of `meterpoint_count` and `total_kwh` by `keys`, updated with deltas from `compute_signed_sums`.

    A companion table stores the exact sums with the last batch ID applied to each, so replays are not double-counted.
    """

    def __init__(self, stream_lake: Lake, table: StoredTable, keys: Sequence[str]):
        self.table, self.keys = table, keys
        sums_schema = StructType([table.schema[key] for key in keys])
        sums_schema = extend_schema(
            sums_schema,
            magnitude=INT,
            meters=LONG,
            values=LONG,
            units=_UNITS,
            batch_id=LONG,
        )
        self.sums = stream_lake.table(
            f"{table.name}_sums", sums_schema, table.partition, summary=True
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        group_keys = [*self.keys, "magnitude"]
        with materialized(with_batch_id(changes_df, batch_id), "changes") as changes_df:
            existing_df = self.sums.read_for_update(self.sums.partitions_of(changes_df))
            combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
                changes_df.withColumn("is_new", lit(True))
            )
            is_replay = bool_or(~col("is_new") & (col("batch_id") == batch_id)).over(
                Window.partitionBy(*group_keys)
            )
            sums_df = (
                combined_df.withColumn("counts", ~(col("is_new") & is_replay))
                .filter("counts")
                .groupBy(*group_keys)
                .agg(
                    *[F.sum(name).alias(name) for name in _MEASURES],
                    F.max("batch_id").alias("batch_id"),
                )
            )
            with materialized(sums_df, "sums") as sums_df:
                write_concurrently(
                    changes_df.sparkSession,
                    lambda: self.sums.rewrite_partitions(sums_df),
                    lambda: self.table.replace_partitions(self._totals(sums_df)),
                )

    def read(self) -> DataFrame:
        return self.table.read()

    def _totals(self, sums_df: DataFrame) -> DataFrame:
        kwh = when(col("values") > 0, col("units").cast("double") / _units_per_kwh())
        return sums_df.groupBy(*self.keys).agg(
            F.sum("meters").alias("meterpoint_count"), F.sum(kwh).alias("total_kwh")
        )


def compute_signed_sums(
    readings: DataFrame, keys: Sequence[Column | str], is_first_reading: Column
) -> DataFrame:
    """Compute deltas in `meters`, non-null `values` and their sum per key and `magnitude`, using each reading's `sign`.

    A floating-point sum would permanently lose precision if an extreme outlier were added and later retracted.
    Values are therefore bucketed by magnitude (one bucket per factor of a million) and summed as fixed-point integer
    `units`, each at most a trillionth of the value, so that retractions cancel exactly.
    """
    value, sign = col(VALUE_COL), col("sign")
    magnitude = greatest(
        floor((coalesce(log10(F.abs(value)), lit(0.0)) + 3) / 6), lit(-40)
    ).cast("int")
    units = (sign * rint(value * _units_per_kwh()).cast("long")).cast("decimal(19, 0)")
    return (
        readings.withColumn("magnitude", magnitude)
        .groupBy(*keys, "magnitude")
        .agg(
            F.sum(sign * is_first_reading.cast("int")).alias("meters"),
            F.sum(sign * value.isNotNull().cast("int")).alias("values"),
            coalesce(F.sum(units), lit(0)).cast(_UNITS).alias("units"),
        )
    )


def compute_weighted_sums(sums_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate `compute_signed_sums` output by `keys`, applying `weight` to `values` and `units` but not `meters`."""
    weighted_aggs = [
        F.sum(col(name) * col("weight")).alias(name) for name in ("values", "units")
    ]
    return sums_df.groupBy(*keys, "magnitude").agg(
        F.sum("meters").alias("meters"), *weighted_aggs
    )


def _units_per_kwh() -> Column:
    return F.pow(10.0, 15 - 6 * col("magnitude"))

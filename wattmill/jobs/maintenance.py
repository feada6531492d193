"""File layout maintenance for partitioned tables: appending deliveries and compacting small files."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    greatest,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from wattmill.functions.times import utc_date
from wattmill.operators.bundles import repartition_and_sort, get_string_columns
from wattmill.sinks.scratch import materialize
from wattmill.sinks.table import StoredTable

TARGET_FILE_BYTES = 128 * 2**20

_ROWS_PER_WRITER = 5_000_000


def append_by_delivery_day(table: StoredTable, df: DataFrame) -> None:
    """Append deliveries for any number of days in one pass, writing separate files for each `received_at` day.

    Each day gets its own write tasks. The number of tasks per day is sized for the largest day.
    """
    day = unix_date(utc_date("received_at"))
    row_counts_by_day = dict(df.groupBy(day).count().collect())
    if not row_counts_by_day:
        return
    writers_per_day = math.ceil(max(row_counts_by_day.values()) / _ROWS_PER_WRITER)
    writer_id = (
        array_position(lit(list(row_counts_by_day)), col("day")) - 1
    ) * writers_per_day + spark_partition_id() % writers_per_day

    def repartition_bundles(bundles_df: DataFrame) -> DataFrame:
        return bundles_df.repartitionById(
            len(row_counts_by_day) * writers_per_day, writer_id.cast("int")
        )

    with table.presorted() as target:
        target.append(
            _repartition_and_sort(
                table, df.withColumn("day", day), repartition_bundles, "day"
            ),
            arranged=True,
        )


def file_counts(table: StoredTable) -> DataFrame:
    """Return the number of data `files` and their total `bytes` per partition, using only the file listing."""
    return (
        table.files()
        .groupBy(table.partition.name)
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(table: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite partitions that have more files than their size requires, and return the pre-compaction `file_counts`.

    Rows are assigned to output files by their position in the source files, so data skew cannot unbalance the
    tasks. The old files are removed only after all new files have been written.
    """
    table.finish_rewrite()
    partition_col = table.partition.name
    file_counts_df = materialize(file_counts(table), "file-counts")
    target_file_count = greatest(ceil(col("bytes") / target_bytes), lit(1))
    fragmented_df = file_counts_df.filter(col("files") > target_file_count).select(
        partition_col, target_file_count.alias("wanted_files")
    )
    target_files_by_partition = dict(fragmented_df.collect())

    def repartition_bundles(bundles_df: DataFrame) -> DataFrame:
        writer_ranges_df = fragmented_df.withColumn(
            "last_writer", F.sum("wanted_files").over(Window.orderBy(partition_col)) - 1
        )
        writer_id = col("last_writer") - pmod(
            xxhash64("stretch", *get_string_columns(bundles_df)), "wanted_files"
        )
        return bundles_df.join(writer_ranges_df, partition_col).repartitionById(
            sum(target_files_by_partition.values()), writer_id.cast("int")
        )

    def rebalance_rows(df: DataFrame) -> DataFrame:
        row_block_hash = xxhash64(
            "_metadata.file_name", shiftright("_metadata.row_index", 12)
        )
        return _repartition_and_sort(
            table,
            df.withColumn("stretch", row_block_hash),
            repartition_bundles,
            "stretch",
        )

    if target_files_by_partition:
        with table.presorted() as target:
            target.rewrite_partitions(
                table.read(target_files_by_partition.keys()), rebalance_rows
            )
    return file_counts_df


def _repartition_and_sort(
    table: StoredTable,
    df: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame],
    bundle_key: str,
) -> DataFrame:
    """Repartition rows across write tasks and apply the table's sort order, shuffling and sorting them in bundles."""
    partition_col = table.partition.name
    sorted_df = repartition_and_sort(
        df.withColumn(partition_col, table.partition.value()),
        repartition_fn,
        bundle_key,
        [partition_col, *table.sort_by],
    )
    return sorted_df.select(*df.drop(bundle_key).columns)

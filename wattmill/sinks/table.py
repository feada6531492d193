"""A Parquet table with a declared schema, and its write operations.

Tables are plain Parquet folders that any reader can open. Every write goes through Spark's
commit protocol, so failed and retried tasks leave no partial output. A table supports one writer
at a time, and readers are not isolated from a write that is being committed.
"""

from __future__ import annotations

import posixpath
import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructType

from wattmill.schemas import BINARY_FILE, check_schema, create_empty_df, extend_schema
from wattmill.session import overridden
from wattmill.sinks.scratch import cached
from wattmill.sources import filesystem

# Marker file in the table folder that points to the staging folder while a rewrite is in progress.
_UNFINISHED_REWRITE_MARKER = "_unfinished_rewrite"

_OPEN_FILES_PER_TASK = 128


class NotATableError(ValueError):
    """The target folder contains something other than a Parquet table."""


class DuplicateKeysError(ValueError):
    """The upsert input contains duplicate keys, so the row to store is ambiguous."""


@dataclass(frozen=True, eq=False)
class Partition:
    """A table's partition column. Values should be low-cardinality dates, numbers or path-safe strings.

    With `derived_from`, the column is computed on write and hidden on read.
    """

    name: str
    data_type: DataType
    derived_from: Column | None = None

    def value(self) -> Column:
        return col(self.name) if self.derived_from is None else self.derived_from

    def is_among(self, values: Collection) -> Column:
        # Cast from strings: PySpark cannot create a date literal for year 1, which a reset meter clock sends.
        return self.value().isin(
            [lit(str(value)).cast(self.data_type.simpleString()) for value in values]
        )


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A Parquet table stored at `path`.

    Rows are sorted by `sort_by` within each file. A `summary` table has small partitions regardless
    of the number of meters, so each is written as one file by one task. Writes shuffle rows by the
    partition column, unless `arranged` indicates that the caller has already repartitioned them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: Partition | None = None
    sort_by: Sequence[str] = ()
    summary: bool = False
    sorts_arranged_rows: bool = True

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    def exists(self) -> bool:
        """Return whether the table has any partitions or data files."""
        return any(self._entries())

    def scan(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table with its partition column, even if derived. A missing table reads as empty.

        If `partitions` is given, all other partition folders are pruned without being listed or opened.
        """
        if partitions is None:
            paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        else:
            paths = self._folders_of(partitions)
        if not paths:
            return create_empty_df(self.spark, self._stored_schema())
        return (
            self.spark.read.schema(self._stored_schema())
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table like `scan`, selecting only the declared columns."""
        return self.scan(partitions).select(*self.schema.names)

    def read_for_update(self, partitions: Collection | None = None) -> DataFrame:
        """Complete any interrupted rewrite before reading, so that the writer does not build on partial data."""
        self.finish_rewrite()
        return self.read(partitions)

    def files(self) -> DataFrame:
        """Return one row per data file, with its partition and its `length` in bytes. No file is opened."""
        listing_schema = extend_schema(
            BINARY_FILE, **{self.partition.name: self.partition.data_type}
        )
        if not self.exists():
            return create_empty_df(self.spark, listing_schema)
        return (
            self.spark.read.format("binaryFile").schema(listing_schema).load(self.path)
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in `df`."""
        return [
            row[0] for row in df.select(self.partition.value()).distinct().collect()
        ]

    def overwrite(
        self,
        df: DataFrame,
        *,
        allow_schema_change: bool = False,
        arranged: bool = False,
    ) -> None:
        """Replace the whole table, including partitions for which there are no new rows.

        Spark's overwrite mode empties the folder before writing. To keep the old table intact if the write fails, the
        new data is staged in a sibling folder and then moved into place. If that is interrupted, the next writer
        completes it. A folder that contains anything other than a table is rejected, never overwritten.
        """
        self._finish_overwrite()
        if not list(self._entries()) and not filesystem.exists(
            self.spark, filesystem.join(self.path, _UNFINISHED_REWRITE_MARKER)
        ):
            self.append(df, arranged=arranged)
            return
        if not allow_schema_change:
            self._check_stored_schema()
        staging_folder = self._stage(self._writer(df, arranged), self._beside())
        filesystem.write_text_file(
            self.spark, self._overwrite_note(), f"clear {staging_folder.name}"
        )
        self._finish_overwrite()
        staging_folder.discard()

    def create_if_absent(self, df: DataFrame) -> bool:
        """Write `df` if the table does not exist, and return whether it was written."""
        self.finish_rewrite()
        is_absent = not self.exists()
        if is_absent:
            self.append(df)
        return is_absent

    def append(
        self, df: DataFrame, *, arranged: bool = False, max_rows_per_file: int = 0
    ) -> None:
        """Append `df`, creating the table if needed. Existing files are not modified."""
        self.finish_rewrite()
        self._check_stored_schema()
        # Appends with the same attempt ID share a folder for committed task output. A random ID
        # stops this append from committing files left behind by a killed one.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        writer = self._writer(df, arranged).options(
            **attempt_options, maxRecordsPerFile=max_rows_per_file
        )
        writer.mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite only the partitions present in `df`. If interrupted, retry with the same data."""
        self.finish_rewrite()
        self._check_stored_schema()
        self._swap_in(df, arranged)

    def rewrite_partitions(
        self,
        df: DataFrame,
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite partitions like `replace_partitions`, with data derived from those same partitions.

        Spark replaces partitions one by one, so a crash between deleting the old one and moving in the
        new one would lose data. The rows are therefore staged in a hidden folder first, from which the
        next writer can recover. `repartition_fn` optionally distributes them across the write tasks.
        """
        if self.create_if_absent(df):
            return
        self._check_stored_schema()
        df = self._conform(df)
        staging_folder = self._stage(
            (self._whole_partitions(df) if self.summary else df).write, self.path
        )
        filesystem.write_text_file(
            self.spark,
            filesystem.join(self.path, _UNFINISHED_REWRITE_MARKER),
            staging_folder.name,
        )
        self.finish_rewrite(repartition_fn)
        staging_folder.discard()

    def finish_rewrite(
        self, repartition_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Commit the staged data of any pending rewrite or overwrite."""
        self._finish_overwrite()
        marker_path = filesystem.join(self.path, _UNFINISHED_REWRITE_MARKER)
        if staging_name := filesystem.read_text_file(self.spark, marker_path):
            staged_df = self.spark.read.schema(self.schema).parquet(
                filesystem.join(self.path, staging_name, "rows")
            )
            self._swap_in(
                repartition_fn(staged_df) if repartition_fn else staged_df,
                arranged=repartition_fn is not None,
            )
            filesystem.write_text_file(self.spark, marker_path, "")

    def replace_exactly(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite `partitions` with the matching rows of `df`, truncating those with no matching rows."""
        with cached(df.filter(self.partition.is_among(partitions))) as matching_df:
            empty_partitions = set(partitions).difference(
                self.partitions_of(matching_df)
            )
            self.rewrite_partitions(matching_df)
        for folder in self._folders_of(empty_partitions):
            create_empty_df(self.spark, self.schema).drop(
                self.partition.name
            ).write.mode("overwrite").parquet(folder)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Update the stored rows that match `df` on `keys` and insert the new ones. No rows are deleted.

        Key comparison is null-safe. The keys must determine the partition; only the partitions
        present in `df` are read and rewritten. The table is created if it does not exist.
        """
        with cached(df):
            key_counts_df = df.groupBy(
                self.partition.value().alias("_partition"), *keys
            ).count()
            max_count_by_partition = dict(
                key_counts_df.groupBy("_partition").max("count").collect()
            )
            if any(count > 1 for count in max_count_by_partition.values()):
                raise DuplicateKeysError(
                    f"rows for {self.path} repeat a key of {', '.join(keys)}"
                )
            unchanged_df = _null_safe_anti_join(
                self.read_for_update(max_count_by_partition.keys()), df, keys
            )
            self.rewrite_partitions(unchanged_df.unionByName(self._conform(df)))

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows of `df` whose keys are not yet stored. The keys must determine the partition."""
        if not self.create_if_absent(df):
            with cached(df):
                stored_df = self.read(
                    self.partitions_of(df) if self.partition else None
                )
                self.append(_null_safe_anti_join(df, stored_df, keys))

    @contextmanager
    def presorted(self) -> Iterator[StoredTable]:
        """Yield a table for writing `arranged` rows already sorted by partition and `sort_by` within each task.

        Spark cannot tell that exploded rows are still sorted, and would buffer and sort them again. Inside the block
        they are written directly. Only a task that reaches the open file limit sorts its remaining rows.
        """
        with overridden(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
        ):
            yield replace(self, sorts_arranged_rows=False)

    def laid_out(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Prepare `df` for writing: validate its schema, then repartition and sort it as needed."""
        df = self._conform(df)
        if not self.partition:
            return df
        partition_col = self.partition.name
        df = df.withColumn(partition_col, self.partition.value())
        if self.summary:
            df = self._whole_partitions(df)
        elif not arranged:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            df = df.hint("rebalance", partition_col)
        elif not self.sorts_arranged_rows:
            return df
        return df.sortWithinPartitions(partition_col, *self.sort_by)

    def _stage(self, writer: DataFrameWriter, parent: str) -> filesystem.OwnedFolder:
        staging_folder = filesystem.OwnedFolder(self.spark, parent, "_staged")
        try:
            writer.parquet(filesystem.join(staging_folder.path, "rows"))
        except BaseException:
            staging_folder.discard()
            raise
        return staging_folder

    def _finish_overwrite(self) -> None:
        """Resume a pending overwrite from the step in its marker file: `clear` the table or `move` the staged data in."""
        marker_path = self._overwrite_note()
        step, _, staging_name = filesystem.read_text_file(
            self.spark, marker_path
        ).partition(" ")
        if step == "clear":
            # A partitioned write of an empty DataFrame produces no data files.
            empty_writer = (
                self.spark.range(0).withColumn("part", lit(0)).write.partitionBy("part")
            )
            empty_writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(self.path)
            filesystem.write_text_file(self.spark, marker_path, f"move {staging_name}")
        if step:
            filesystem.move_entries(
                self.spark, self._beside(staging_name, "rows"), self.path
            )
            filesystem.write_text_file(self.spark, marker_path, "")

    def _overwrite_note(self) -> str:
        return self._beside(f"_unfinished_overwrite_of_{self.name}")

    def _beside(self, *parts: str) -> str:
        return filesystem.join(posixpath.dirname(self.path.rstrip("/")) or ".", *parts)

    def _whole_partitions(self, df: DataFrame) -> DataFrame:
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, self.partition.value()
        )

    def _swap_in(self, df: DataFrame, arranged: bool) -> None:
        self._writer(df, arranged).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def _conform(self, df: DataFrame) -> DataFrame:
        check_schema(df.schema, self.schema, f"rows for {self.path}")
        return df.select(*self.schema.names)

    def _entries(self) -> Iterator[str]:
        """Yield the names of the table's partition folders or data files."""
        for name in filesystem.iter_visible_names(self.spark, self.path):
            if "=" not in name and not name.startswith("part-"):
                raise NotATableError(
                    f"{self.path} holds {name!r}, which is not part of a table"
                )
            yield name

    def _check_stored_schema(self) -> None:
        """Validate the schema of the first file or partition, if any. One is enough because every write is validated."""
        first_entry = next(self._entries(), None)
        if first_entry is None:
            return
        stored_df = self.spark.read.option("basePath", self.path).parquet(
            filesystem.join(self.path, first_entry)
        )
        if self.partition and self.partition.name in stored_df.columns:
            # Folder names are untyped, so ignore the partition type that Spark infers.
            stored_df = stored_df.withColumn(
                self.partition.name, lit(None).cast(self.partition.data_type)
            )
        check_schema(self._stored_schema(), stored_df.schema, f"a write to {self.path}")

    def _folders_of(self, partitions: Collection) -> list[str]:
        """Return the paths of the given partitions, skipping any that do not exist."""
        requested_names = {f"{self.partition.name}={value}" for value in partitions}
        existing_names = requested_names.intersection(
            filesystem.iter_visible_names(self.spark, self.path)
        )
        return [filesystem.join(self.path, name) for name in sorted(existing_names)]

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        writer = self.laid_out(df, arranged).write
        return writer.partitionBy(self.partition.name) if self.partition else writer

    def _stored_schema(self) -> StructType:
        if not self.partition or self.partition.derived_from is None:
            return self.schema
        return extend_schema(
            self.schema, **{self.partition.name: self.partition.data_type}
        )


def _null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` with no match in `right_df`, using null-safe equality on `keys`."""
    join_conditions = [
        col(f"kept.{key}").eqNullSafe(col(f"other.{key}")) for key in keys
    ]
    return left_df.alias("kept").join(
        right_df.alias("other"), join_conditions, "left_anti"
    )

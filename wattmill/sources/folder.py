"""Read a landing folder of meter reading files as one row per file in the `READING_FILES` schema.

Spark's built-in file sources would miss files here: they ignore names that start with `_` or `.`, skip empty files,
fail on a colon in a local name, and treat a subfolder such as `year=2020` as the whole input. Tasks therefore list and
open the files through PyArrow, which supports mounted folders, HDFS, S3 and GCS.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wattmill.schemas import STRING, TIMESTAMP, schema
from wattmill.sinks.scratch import materialize
from wattmill.sources import filesystem

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING = schema(file_name=STRING, modified_at=TIMESTAMP)

_FILES_PER_TASK = 1000
_NAMES_PER_BATCH = 10_000
_LISTING_ARROW_TYPE = pa.struct(
    {"file_name": pa.string(), "modified_at": pa.timestamp("us", "UTC")}
)
_NAME_ARROW_TYPE = pa.struct(
    {"file_name": pa.string(), "raw_name": pa.binary(), "micros": pa.int64()}
)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in `folder` non-recursively. An empty or missing folder gives an empty DataFrame.

    The folder is listed once. A file is opened only if its text is needed after all filters on name and time.
    """
    listing_df = materialize(list_folder(spark, folder), "listing")
    return with_file_text(listing_df, folder, listing_df.count())


def list_folder(
    spark: SparkSession, folder: str, seen_df: DataFrame | None = None
) -> DataFrame:
    """Return the `LISTING` of non-directory entries directly in `folder`, excluding names in `seen_df`.

    One task lists the names. File types and modification times are then fetched in parallel, for new names only.
    """
    uri = filesystem.resolve_uri(spark, folder)

    def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _iter_file_names(*FileSystem.from_uri(uri)), _NAME_ARROW_TYPE
        )

    def add_modification_times(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return _to_record_batches(
            _iter_modification_times(entries, FileSystem.from_uri(uri)[1]),
            _LISTING_ARROW_TYPE,
        )

    names_df = spark.range(1, numPartitions=1).mapInArrow(
        list_names, "file_name string, raw_name binary, micros long"
    )
    names_df = names_df.repartition(spark.sparkContext.defaultParallelism, "file_name")
    if seen_df is not None:
        names_df = names_df.join(seen_df, "file_name", "left_anti")
    return names_df.mapInArrow(add_modification_times, LISTING)


def with_file_text(listing_df: DataFrame, folder: str, max_files: int) -> DataFrame:
    """Add `file_text` to a listing of up to `max_files` files. It is null if the file cannot be read as UTF-8."""
    spark = listing_df.sparkSession
    uri = filesystem.resolve_uri(spark, folder)

    @arrow_udf("string")
    def read_file_text(file_names: pa.Array) -> pa.Array:
        fs, path = FileSystem.from_uri(uri)
        return pa.array(
            [_read_text(fs, f"{path}/{name}") for name in file_names.to_pylist()],
            pa.string(),
        )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, max_files // _FILES_PER_TASK
    )
    return listing_df.repartition(num_partitions, "file_name").withColumn(
        "file_text", read_file_text("file_name")
    )


def create_file_stream_reader(
    spark: SparkSession, source_schema: StructType
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips files over a week older than the newest seen."""
    return spark.readStream.schema(source_schema).option("maxFileAge", "36500d")


def _iter_file_names(fs: FileSystem, path: str) -> Iterator[tuple]:
    """Yield each name with its raw bytes (local only) and its modification time in microseconds (remote only)."""
    if fs.type_name != "local":
        for info in fs.get_file_info(FileSelector(path, allow_not_found=True)):
            if info.type != FileType.Directory:
                yield info.base_name, None, info.mtime_ns // 1000
    elif os.path.exists(path):
        with os.scandir(os.fsencode(path)) as entries:
            yield from (
                (entry.name.decode(errors="replace"), entry.name, None)
                for entry in entries
            )


def _iter_modification_times(
    entries: Iterator[tuple], path: str
) -> Iterator[tuple[str, int]]:
    """Yield file names and modification times in microseconds. Uses `os.stat` locally, as PyArrow omits broken symlinks."""
    for name, raw_name, mtime_micros in entries:
        if mtime_micros is not None:
            yield name, mtime_micros
            continue
        entry_path = os.path.join(os.fsencode(path), raw_name)
        with suppress(FileNotFoundError):
            if not os.path.isdir(entry_path):
                yield name, os.stat(
                    entry_path, follow_symlinks=os.path.exists(entry_path)
                ).st_mtime_ns // 1000


def _to_record_batches(
    rows: Iterator[tuple], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _NAMES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def _read_text(fs: FileSystem, path: str) -> str | None:
    try:
        with fs.open_input_file(path) as file:
            return file.read().decode()
    except (OSError, UnicodeDecodeError):
        return None

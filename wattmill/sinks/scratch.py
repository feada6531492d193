"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattmill.sources import filesystem

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder of this application's own under `spark.checkpoint.dir`, kept until it ends."""
    return _create_owned_folder(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch space and read them back.

    This truncates the lineage, isolates the rows from later source changes, and gives the optimizer
    accurate size statistics. The files are kept until the application exits, so use this for tables
    that a returned DataFrame reads. Use a `Workspace` for intermediate steps.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, label))


class Workspace:
    """A context manager that holds the intermediate tables of one computation and deletes them on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, filesystem.OwnedFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize `rows` and retain the files until the table is released."""
        folder = _create_owned_folder(rows.sparkSession, label)
        try:
            table = _write_and_reload(rows, folder.path)
        except BaseException:
            folder.discard()
            raise
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of tables returned by `keep`. The tables must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).discard()


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the actions inside the `with` block, then delete the files."""
    with Workspace() as workspace:
        yield workspace.keep(rows, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the actions inside the `with` block. Lost partitions are recomputed from the lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection.

    Peak disk usage for a chain of writes is then that of the largest step, not the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    path = filesystem.join(folder, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_owned_folder(spark: SparkSession, label: str) -> filesystem.OwnedFolder:
    folder = filesystem.OwnedFolder(
        spark, _get_scratch_root(spark), f"wattmill-{label}"
    )
    folder.discard_at_exit()
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()

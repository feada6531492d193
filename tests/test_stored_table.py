"""Tests for StoredTable write modes and scratch storage."""

import shutil
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from tests.support import list_data_files, make_df, rows
from wattmill.functions.times import days_between
from wattmill.schemas import (
    DATE,
    DOUBLE,
    STRING,
    SchemaMismatchError,
    extend_schema,
    schema,
)
from wattmill.sinks.lake import BY_DATE
from wattmill.sinks.scratch import Workspace, cached, materialize, materialized
from wattmill.sinks.table import DuplicateKeysError, NotATableError, StoredTable
from wattmill.sinks.together import write_concurrently
from wattmill.sources import filesystem

SCHEMA = schema(name=STRING, date=DATE, kwh=DOUBLE)
KEY_COLUMNS = ["name", "date"]
FIRST, SECOND, THIRD = (date(2021, 1, day) for day in (1, 2, 3))
STORED_ROWS = [(None, SECOND, 3.0), ("a", FIRST, 1.0), ("a", SECOND, 2.0)]


@pytest.fixture
def given(spark):
    return lambda *records: make_df(spark, SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path, given):
    stored_table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, BY_DATE)
    assert not stored_table.exists() and stored_table.read().isEmpty()
    assert stored_table.create_if_absent(given(*STORED_ROWS))
    return stored_table


def test_create_if_absent_skips_existing_table(table, given):
    assert not table.create_if_absent(given(("b", THIRD, 9.0)))
    assert rows(table.read()) == STORED_ROWS


def test_overwrite_removes_stale_partitions_even_in_dynamic_overwrite_mode(
    table, given, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(given(("b", SECOND, 9.0)))
    assert rows(table.read()) == [("b", SECOND, 9.0)]


def test_schema_change_requires_opt_in(table, given):
    extended_table = replace(table, schema=extend_schema(SCHEMA, note=STRING))
    extended_df = given(STORED_ROWS[0]).withColumn("note", lit("x"))
    for write in (
        table.overwrite,
        extended_table.overwrite,
        extended_table.append,
        extended_table.replace_partitions,
    ):
        with pytest.raises(SchemaMismatchError, match="note"):
            write(extended_df)
    assert rows(table.read()) == STORED_ROWS
    extended_table.overwrite(extended_df, allow_schema_change=True)
    assert rows(extended_table.read()) == [(*STORED_ROWS[0], "x")]


def test_overwrite_rejects_non_table_directory(spark, tmp_path, given):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(NotATableError):
        StoredTable(spark, str(tmp_path), SCHEMA).overwrite(
            given(*STORED_ROWS), allow_schema_change=True
        )
    assert (tmp_path / "notes.txt").exists()


def test_upsert_updates_matches_inserts_new_keys_and_preserves_other_rows(table, given):
    unaffected_files = list_data_files(f"{table.path}/date={FIRST}")
    for _ in range(2):
        table.upsert(
            given((None, SECOND, 7.0), ("b", THIRD, 8.0)).select("kwh", "date", "name"),
            KEY_COLUMNS,
        )
        assert rows(table.read()) == [
            (None, SECOND, 7.0),
            *STORED_ROWS[1:],
            ("b", THIRD, 8.0),
        ]
    assert list_data_files(f"{table.path}/date={FIRST}") == unaffected_files


def test_upsert_rejects_duplicate_keys(table, given):
    with pytest.raises(DuplicateKeysError):
        table.upsert(given((None, FIRST, 1.0), (None, FIRST, 2.0)), KEY_COLUMNS)
    assert rows(table.read()) == STORED_ROWS


def test_insert_missing_skips_existing_keys(table, given):
    table.insert_missing(given((None, SECOND, 7.0), ("b", SECOND, 8.0)), KEY_COLUMNS)
    assert rows(table.read()) == [*STORED_ROWS, ("b", SECOND, 8.0)]


def test_replace_exactly_writes_only_listed_partitions_and_clears_those_without_new_rows(
    table, given
):
    table.replace_exactly(given(("b", FIRST, 9.0), ("b", THIRD, 8.0)), [SECOND, THIRD])
    assert rows(table.read()) == [("a", FIRST, 1.0), ("b", THIRD, 8.0)]
    table.replace_exactly(given(), [FIRST, THIRD])
    table.append(given(STORED_ROWS[0]))
    assert rows(table.read()) == STORED_ROWS[:1]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "kwh", when(col("kwh") < 3, 0.0).otherwise(raise_error("task failed"))
    )
    replace_without_shuffle = partial(table.replace_partitions, arranged=True)
    for write in (table.overwrite, table.rewrite_partitions, replace_without_shuffle):
        with pytest.raises(Exception, match="task failed"):
            write(failing_df)
        assert rows(table.read()) == STORED_ROWS


@pytest.mark.parametrize("partition", [BY_DATE, None], ids=["partitioned", "plain"])
def test_overwrite_preserves_existing_rows_when_write_tasks_fail(
    spark, tmp_path, given, partition
):
    class FailingTable(StoredTable):
        def laid_out(self, *args):
            failing_col = when(
                spark_partition_id() >= 0, raise_error("disk full")
            ).otherwise(0.0)
            return super().laid_out(*args).withColumn("kwh", failing_col)

    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, partition)
    table.overwrite(given(*STORED_ROWS))
    with pytest.raises(Exception, match="disk full"):
        FailingTable(**vars(table)).overwrite(given(("b", THIRD, 9.0)))
    assert rows(table.read()) == STORED_ROWS
    table.overwrite(table.read().filter("kwh = 1"))
    assert rows(table.read()) == [STORED_ROWS[1]] and list_data_files(
        tmp_path
    ) == list_data_files(table.path)


def test_next_write_completes_overwrite_interrupted_during_commit(
    table, given, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move_entries", interrupt)
        table.overwrite(given(("b", THIRD, 9.0)))
    table.append(given(STORED_ROWS[0]))
    assert rows(table.read()) == [STORED_ROWS[0], ("b", THIRD, 9.0)]


def test_interrupted_partition_swap_recovers_without_data_loss(
    table, given, monkeypatch
):
    def delete_partition_and_interrupt(*_, **__):
        shutil.rmtree(f"{table.path}/date={SECOND}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_swap_in", delete_partition_and_interrupt)
        table.upsert(given((None, SECOND, 7.0)), KEY_COLUMNS)
    assert rows(table.read()) == [STORED_ROWS[1]]

    for kwh in (8.0, 9.0):
        table.upsert(given(("b", SECOND, kwh)), KEY_COLUMNS)
        assert rows(table.read()) == [
            (None, SECOND, 7.0),
            *STORED_ROWS[1:],
            ("b", SECOND, kwh),
        ]


def test_orphaned_files_from_killed_write_are_not_committed(
    spark, table, given, tmp_path
):
    # Simulate leftover output from a task that finished before its application was killed.
    shutil.copytree(table.path, tmp_path / "new/_temporary/0/task_0")
    new_table = StoredTable(spark, str(tmp_path / "new"), SCHEMA, BY_DATE)
    assert new_table.create_if_absent(given(*STORED_ROWS))
    assert rows(new_table.read()) == STORED_ROWS


def test_date_range_read_prunes_other_partitions(table):
    # Corrupt the out-of-range partition so that any attempt to read it fails.
    for path in list_data_files(f"{table.path}/date={SECOND}"):
        path.write_bytes(b"not parquet")
    assert (
        rows(table.read(days_between(date(2020, 1, 1), FIRST)))
        == rows(table.read([FIRST]))
        == [STORED_ROWS[1]]
    )


def test_materialize_writes_to_checkpoint_directory(spark, given, tmp_path_factory):
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    materialized_df = materialize(given(*STORED_ROWS), "test")
    assert rows(materialized_df) == STORED_ROWS
    assert all(
        spark.conf.get("spark.checkpoint.dir", checkpoint_dir) in path
        for path in materialized_df.inputFiles()
    )


def test_workspace_deletes_tables_on_release_or_exit(given):
    with Workspace() as workspace:
        materialized_dfs = [
            workspace.keep(given(*STORED_ROWS), "test") for _ in range(2)
        ]
        first_path, second_path = (
            Path(df.inputFiles()[0].removeprefix("file:")) for df in materialized_dfs
        )
        workspace.release(materialized_dfs[0])
        assert second_path.exists() and not first_path.exists()
    assert not second_path.exists()


def test_materialized_deletes_scratch_directory_on_exception(given):
    with pytest.raises(ZeroDivisionError), materialized(
        given(*STORED_ROWS), "test"
    ) as materialized_df:
        assert rows(materialized_df) == STORED_ROWS
        scratch_dir = Path(
            materialized_df.inputFiles()[0].removeprefix("file:")
        ).parents[1]
        raise ZeroDivisionError
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_cached_unpersists_on_exception(given):
    df = given(*STORED_ROWS)
    with pytest.raises(ZeroDivisionError), cached(df):
        with cached(df):
            pass
        assert df.is_cached
        raise ZeroDivisionError
    assert not df.is_cached


def test_writes_run_concurrently_and_raise_only_after_all_finish(spark, table, given):
    start_barrier = Barrier(2, timeout=30)

    def fail():
        start_barrier.wait()
        raise ZeroDivisionError

    def append():
        start_barrier.wait()
        table.append(given(("b", THIRD, 9.0)))

    with pytest.raises(ZeroDivisionError):
        write_concurrently(spark, fail, append)
    assert rows(table.read()) == [*STORED_ROWS, ("b", THIRD, 9.0)]

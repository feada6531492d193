"""Tests that shuffling and sorting rows in bundles preserves their values and produces sorted output."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq

from tests.support import (
    list_data_files,
    make_raw_rows,
    make_df,
    get_executed_plan,
    rows,
    make_reading_series,
    write_tables,
)
from wattmill.operators.bundles import repartition_and_sort
from wattmill.plans import storage
from wattmill.schemas import DOUBLE_ARRAY, INT, STRING, schema
from wattmill.sinks.table import StoredTable


def test_bundles_preserve_nulls_duplicates_and_arrays_and_sort_across_batches(
    spark, settings
):
    rng = random.Random(2)
    input_schema = schema(
        part=INT, meter=STRING, time=INT, values=DOUBLE_ARRAY, task=INT
    )
    choices = [
        [None, 1],
        [None, "", "m", "é"],
        [None, *range(40)],
        [None, [], [0.5, None]],
        [0],
    ]
    input_df = make_df(
        spark, input_schema, [tuple(map(rng.choice, choices)) for _ in range(4000)]
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})

    def repartition_bundles(bundles_df):
        assert bundles_df.count() < 400
        return bundles_df.repartition(1)

    actual = repartition_and_sort(
        input_df, repartition_bundles, "task", ["part", "meter", "time"]
    ).toArrow()
    sort_keys = [
        [(value is not None, value) for value in row.values()]
        for row in actual.drop_columns("values").to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
    assert sorted(map(repr, rows(actual))) == sorted(
        map(repr, rows(input_df.drop("task")))
    )


def test_compaction_writes_sorted_files_without_row_level_shuffle_or_sort(
    spark, tmp_path
):
    entries = [
        entry
        for meter_id in "nm"
        for entry in make_reading_series(meter_id, "2021-01-01", [1.0] * 96)[::-1]
    ]
    raw_rows = [
        row
        for day in (3, 4)
        for row in make_raw_rows(entries, f"{day}.json", f"2021-01-0{day}")
    ]
    plans = []
    original_laid_out = StoredTable.laid_out

    def capture_plan(*args):
        plans.append(get_executed_plan(original_laid_out(*args)))
        return original_laid_out(*args)

    with patch.object(StoredTable, "laid_out", capture_plan):
        storage.compact_stored_readings(
            spark,
            write_tables(tmp_path, raw_readings=raw_rows),
            output_dir=tmp_path / "out",
        )
    row_level_plans = [plan.partition("MapInArrow")[0] for plan in plans]
    assert len(plans) == 2 and not any(
        "Sort" in plan or "Exchange" in plan for plan in row_level_plans
    )
    file_tables = [
        pq.read_table(path, columns=["meterpoint_id", "interval_start"])
        for path in list_data_files(tmp_path / "out")
    ]
    assert [len(table) for table in file_tables] == [192, 192]
    assert all(
        [tuple(row.values()) for row in table.to_pylist()] == rows(table)
        for table in file_tables
    )

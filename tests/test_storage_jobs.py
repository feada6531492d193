"""Tests for how incremental loads, backfills, compaction and exports modify the stored tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    assert_matches,
    at,
    list_data_files,
    make_raw_rows,
    envelope,
    write_landing_file,
    get_executed_plan,
    rows,
    run_reference_sql,
    write_tables,
)
from wattmill.jobs import maintenance
from wattmill.operators.readings import to_reading_rows
from wattmill.plans import loading_sql, publishing, publishing_sql, storage, storage_sql
from wattmill.plans.common_sql import READINGS
from wattmill.sinks.lake import Lake
from wattmill.sinks.table import StoredTable

FIRST = "2021-01-01 00:00:00"
SECOND = "2021-01-02 00:00:00"


def test_incremental_load_matches_full_load_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    lake = Lake(spark, tmp_path)
    tables = [lake.readings, lake.ledger, lake.rejected_files, lake.failed_rows]
    storage.incremental_file_load(spark, awkward_tables, output_dir=tmp_path)
    assert_matches(
        to_reading_rows(lake.readings.read()),
        run_reference_sql(loading_sql.LOAD_READING_FILES, awkward_tables),
    )
    rows_before = [rows(table.read()) for table in tables]
    assert storage.incremental_file_load(
        spark, awkward_tables, output_dir=tmp_path
    ).isEmpty()
    assert [rows(table.read()) for table in tables] == rows_before


def test_modified_or_repaired_file_is_reloaded(spark, empty_tables, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def load():
        return rows(
            storage.incremental_file_load(
                spark, empty_tables, input_dir=str(input_dir), output_dir=output_dir
            )
        )

    write_landing_file(
        input_dir, "b.json", envelope([["noon", 0.0, "m"], [FIRST, 1.0, "m"]])
    )
    write_landing_file(input_dir, "c.json", "")
    assert load() == [("m", at(FIRST), 1.0, "b.json", "insert", None)]
    assert load() == []
    write_landing_file(input_dir, "a.json", envelope([[FIRST, 5.0, "m"]]))
    write_landing_file(
        input_dir, "b.json", envelope([[FIRST, 2.0, "m"]]), modified="2099-01-01"
    )
    write_landing_file(input_dir, "c.json", envelope([[SECOND, 3.0, "m"]]))
    assert load() == [
        ("m", at(FIRST), 2.0, "b.json", "update", 1.0),
        ("m", at(SECOND), 3.0, "c.json", "insert", None),
    ]
    assert rows(Lake(spark, output_dir).rejected_files.read()) == [
        ("c.json", at("2021-01-02"), "bad_json", False)
    ]


def test_unreadable_file_stays_pending(spark, tmp_path):
    def load(content):
        tables_dir = write_tables(
            tmp_path / str(bool(content)),
            reading_files=[("a.json", at(SECOND), content)],
        )
        return rows(
            storage.incremental_file_load(
                spark, tables_dir, output_dir=tmp_path / "out"
            )
        )

    assert load(None) == []
    assert load(envelope([[FIRST, 1.0, "m"]])) == [
        ("m", at(FIRST), 1.0, "a.json", "insert", None)
    ]


def test_erasure_purges_closed_account_without_rewriting_other_partitions(
    spark, tmp_path
):
    tables_dir = write_tables(
        tmp_path / "tables",
        raw_readings=make_raw_rows(
            [("2020-12-31 23:59:59", 7.0, "m"), (FIRST, 1.0, "m"), (FIRST, 2.0, "n")]
        ),
        agreement=[
            (1, "2020-01-01", "2021-01-01", "m", "P", "left"),
            (2, "2021-01-01", None, "m", "P", "stays"),
        ],
        product=[(1, "P", "Fixed", 0)],
        meterpoint=[("m", None)],
    )
    lake = Lake(spark, tmp_path / "out")
    storage.date_range_consumption(spark, tables_dir, output_dir=lake.folder)
    unaffected_files = list_data_files(f"{lake.readings.path}/date=2021-01-01")
    retained_day_summary = (date(2021, 1, 1), 0, 2, 2, 3.0)
    summary_df = storage.closed_account_erasure(
        spark, tables_dir, output_dir=lake.folder
    )
    assert rows(summary_df) == [
        (date(2020, 12, 31), 1, 0, 0, None),
        retained_day_summary,
    ]
    files = list_data_files(lake.folder)
    assert unaffected_files < files and not any(
        pq.read_metadata(path).num_rows for path in files - unaffected_files
    )
    assert rows(
        storage.closed_account_erasure(spark, tables_dir, output_dir=lake.folder)
    ) == [retained_day_summary]
    assert list_data_files(lake.folder) == files


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    history_dir = write_tables(
        tmp_path / "old",
        raw_readings=make_raw_rows([(FIRST, 1.0, "m"), (SECOND, 2.0, "m")]),
    )
    lake = Lake(spark, tmp_path / "out")
    storage.merge_files_into_history(spark, history_dir, output_dir=lake.folder)
    unaffected_files = list_data_files(f"{lake.readings.path}/date=2021-01-01")
    incoming_dir = write_tables(
        tmp_path / "new",
        reading_files=[("b.json", at(SECOND), envelope([[SECOND, None, "m"]]))],
    )
    for _ in range(2):
        summary_df = storage.merge_files_into_history(
            spark, incoming_dir, output_dir=lake.folder
        )
        assert rows(summary_df) == [
            (date(2021, 1, 1), 1, 0, 0, 1.0),
            (date(2021, 1, 2), 1, 0, 1, None),
        ]
    assert (
        unaffected_files
        and list_data_files(f"{lake.readings.path}/date=2021-01-01") == unaffected_files
    )


def test_refresh_recomputes_full_totals_for_affected_intervals_only(spark, tmp_path):
    history_rows = make_raw_rows(
        [(FIRST, 1.0, "m"), (SECOND, 2.0, "m"), (SECOND, 4.0, "n")],
        received="2021-01-03",
    )
    lake = Lake(spark, tmp_path / "out")
    history_dir = write_tables(tmp_path / "old", raw_readings=history_rows)
    storage.incremental_half_hour_refresh(spark, history_dir, output_dir=lake.folder)
    unaffected_files = {
        path
        for path in list_data_files(lake.folder)
        if path.parent.name == "date=2021-01-01"
    }
    incoming_dir = write_tables(
        tmp_path / "new", raw_readings=make_raw_rows([(SECOND, 3.0, "m")], "b.json")
    )
    for _ in range(2):
        totals_df = storage.incremental_half_hour_refresh(
            spark, incoming_dir, output_dir=lake.folder
        )
        assert rows(totals_df) == [
            (at(FIRST), 1, 1.0, False),
            (at(SECOND), 2, 7.0, True),
        ]
    assert len(unaffected_files) == 2 and unaffected_files < list_data_files(
        lake.folder
    )


def test_daily_totals_upsert_is_idempotent(spark, awkward_tables, tmp_path):
    publishing.product_daily_upsert(spark, awkward_tables, output_dir=tmp_path)
    rerun_df = publishing.product_daily_upsert(
        spark, awkward_tables, output_dir=tmp_path
    )
    assert_matches(
        rerun_df, run_reference_sql(publishing_sql.PRODUCT_DAILY_UPSERT, awkward_tables)
    )


def test_overlapping_backfills_match_full_range_backfill(
    spark, awkward_tables, tmp_path
):
    storage.backfill_product_days(
        spark, awkward_tables, first_day=date(2020, 12, 24), output_dir=tmp_path
    )
    stored_df = storage.backfill_product_days(
        spark, awkward_tables, last_day=date(2020, 12, 24), output_dir=tmp_path
    )
    assert_matches(
        stored_df, run_reference_sql(storage_sql.BACKFILL_PRODUCT_DAYS, awkward_tables)
    )


def test_backfill_clears_day_with_no_active_agreement(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        raw_readings=make_raw_rows(
            [("2020-12-22 00:00:00", 1.0, "m"), (FIRST, 2.0, "m")]
        ),
        agreement=[(1, "2019-01-01", "2020-01-01", "m", "P", "A")],
        product=[(1, "P", "Expired", 0)],
        meterpoint=[("m", None)],
    )
    assert rows(storage.backfill_product_days(spark, tables_dir)) == [
        ("Expired", date(2021, 1, 1), 1, 2.0)
    ]


def test_compaction_writes_one_file_per_small_partition_and_preserves_rows(
    spark, awkward_tables, tmp_path
):
    summary_sql = f"""
    WITH {READINGS}
    SELECT interval_start::DATE AS date, count(*) AS row_count, count(DISTINCT meterpoint_id) AS meterpoint_count,
        sum(consumption_delta) AS total_kwh, count(DISTINCT received_at::DATE) AS files_before, 1::BIGINT AS files_after
    FROM valid GROUP BY date
    """
    summary_df = storage.compact_stored_readings(
        spark, awkward_tables, output_dir=tmp_path
    )
    assert_matches(summary_df, run_reference_sql(summary_sql, awkward_tables))
    table = Lake(spark, tmp_path).delivered_rows
    all_rows_sql = f"WITH {READINGS} SELECT {', '.join(table.schema.names)} FROM valid"
    assert_matches(table.read(), run_reference_sql(all_rows_sql, awkward_tables))
    files = list_data_files(table.path)
    maintenance.compact(table)
    assert list_data_files(table.path) == files


def test_compaction_splits_large_partition_into_multiple_files(spark, tmp_path):
    raw_rows = [
        row
        for day in range(1, 25)
        for row in make_raw_rows(
            [(FIRST, 1.0, "m")], f"{day}.json", f"2021-01-{day:02}"
        )
    ]
    tables_dir = write_tables(tmp_path, raw_readings=raw_rows)
    [(_, row_count, _, _, files_before, files_after)] = rows(
        storage.compact_stored_readings(spark, tables_dir, target_bytes=12_000)
    )
    assert (row_count, files_before) == (24, 24) and 2 <= files_after <= 5


def test_export_writes_each_region_to_its_own_partition(
    spark, small_tables, awkward_tables, tmp_path
):
    for tables_dir in (small_tables, awkward_tables):
        storage.region_export(spark, tables_dir, output_dir=tmp_path)
    partition_dirs = list(
        Path(Lake(spark, tmp_path).region_export.path).glob("tenant=*")
    )
    regions_per_partition = [
        rows(spark.read.parquet(str(path)).select("region").distinct())
        for path in partition_dirs
    ]
    assert all(len(regions) == 1 for regions in regions_per_partition)
    assert {regions[0][0] for regions in regions_per_partition} == {
        None,
        "",
        "North",
        "NORTH",
        "North ",
        "Llŷn/x=%",
    }
    assert (
        len({path.name.lower() for path in partition_dirs if path.name.isascii()})
        == len(regions_per_partition)
        == 6
    )


def test_export_writes_ordered_readings_without_sorting_after_explode(
    spark, small_tables, tmp_path, monkeypatch
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    writes = []
    original_laid_out = StoredTable.laid_out
    original_max_writers = spark.conf.get(max_writers_key)

    def capture_plan(*args):
        writes.append(
            (
                get_executed_plan(original_laid_out(*args)),
                int(spark.conf.get(max_writers_key)),
            )
        )
        return original_laid_out(*args)

    monkeypatch.setattr(StoredTable, "laid_out", capture_plan)
    storage.region_export(spark, small_tables, output_dir=tmp_path)
    [(plan, max_writers)] = writes
    assert (
        "Sort" not in plan.partition("Generate")[0]
        and max_writers > 0
        and spark.conf.get(max_writers_key) == original_max_writers
    )
    meter_ids_per_file = [
        pq.read_table(path)["meterpoint_id"].to_pylist()
        for path in list_data_files(tmp_path)
    ]
    assert meter_ids_per_file and all(
        meter_ids == sorted(meter_ids) for meter_ids in meter_ids_per_file
    )

"""Tests for full and incremental batch runs, using a dataset small enough to verify by hand."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    at,
    list_data_files,
    envelope,
    write_landing_file,
    rows,
    write_table,
    write_tables,
)
from wattmill import cli
from wattmill.jobs.batch import run_batch
from wattmill.sinks.lake import Lake
from wattmill.sinks.table import NotATableError

FIRST, SECOND = date(2021, 1, 1), date(2021, 1, 2)
EARLY = "2021-01-01 00:30:00"
MIDNIGHT = "2021-01-02 00:00:00"

# Meter m1 has two agreements with the same tariff name, so it counts twice for that tariff. Meter m2 also counts
# towards its expired tariff. Meter m3 has no valid agreement and appears only in the half-hour totals.
EXPECTED_REPORTS = [
    [(at(EARLY), 3, 5.5), (at(MIDNIGHT), 2, 2.0)],
    [
        (at(EARLY), "Fixed", 2.0),
        (at(EARLY), "Flex", 4.0),
        (at(MIDNIGHT), "Fixed", 2.0),
        (at(MIDNIGHT), "Flex", None),
    ],
    [(3, "m2", "Flex", 1)],
    [
        ("Fixed", FIRST, 2, 6.0),
        ("Fixed", SECOND, 2, 4.0),
        ("Flex", FIRST, 1, 4.0),
        ("Flex", SECOND, 1, None),
    ],
]


@pytest.fixture
def paths(tmp_path):
    landing_dir = tmp_path / "in"
    write_landing_file(
        landing_dir,
        "a.json",
        envelope([[EARLY, 1.0, "m1"], [MIDNIGHT, 2.0, "m1"], ["noon", 3.0, "m1"]]),
    )
    write_landing_file(
        landing_dir, "b.json", envelope([[EARLY, 9.0, "m2"], [MIDNIGHT, None, "m2"]])
    )
    write_landing_file(landing_dir, "b2.json", envelope([[EARLY, 8.0, "m2"]]))
    write_landing_file(
        landing_dir, "c.json", envelope([[EARLY, 4.0, "m2"], [EARLY, 0.5, "m3"]])
    )
    write_landing_file(landing_dir, "d.json", "{")
    reference_dir = write_tables(
        tmp_path / "tables",
        product=[(1, "P1", "Fixed", 0), (2, "P2", "Flex", 1), (3, "P3", "Fixed", 0)],
        meterpoint=[("m1", "North"), ("m2", "North"), ("m3", "South")],
        agreement=[
            (1, "2020-01-01", "2021-01-01", "m1", "P1", "A"),
            (2, "2021-01-01", None, "m1", "P3", "A"),
            (3, "2020-06-01", None, "m2", "P2", "B"),
            (4, "2019-06-01", "2020-06-01", "m2", "P1", "B"),
            (5, "2020-01-01", None, "m4", "P2", "C"),
            (6, "2020-01-01", None, "m3", "P9", "D"),
            (7, "2020-01-01", "TBC", "m3", "P1", "D"),
        ],
    )
    return str(landing_dir), reference_dir, str(tmp_path / "out")


def command(spark, name, landing_dir, reference_dir, output_dir):
    options = [
        "--files",
        landing_dir,
        "--reference",
        reference_dir,
        "--output-dir",
        output_dir,
        "--snapshot-day",
        "2021-01-01",
    ]
    cli.main([name, *options], spark)
    return Lake(spark, output_dir)


def reports(lake):
    return [rows(table.read()) for table in lake.reports]


def get_logged_files(lake):
    return [name for name, _ in rows(lake.ledger.read())]


def test_run_command_publishes_reports_and_accounts_for_all_input(spark, paths):
    lake = command(spark, "run", *paths)
    assert reports(lake) == EXPECTED_REPORTS
    assert get_logged_files(lake) == ["a.json", "b.json", "c.json"]
    assert rows(lake.rejected_files.read().select("file_name", "reason")) == [
        ("d.json", "bad_json")
    ]
    failed_rows_df = lake.failed_rows.read().select("source_file", "reason")
    assert rows(failed_rows_df) == [("a.json", "bad_time"), ("b.json", "null_value")]
    assert rows(lake.malformed_agreements.read().select("agreement_id", "reason")) == [
        (7, "bad_end")
    ]
    assert {
        path.parent.name for path in list_data_files(lake.half_hour_totals.path)
    } == {f"date={FIRST}", f"date={SECOND}"}


def test_rerun_leaves_reports_unchanged_and_appends_to_ledger(spark, paths):
    initial_ledger_files = list_data_files(run_batch(spark, *paths, FIRST).ledger.path)
    lake = run_batch(spark, *paths, FIRST)
    assert reports(lake) == EXPECTED_REPORTS
    assert get_logged_files(lake) == sorted(["a.json", "b.json", "c.json"] * 2)
    assert initial_ledger_files < list_data_files(lake.ledger.path)


def test_run_fails_on_write_error_and_completes_on_retry(spark, paths):
    lake = Lake(spark, paths[2])
    blocking_file = Path(lake.product_days.path, "in the way")
    write_landing_file(blocking_file.parent, blocking_file.name, "")
    with pytest.raises(NotATableError):
        run_batch(spark, *paths, FIRST)
    assert lake.half_hour_totals.exists() and not lake.ledger.exists()

    blocking_file.unlink()
    run_batch(spark, *paths, FIRST)
    assert reports(lake) == EXPECTED_REPORTS
    assert get_logged_files(lake) == ["a.json", "b.json", "c.json"]


def test_failed_update_leaves_files_pending(spark, paths):
    lake = Lake(spark, paths[2])
    blocking_file = Path(lake.product_days.path, "in the way")
    write_landing_file(blocking_file.parent, blocking_file.name, "")
    with pytest.raises(NotATableError):
        command(spark, "update", *paths)
    assert lake.half_hour_totals.exists() and not lake.ledger.exists()

    blocking_file.unlink()
    assert reports(command(spark, "update", *paths)) == EXPECTED_REPORTS
    assert get_logged_files(lake) == ["a.json", "b.json", "b2.json", "c.json"]


def test_update_after_full_run_rewrites_only_affected_date_partition(spark, paths):
    lake = command(spark, "run", *paths)
    unaffected_files = {
        path
        for path in list_data_files(lake.folder)
        if path.parent.name == f"date={FIRST}"
    }
    write_landing_file(Path(paths[0]), "e.json", envelope([[MIDNIGHT, 1.0, "m2"]]))

    command(spark, "update", *paths)

    totals, averages, snapshot, product_days = reports(lake)
    assert totals == [(at(EARLY), 3, 5.5), (at(MIDNIGHT), 2, 3.0)]
    assert averages[2:] == [(at(MIDNIGHT), "Fixed", 5 / 3), (at(MIDNIGHT), "Flex", 1.0)]
    assert snapshot == EXPECTED_REPORTS[2]
    assert product_days[1::2] == [("Fixed", SECOND, 2, 5.0), ("Flex", SECOND, 1, 1.0)]
    assert len(unaffected_files) == 3 and unaffected_files < list_data_files(
        lake.folder
    )


def test_update_includes_files_loaded_by_intervening_full_run(spark, paths):
    assert reports(command(spark, "update", *paths)) == EXPECTED_REPORTS
    write_landing_file(Path(paths[0]), "e.json", envelope([[MIDNIGHT, 1.0, "m2"]]))
    command(spark, "run", *paths)
    write_landing_file(Path(paths[0]), "f.json", envelope([[MIDNIGHT, 0.5, "m3"]]))
    assert rows(command(spark, "update", *paths).half_hour_totals.read())[1] == (
        at(MIDNIGHT),
        3,
        3.5,
    )


@pytest.mark.parametrize("first_command", ["run", "update"])
def test_update_matches_full_run_after_readings_are_removed_from_files(
    spark, paths, tmp_path, first_command
):
    landing_dir, reference_dir, _ = paths
    write_landing_file(
        Path(landing_dir), "e.json", envelope([["2021-01-05 00:00:00", 7.0, "m1"]])
    )
    command(spark, first_command, *paths)
    write_landing_file(
        Path(landing_dir),
        "a.json",
        envelope([[EARLY, 1.0, "m1"], ["2021-01-03 00:00:00", 2.0, "m1"]]),
        "2099-01-01",
    )
    write_landing_file(
        Path(landing_dir), "c.json", envelope([[EARLY, 0.5, "m3"]]), "2099-01-01"
    )
    write_landing_file(Path(landing_dir), "e.json", "made-up damage", "2099-01-01")

    updated_reports = reports(command(spark, "update", *paths))

    assert updated_reports[0] == [
        (at(EARLY), 3, 9.5),
        (at(MIDNIGHT), 1, None),
        (at("2021-01-03"), 1, 2.0),
    ]
    assert updated_reports == reports(
        command(spark, "run", landing_dir, reference_dir, str(tmp_path / "fresh"))
    )


def test_update_backfills_past_days_when_agreements_change(spark, paths):
    command(spark, "update", *paths)
    write_table(
        Path(paths[1], "agreement.parquet"),
        "agreement",
        [(1, "2020-01-01", None, "m1", "P2", "A")],
    )
    assert rows(command(spark, "update", *paths).product_days.read()) == [
        ("Flex", FIRST, 1, 1),
        ("Flex", SECOND, 1, 2),
    ]


def test_named_job_accepts_cli_parameters(spark, paths, tmp_path):
    output_path = str(tmp_path / "saved")
    cli.main(
        [
            "active_agreements",
            paths[1],
            "--snapshot-day",
            "2020-03-01",
            "--save-to",
            output_path,
        ],
        spark,
    )
    assert rows(spark.read.parquet(output_path)) == [
        (1, "m1", "Fixed", 0),
        (4, "m2", "Fixed", 0),
    ]

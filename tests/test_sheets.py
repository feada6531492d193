"""Tests that packing readings into day blocks is lossless and matches row-level deduplication."""

import random
from datetime import timedelta

import pytest

from tests.support import at, make_raw_rows, make_df, rows, make_reading_series
from wattmill.operators.readings import get_changed_readings, to_reading_rows
from wattmill.operators.sheets import (
    FILE_PRECEDENCE,
    POSITION_PRECEDENCE,
    build_clean_day_blocks,
    upsert_day_blocks,
    get_day_block_changes,
)


def build_sheets(spark, raw_rows, **options):
    return build_clean_day_blocks(make_df(spark, "raw_readings", raw_rows), **options)


def apply_rows_sequentially(raw_rows):
    """Return the latest reading per meter and timestamp, applying rows in file name and position order."""
    sorted_rows = sorted(raw_rows, key=lambda row: row[3:5])
    latest_by_key = {
        (meter, at(timestamp)): (value, file_name)
        for timestamp, value, meter, file_name, *_ in sorted_rows
    }
    return sorted((*key, *reading) for key, reading in latest_by_key.items())


@pytest.fixture(scope="module")
def jumbled():
    """Return shuffled synthetic rows with duplicate keys and aligned and unaligned timestamps spanning the epoch."""
    rng = random.Random(7)

    def make_random_entry():
        timestamp = at("1969-12-31") + timedelta(
            seconds=1800 * rng.randrange(96) + rng.choice([0, 0, 0, 1, 1799])
        )
        return (
            str(timestamp),
            rng.choice([None, rng.random(), -1e300]),
            rng.choice("mmn"),
        )

    raw_rows = [
        row
        for file_index in range(30)
        for row in make_raw_rows(
            [make_random_entry() for _ in range(80)], f"{file_index}.json"
        )
    ]
    return rng.sample(raw_rows * 2, len(raw_rows) * 2)


@pytest.mark.parametrize("keep_positions", [False, True])
def test_deduplication_keeps_last_row_by_file_name_and_position(
    spark, jumbled, keep_positions
):
    assert rows(
        to_reading_rows(build_sheets(spark, jumbled, keep_positions=keep_positions))
    ) == apply_rows_sequentially(jumbled)


def test_upserting_split_input_matches_single_pass_deduplication(spark, jumbled):
    first_df, second_df = (
        build_sheets(spark, subset, keep_positions=True)
        for subset in (jumbled[:900], jumbled[900:])
    )
    for stored_df, incoming_df in ((first_df, second_df), (second_df, first_df)):
        assert rows(
            to_reading_rows(
                upsert_day_blocks(stored_df, incoming_df, POSITION_PRECEDENCE)
            )
        ) == apply_rows_sequentially(jumbled)


def test_repeatedly_resent_day_deduplicates_to_one_block(spark):
    raw_rows = [
        row
        for file_index in range(500)
        for row in make_raw_rows(
            make_reading_series("m", "2021-01-01", [file_index] * 48),
            f"{file_index:03}.json",
        )
    ]
    assert rows(
        build_sheets(spark, raw_rows).select("source_file", "slots", "slot_kwh")
    ) == [("499.json", 2**48 - 1, [499.0] * 48)]


def test_changes_distinguish_update_of_null_from_insert(spark):
    stored_rows = make_raw_rows(
        make_reading_series("m", "2021-01-01", [1.0, None]), "a.json"
    )
    stored_rows += make_raw_rows(
        make_reading_series("m", "2021-01-01", [..., ..., 3.0]), "c.json"
    )
    incoming_rows = make_raw_rows(
        make_reading_series("m", "2021-01-01", [None, 6.0, 7.0, 8.0]), "b.json"
    )
    changes_df = get_changed_readings(
        get_day_block_changes(
            build_sheets(spark, stored_rows),
            build_sheets(spark, incoming_rows),
            FILE_PRECEDENCE,
        )
    )
    assert rows(changes_df.drop("meterpoint_id", "source_file")) == [
        (at("2021-01-01 00:00"), None, "update", 1.0),
        (at("2021-01-01 00:30"), 6.0, "update", None),
        (at("2021-01-01 01:30"), 8.0, "insert", None),
    ]

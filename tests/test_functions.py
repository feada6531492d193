"""Tests for the parsing, date/time and aggregation functions."""

import math
import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col

from tests.awkward import INVALID_DATES, INVALID_TIMESTAMPS
from tests.support import at, make_df, rows
from wattmill.functions import times
from wattmill.functions.energy import mean_kwh, sum_kwh
from wattmill.functions.json_text import finite_number
from wattmill.schemas import DOUBLE, LONG, STRING, schema


def apply_column_function(spark, column_fn, texts):
    input_df = make_df(spark, schema(text=STRING), [(text,) for text in texts])
    return dict(rows(input_df.select("text", column_fn(col("text")).alias("result"))))


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    valid = {
        "2021-01-01 00:30:00": at("2021-01-01 00:30"),
        "  2021-01-01T00:30:00 ": at("2021-01-01 00:30"),
        "2020-02-29 23:59:59": at("2020-02-29 23:59:59"),
        "0001-01-01 00:00:00": datetime.min,
        # This time falls in a DST gap in the session time zone.
        "2020-09-27 03:00:00": at("2020-09-27 03:00"),
    }
    invalid = dict.fromkeys(
        [*INVALID_TIMESTAMPS, "0000-01-01 00:00:00", "２０２１-01-01 00:00:00", "now"]
    )
    assert (
        apply_column_function(spark, times.parse_time, valid | invalid)
        == valid | invalid
    )


def test_parse_date_accepts_only_valid_dates_in_expected_format(spark):
    expected = {
        "2020-02-29": date(2020, 2, 29),
        "9999-12-31": date.max,
    } | dict.fromkeys([*INVALID_DATES, None])
    assert apply_column_function(spark, times.parse_date, expected) == expected


def test_ledger_timestamps_round_trip_in_utc(spark):
    non_utc_time = datetime(2021, 1, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    timestamps = [
        times.format_ledger_timestamp(non_utc_time),
        times.format_ledger_timestamp(at("2021-01-01 12:00:00.000250")),
    ]
    assert apply_column_function(spark, times.parse_log_time, timestamps) == {
        "2021-01-01 12:00:00": at("2021-01-01 12:00"),
        "2021-01-01 12:00:00.000250": at("2021-01-01 12:00:00.000250"),
    }


def test_calendar_functions_round_down_before_and_after_epoch(spark):
    input_df = make_df(
        spark, schema(text=STRING), [("1969-12-31 23:45:00",), ("2021-01-03 00:00:00",)]
    )
    timestamp = times.parse_time("text")
    day = times.utc_date(timestamp)
    slot = times.slot_index(timestamp)
    columns = [
        day,
        slot,
        times.slot_start(day, slot),
        times.on_grid(timestamp),
        times.week_start(day),
    ]
    assert rows(input_df.select(*columns)) == [
        (date(1969, 12, 31), 47, at("1969-12-31 23:30"), False, date(1969, 12, 29)),
        (date(2021, 1, 3), 0, at("2021-01-03"), True, date(2020, 12, 28)),
    ]


def test_finite_number_accepts_only_finite_decimals(spark):
    expected = {"1": 1.0, "-0.25": -0.25, "1.5E2": 150.0}
    expected |= dict.fromkeys(
        [
            "ERR",
            "",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            "true",
            "[1]",
            "1,5",
            None,
        ]
    )
    assert apply_column_function(spark, finite_number, expected) == expected


def test_watt_hour_sums_are_exact_regardless_of_partitioning(spark):
    watt_hours = random.Random(0).choices(range(5000), k=5000)
    kwh_df = make_df(
        spark, schema(kwh=DOUBLE), [(value / 1000,) for value in watt_hours]
    )
    totals = {
        kwh_df.repartition(num_partitions).agg(sum_kwh("kwh")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {sum(watt_hours) / 1000}


def test_weighted_aggregates_preserve_tiny_and_huge_values(spark):
    input_rows = [
        ("tiny", 1e-7, 2),
        ("tiny", 4e-7, 1),
        ("tiny", None, 5),
        ("huge", 1.5e307, 2),
        ("none", None, 1),
    ]
    grouped = make_df(
        spark, schema(name=STRING, kwh=DOUBLE, weight=LONG), input_rows
    ).groupBy("name")
    huge_row, null_row, tiny_row = rows(
        grouped.agg(sum_kwh("kwh", "weight"), mean_kwh("kwh", "weight"))
    )
    assert (huge_row, null_row) == (("huge", 3e307, 1.5e307), ("none", None, None))
    assert math.isclose(tiny_row[1], 6e-7) and math.isclose(tiny_row[2], 2e-7)

"""Tests for physical plan properties that only matter at scale and could otherwise regress unnoticed."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from tests.support import get_executed_plan
from wattmill.operators.agreements import with_region
from wattmill.operators.files import decode_files, decoded_rows
from wattmill.operators.sheets import build_clean_day_blocks
from wattmill.plans import consumption, quality, series, storage
from wattmill.sources.tables import InputTables


@pytest.fixture
def tables(spark, small_tables):
    return InputTables(spark, small_tables)


def test_timestamps_are_parsed_once_and_shuffled_rows_are_packed_or_narrow(tables):
    plan = get_executed_plan(build_clean_day_blocks(tables.raw_readings()))
    on_grid_plan, off_grid_plan, _ = plan.split("FileScan")
    assert (
        on_grid_plan.count("Exchange") == 3
        and "partial_max_by" in on_grid_plan.split("Exchange")[-1]
    )
    assert (
        off_grid_plan.count("Exchange") == 1
        and "slot_kwh" not in off_grid_plan.split("Exchange")[-1]
    )
    assert (
        on_grid_plan.count("RLIKE") == off_grid_plan.count("RLIKE") == 1
        and "received_at" not in plan
    )


@pytest.mark.parametrize(
    "job", [quality.daily_completeness, series.estimated_daily_consumption]
)
def test_date_filter_is_pushed_down_to_raw_readings_scan(
    spark, small_tables, settings, job
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: \[.*?\]", get_executed_plan(job(spark, small_tables))
        )
    )
    assert (
        "GreaterThanOrEqual(interval_start,2020-12-07)" in pushed_filters
        and "(interval_start,2021-01-10~)" in pushed_filters
    )


def test_valid_file_is_parsed_once_without_shuffle(tables):
    plan = get_executed_plan(decoded_rows(decode_files(tables.read("reading_files"))))
    assert (
        len(re.findall(r"from_json\(StructField\(framed,ArrayType\(StructType", plan))
        == 1
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_top_n_limit_per_region_is_applied_before_shuffle(spark, small_tables):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(consumption.top_consumers(spark, small_tables)),
    )


def test_date_range_query_prunes_partitions_and_columns(spark, small_tables):
    totals_df = storage.date_range_consumption(
        spark, small_tables, first_day=date(2021, 1, 2)
    )
    assert {path.split("/")[-2] for path in totals_df.inputFiles()} == {
        "date=2021-01-02",
        "date=2021-01-03",
    }
    assert "source_file" not in get_executed_plan(totals_df)


def test_region_lookup_uses_skew_join_when_meterpoints_cannot_be_broadcast(
    spark, tables, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_meter_id = when(col("id") % 10 == 0, col("id").cast("string")).otherwise(
        "hot"
    )
    joined_df = with_region(
        spark.range(0, 50_000, 1, 8).withColumn("meterpoint_id", skewed_meter_id),
        tables.read("meterpoint"),
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_outliers_add_one_shuffle_and_exclude_monthly_arrays_from_slot_aggregates(
    spark, tables, small_tables
):
    plan = get_executed_plan(series.consumption_outliers(spark, small_tables))
    assert (
        plan.count("Exchange")
        == get_executed_plan(build_clean_day_blocks(tables.raw_readings())).count(
            "Exchange"
        )
        + 1
    )
    slot_aggregates = re.findall(r"Aggregate\(keys=\[meterpoint_id#\d+, slot#.*", plan)
    assert slot_aggregates and not any("days#" in node for node in slot_aggregates)

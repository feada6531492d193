"""Jobs on stored tables: incremental loads, backfill, range reads, compaction, erasure and export.

A job that modifies a table first initializes it from the input tables if it is missing from the output directory.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, count_distinct, lit

from wattmill.functions.energy import sum_kwh
from wattmill.functions.masks import clear_bits
from wattmill.functions.times import days_between, timestamp_literal, utc_date
from wattmill.jobs import erasure, export, incremental, loading, maintenance
from wattmill.operators import reports
from wattmill.operators.agreements import compute_tariff_weights
from wattmill.operators.files import decoded_rows
from wattmill.operators.raw_rows import filter_date_range, get_valid_rows
from wattmill.operators.readings import get_changed_readings, meter_days
from wattmill.operators.sheets import build_clean_day_blocks, unpack_day_blocks
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL
from wattmill.sinks.lake import Lake
from wattmill.sinks.scratch import materialize
from wattmill.sources.tables import InputTables


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge new files, and files modified since they were logged, into the stored readings.

    Returns the inserted and updated readings with their previous values.
    """
    tables = InputTables(spark, data_dir)
    lake = Lake(spark, output_dir)
    lake.ledger.create_if_absent(tables.ledger())
    with incremental.pending_load(tables.reading_files(input_dir), lake) as load:
        return get_changed_readings(materialize(load.changes(), "changes"))


def merge_files_into_history(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert newly landed files, including late readings and corrections, into the stored history.

    Returns the merged table's reading count, total consumption, and inserted and replaced row counts per day.
    """
    tables = InputTables(spark, data_dir)
    lake = Lake(spark, output_dir)
    lake.readings.create_if_absent(build_clean_day_blocks(tables.raw_readings()))
    with loading.decoded_files(tables.reading_files(input_dir), lake) as decoded:
        changes = incremental.merge_files(decoded_rows(decoded), lake.readings)
    inserted_count = F.sum(bit_count(clear_bits("slots", "stored_slots")))
    replaced_count = F.sum(bit_count("slots")) - inserted_count
    change_counts = changes.groupBy("date").agg(
        inserted_count.alias("inserted"), replaced_count.alias("replaced")
    )
    return (
        unpack_day_blocks(lake.readings.read())
        .groupBy("date")
        .agg(count("*").alias("readings"), sum_kwh(VALUE_COL).alias("total_kwh"))
        .join(change_counts, "date", "left")
        .fillna(0, ["inserted", "replaced"])
        .select("date", "readings", "inserted", "replaced", "total_kwh")
    )


def incremental_half_hour_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    received_since: datetime = datetime(2021, 1, 10, 12),
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored readings and half-hour totals with rows received at or after `received_since`.

    Returns all stored totals, with the affected intervals flagged as `refreshed`.
    """
    raw_readings = InputTables(spark, data_dir).raw_readings()
    lake = Lake(spark, output_dir)
    is_new = col("received_at") >= timestamp_literal(received_since)
    lake.readings.create_if_absent(
        build_clean_day_blocks(raw_readings.filter(~is_new), keep_positions=True)
    )
    lake.half_hour_totals.create_if_absent(
        reports.half_hour_totals(lake.readings.read())
    )
    refreshed_intervals = incremental.refresh_half_hours(
        raw_readings.filter(is_new), lake
    ).withColumn("refreshed", lit(True))
    return (
        lake.half_hour_totals.read()
        .join(refreshed_intervals, TIME_COL, "left")
        .fillna({"refreshed": False})
    )


def backfill_product_days(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2020, 12, 21),
    last_day: date = date(2020, 12, 27),
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the daily tariff totals for a date range, attributing readings by agreement validity dates."""
    tables = InputTables(spark, data_dir)
    lake = Lake(spark, output_dir)
    raw_readings = tables.raw_readings()
    reference = tables.reference()
    lake.product_days.create_if_absent(
        reports.product_daily_totals(
            build_clean_day_blocks(raw_readings), compute_tariff_weights(reference)
        )
    )
    day_blocks = build_clean_day_blocks(
        filter_date_range(raw_readings, first_day, last_day)
    )
    incremental.backfill_product_days(day_blocks, reference, lake, first_day, last_day)
    return lake.product_days.read()


def date_range_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2021, 1, 1),
    last_day: date = date(2021, 1, 3),
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate stored readings per meter and day, pruning partitions outside the date range."""
    readings_table = Lake(spark, output_dir).readings
    readings_table.create_if_absent(
        build_clean_day_blocks(InputTables(spark, data_dir).raw_readings())
    )
    return meter_days(
        unpack_day_blocks(readings_table.read(days_between(first_day, last_day)))
    )


def compact_stored_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compact the small files that daily appends create in the delivered rows table.

    Returns daily control totals for the compacted table, with file counts before and after compaction.
    """
    table = Lake(spark, output_dir).delivered_rows
    if not table.exists():
        maintenance.append_by_delivery_day(
            table, get_valid_rows(InputTables(spark, data_dir).raw_readings())
        )
    file_counts_before = maintenance.compact(table, target_bytes)
    totals = (
        table.scan()
        .groupBy("date")
        .agg(count("*").alias("row_count"), *_meter_consumption_aggregates())
    )
    for file_counts, col_name in (
        (file_counts_before, "files_before"),
        (maintenance.file_counts(table), "files_after"),
    ):
        totals = totals.join(
            file_counts.select("date", col("files").alias(col_name)), "date"
        )
    return totals


def closed_account_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = date(2021, 1, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Delete only the stored readings that belong to accounts closed on or before `cut_off`.

    Returns the `erased` count and control totals for the remaining readings per day.
    """
    tables = InputTables(spark, data_dir)
    lake = Lake(spark, output_dir)
    lake.readings.create_if_absent(build_clean_day_blocks(tables.raw_readings()))
    erased_counts = erasure.erase_closed_accounts(lake, tables.reference(), cut_off)
    remaining_by_date = meter_days(unpack_day_blocks(lake.readings.read())).groupBy(
        "date"
    )
    totals = remaining_by_date.agg(
        F.sum("readings").alias("readings"),
        count("*").alias("meterpoint_count"),
        sum_kwh("total_kwh").alias("total_kwh"),
    )
    return erased_counts.join(totals, "date", "full").fillna(
        0, ["erased", "readings", "meterpoint_count"]
    )


def region_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the readings partitioned by region and return control totals for the exported data."""
    tables = InputTables(spark, data_dir)
    lake = Lake(spark, output_dir)
    export.export_by_region(
        build_clean_day_blocks(tables.raw_readings()), tables.read("meterpoint"), lake
    )
    by_region_and_date = lake.region_export.read().groupBy(
        "region", utc_date(TIME_COL).alias("date")
    )
    return by_region_and_date.agg(
        count("*").alias("readings"), *_meter_consumption_aggregates()
    )


def _meter_consumption_aggregates() -> list[Column]:
    return [
        count_distinct(METER_COL).alias("meterpoint_count"),
        sum_kwh(VALUE_COL).alias("total_kwh"),
    ]

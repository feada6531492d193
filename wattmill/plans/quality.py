"""Data quality jobs that validate raw readings and measure delivery completeness and latency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattmill.jobs.loading import quarantine_rows
from wattmill.operators import deliveries, quality, repairs
from wattmill.operators.agreements import get_usable_agreements
from wattmill.operators.raw_rows import filter_date_range
from wattmill.operators.sheets import build_clean_day_blocks
from wattmill.sinks.lake import Lake
from wattmill.sinks.scratch import materialize
from wattmill.sources.tables import InputTables


def quarantine_readings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run schema, null, format and range checks on the raw readings and quarantine the rows that fail."""
    lake = Lake(spark, output_dir)
    quarantine_rows(InputTables(spark, data_dir).read_checked("raw_readings"), lake)
    return lake.failed_rows.read()


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, malformed, out-of-range and duplicate rows per delivery date."""
    return quality.compute_daily_quality(InputTables(spark, data_dir).raw_readings())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings with conflicting values, which deduplication hides."""
    return quality.find_conflicting_duplicates(
        InputTables(spark, data_dir).raw_readings()
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, superseded and retained rows and the distinct meters in each source file."""
    return quality.compute_file_lineage(InputTables(spark, data_dir).raw_readings())


def daily_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2020, 12, 7),
    last_day: date = date(2021, 1, 10),
) -> DataFrame:
    """Count how many of the 48 expected daily readings arrived from each meter with an active agreement."""
    tables = InputTables(spark, data_dir)
    day_blocks = build_clean_day_blocks(
        filter_date_range(tables.raw_readings(), first_day, last_day)
    )
    return deliveries.compute_daily_completeness(
        day_blocks, get_usable_agreements(tables.reference()), first_day, last_day
    )


def silent_meters(
    spark: SparkSession,
    data_dir: str,
    *,
    report_day: date = date(2021, 1, 10),
    days: int = 7,
) -> DataFrame:
    """Find meters with an active agreement but no readings in the `days` days ending on `report_day`."""
    tables = InputTables(spark, data_dir)
    return deliveries.find_silent_meters(
        tables.raw_readings(),
        get_usable_agreements(tables.reference()),
        report_day,
        days,
    )


def delivery_latency(
    spark: SparkSession, data_dir: str, *, deadline_hours: float = 48.0
) -> DataFrame:
    """Compute delivery latency and the number of readings that miss the deadline, per reading date."""
    first_deliveries = materialize(
        deliveries.first_deliveries(InputTables(spark, data_dir).raw_readings()),
        "first-deliveries",
    )
    return deliveries.compute_delivery_latency(first_deliveries, deadline_hours)


def late_data_restatements(
    spark: SparkSession, data_dir: str, *, first_report_hours: float = 36.0
) -> DataFrame:
    """Show how late-arriving files and corrections changed each daily total after it was first reported."""
    return deliveries.compute_restatements(
        InputTables(spark, data_dir).raw_readings(), first_report_hours
    )


def heavy_sending_meters(
    spark: SparkSession, data_dir: str, *, min_percent: float = 2.0
) -> DataFrame:
    """Find meters that send at least `min_percent` of a day's rows, e.g. due to a gateway in a resend loop."""
    return deliveries.find_heavy_hitters(
        InputTables(spark, data_dir).raw_readings(), min_percent
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under a new name, which the ingestion ledger cannot detect."""
    return repairs.find_duplicate_files(InputTables(spark, data_dir).raw_readings())


def meter_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match malformed meter IDs to registered IDs and count the readings each correction would recover."""
    tables = InputTables(spark, data_dir)
    return repairs.suggest_meter_id_repairs(
        tables.raw_readings(), tables.read("meterpoint")
    )

"""Jobs that publish the four reports, together or individually, and return the stored results."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wattmill.functions.energy import sum_kwh
from wattmill.functions.times import timestamp_literal
from wattmill.jobs import batch, incremental
from wattmill.operators import reports
from wattmill.operators.agreements import stage_agreements, compute_tariff_weights
from wattmill.operators.raw_rows import filter_date_range
from wattmill.operators.sheets import build_clean_day_blocks
from wattmill.operators.unions import tagged_union
from wattmill.schemas import METER_COL, TIME_COL
from wattmill.sinks.lake import Lake
from wattmill.sinks.table import StoredTable
from wattmill.sources.database import Database
from wattmill.sources.tables import InputTables

SNAPSHOT_DAY = date(2021, 1, 1)


class _SimulatedInterruption(Exception):
    """Raised to interrupt a batch run when testing failure recovery."""


def meter_batch_run(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    database: Database | None = None,
    output_dir: str | None = None,
    snapshot_day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Run the full batch pipeline, and return the rows of the four stored reports tagged by `table_name`.

    Files and reference tables come from `input_dir` and `database` if given, otherwise from `data_dir`.
    If the output directory has no ledger, it is initialised from the one in `data_dir`.
    """
    tables = InputTables(spark, data_dir)
    lake = Lake(spark, output_dir)
    lake.ledger.create_if_absent(tables.ledger())
    batch.run_batch(
        spark,
        tables.reading_files(input_dir),
        database or data_dir,
        lake.folder,
        snapshot_day,
    )
    return _read_stored_reports(lake)


def meter_incremental_run(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run_at: datetime = datetime(2021, 1, 15),
    output_dir: str | None = None,
    snapshot_day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Incrementally update the four reports from new or changed files, and return the same result as a full run.

    If the output directory has no ledger, an initial load first processes the files modified before `first_run_at`.
    """
    files = InputTables(spark, data_dir).reading_files()
    lake = Lake(spark, output_dir)
    if not lake.ledger.exists():
        incremental.run_increment(
            spark,
            _filter_modified_before(files, first_run_at),
            data_dir,
            lake.folder,
            snapshot_day,
        )
    return _read_stored_reports(
        incremental.run_increment(spark, files, data_dir, lake.folder, snapshot_day)
    )


def meter_batch_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run_at: datetime = datetime(2021, 1, 15),
    output_dir: str | None = None,
    snapshot_day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Simulate a failure during publishing, recover from it, and return control totals for the stored tables.

    The first run processes the files modified before `first_run_at`. The second processes all files but is
    interrupted after its first report. The third recovers using only the state in the output directory.
    """
    tables = InputTables(spark, data_dir)
    lake = Lake(spark, output_dir)
    files = tables.reading_files()

    def interrupt_run(table: StoredTable) -> None:
        raise _SimulatedInterruption(table.name)

    batch.run_batch(
        spark,
        _filter_modified_before(files, first_run_at),
        data_dir,
        lake.folder,
        snapshot_day,
    )
    with suppress(_SimulatedInterruption):
        batch.run_batch(
            spark,
            files,
            data_dir,
            lake.folder,
            snapshot_day,
            on_published=interrupt_run,
        )
    batch.run_batch(spark, files, data_dir, lake.folder, snapshot_day)
    return tagged_union(
        {
            table.name: _compute_control_totals(table)
            for table in [*lake.reports, lake.ledger]
        },
        "table_name",
    )


def half_hour_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish total consumption and the number of reporting meters for every half hour."""
    day_blocks = build_clean_day_blocks(InputTables(spark, data_dir).raw_readings())
    return batch.publish_half_hour_totals(Lake(spark, output_dir), day_blocks).read()


def product_half_hour_average(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the average consumption per tariff name for every half hour."""
    tables = InputTables(spark, data_dir)
    day_blocks = build_clean_day_blocks(tables.raw_readings())
    weights = compute_tariff_weights(tables.reference())
    return batch.publish_product_averages(
        Lake(spark, output_dir), day_blocks, weights
    ).read()


def active_agreements(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = SNAPSHOT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the agreements that start before `snapshot_day` and either end after it or are open-ended."""
    reference = InputTables(spark, data_dir).reference()
    return batch.publish_snapshot(
        Lake(spark, output_dir), reference, snapshot_day
    ).read()


def product_daily_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish consumption and meter counts per tariff name and day."""
    tables = InputTables(spark, data_dir)
    day_blocks = build_clean_day_blocks(tables.raw_readings())
    weights = compute_tariff_weights(tables.reference())
    return batch.publish_product_days(
        Lake(spark, output_dir), day_blocks, weights
    ).read()


def product_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run_at: datetime = datetime(2021, 1, 1),
    refresh_from: date = date(2020, 12, 28),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert recomputed daily tariff totals for dates on or after `refresh_from`, keeping all other rows.

    If the table does not exist, it is first created from the rows received before `first_run_at`.
    """
    tables = InputTables(spark, data_dir)
    lake = Lake(spark, output_dir)
    raw_readings = tables.raw_readings()
    weights = compute_tariff_weights(tables.reference())
    initial_blocks = build_clean_day_blocks(
        raw_readings.filter(col("received_at") < timestamp_literal(first_run_at))
    )
    lake.product_days.create_if_absent(
        reports.product_daily_totals(initial_blocks, weights)
    )
    recent_blocks = build_clean_day_blocks(
        filter_date_range(raw_readings, refresh_from)
    )
    return batch.publish_product_days(lake, recent_blocks, weights).read()


def readings_with_agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to every agreement for its meter, returning the detail rows behind both tariff reports."""
    tables = InputTables(spark, data_dir)
    return reports.join_readings_to_agreements(
        build_clean_day_blocks(tables.raw_readings()),
        stage_agreements(tables.reference()),
    )


def unattributed_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumption excluded from the tariff reports because its meter has no usable agreement."""
    tables = InputTables(spark, data_dir)
    return reports.find_unattributed_consumption(
        build_clean_day_blocks(tables.raw_readings()), tables.reference()
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily metered consumption against the tariff totals."""
    tables = InputTables(spark, data_dir)
    return reports.reconcile_daily_totals(
        build_clean_day_blocks(tables.raw_readings()),
        compute_tariff_weights(tables.reference()),
    )


def _filter_modified_before(files: DataFrame, cutoff: datetime) -> DataFrame:
    return files.filter(col("modified_at") < timestamp_literal(cutoff))


def _read_stored_reports(lake: Lake) -> DataFrame:
    report_rows = tagged_union(
        {table.name: table.read() for table in lake.reports}, "table_name"
    )
    key_cols = (TIME_COL, "date", "display_name", "agreement_id", METER_COL)
    return report_rows.select(
        "table_name",
        *key_cols,
        "is_variable",
        "meterpoint_count",
        "total_kwh",
        "avg_kwh",
    )


def _compute_control_totals(table: StoredTable) -> DataFrame:
    def get_first_existing_col(*col_names: str) -> Column:
        return next(
            (col(name) for name in col_names if name in table.schema.names),
            lit(None).cast("long"),
        )

    return table.read().agg(
        count("*").alias("row_count"),
        F.sum(get_first_existing_col("meterpoint_count")).alias("meter_sum"),
        sum_kwh(get_first_existing_col("total_kwh", "avg_kwh")).alias("kwh_sum"),
    )

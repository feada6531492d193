"""Jobs that write, query and audit the ledger of processed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmill.functions.times import utc_now
from wattmill.operators import ledger
from wattmill.operators.sheets import build_clean_day_blocks
from wattmill.sinks.lake import Lake
from wattmill.sources.tables import InputTables


def ledger_append(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append an entry for each file that contributed a reading, and summarise the stored ledger by file name.

    If the output directory has no ledger, it is initialised from the one in `data_dir`.
    """
    tables = InputTables(spark, data_dir)
    ledger_table = Lake(spark, output_dir).ledger
    ledger_table.create_if_absent(tables.ledger())
    now = utc_now()
    ledger_table.append(
        ledger.build_ledger_entries(
            ledger.get_source_files(build_clean_day_blocks(tables.raw_readings())), now
        )
    )
    return ledger.summarise_run(ledger_table.read(), now)


def ledger_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each input file as done, new, or changed since it was logged."""
    tables = InputTables(spark, data_dir)
    return ledger.file_status(tables.read("reading_files"), tables.ledger()).drop(
        "modified_at"
    )


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, duplicate and orphaned ledger entries."""
    tables = InputTables(spark, data_dir)
    return ledger.audit_ledger(
        tables.ledger(), tables.raw_readings(), tables.read("reading_files")
    )

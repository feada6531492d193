"""Jobs that load and stage the reading files and reference tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattmill.jobs import loading
from wattmill.operators import agreements, files, readings
from wattmill.operators.joins import join_lookup
from wattmill.operators.sheets import build_clean_day_blocks
from wattmill.operators.unions import tagged_union
from wattmill.sinks.lake import Lake
from wattmill.sinks.scratch import materialize
from wattmill.sources.database import Database
from wattmill.sources.tables import InputTables


def load_reading_files(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load readings from JSON files, deduplicated by meter and timestamp and tagged with their source file.

    Files are read from `input_dir` if given, otherwise from the `reading_files` table. Invalid
    files are skipped and recorded in quarantine.
    """
    input_files = InputTables(spark, data_dir).reading_files(input_dir)
    with loading.decoded_files(input_files, Lake(spark, output_dir)) as decoded:
        return readings.to_reading_rows(
            materialize(build_clean_day_blocks(files.decoded_rows(decoded)), "sheets")
        )


def file_intake_report(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each JSON file's load status or rejection reason, and the readings it contributes."""
    return loading.build_ingestion_report(
        InputTables(spark, data_dir).reading_files(input_dir), Lake(spark, output_dir)
    )


def recent_files_load(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = datetime(2021, 1, 17, 12),
    hours: float = 24.0,
    input_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load only files modified within a lookback window of `hours` ending at `now`; other files are not parsed."""
    recent_files = files.filter_recent_files(
        InputTables(spark, data_dir).reading_files(input_dir), now, hours
    )
    with loading.decoded_files(recent_files, Lake(spark, output_dir)) as decoded:
        accepted_files = files.get_accepted_files(decoded).withColumnRenamed(
            "file_name", "source_file"
        )
        day_blocks = join_lookup(
            build_clean_day_blocks(files.decoded_rows(decoded)),
            accepted_files,
            "source_file",
        )
        return readings.to_reading_rows(
            materialize(day_blocks, "sheets"), "modified_at"
        )


def rejected_reading_files(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine files that fail validation, and return their names and rejection reasons."""
    lake = Lake(spark, output_dir)
    loading.quarantine_files(
        files.validate_files(InputTables(spark, data_dir).reading_files(input_dir)),
        lake,
    )
    return lake.rejected_files.read().select("file_name", "reason")


def file_header_drift(
    spark: SparkSession, data_dir: str, *, input_dir: str | None = None
) -> DataFrame:
    """Report schema drift: each distinct file header, when it was seen, and its missing or extra columns."""
    return files.detect_header_drift(
        InputTables(spark, data_dir).reading_files(input_dir)
    )


def load_reference_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the agreement, product and meter tables, from `database` if given, tagged by `source_table`.

    Agreements with a malformed date are quarantined.
    """
    reference = loading.open_reference(spark, database or data_dir)
    loading.quarantine_agreements(reference, Lake(spark, output_dir))
    parsed_reference = reference._replace(
        agreement=agreements.parse_agreements(reference.agreement)
    )
    return tagged_union(parsed_reference._asdict(), "source_table")


def stage_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    ingestion_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert raw rows to typed, deduplicated readings and add the ingestion date.

    Rows without a meter ID or a valid timestamp are quarantined.
    """
    raw_readings = InputTables(spark, data_dir).raw_readings()
    loading.quarantine_rows(raw_readings, Lake(spark, output_dir))
    return readings.stage_readings(build_clean_day_blocks(raw_readings), ingestion_date)


def stage_agreements(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join agreements to their tariff and meter. Agreements with a malformed date are quarantined."""
    reference = InputTables(spark, data_dir).reference()
    loading.quarantine_agreements(reference, Lake(spark, output_dir))
    return agreements.stage_agreements(reference)

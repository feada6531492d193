"""Ingestion of reading files and reference tables, with invalid data quarantined."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from wattmill.functions.energy import sum_kwh
from wattmill.operators.agreements import malformed_agreements
from wattmill.operators.files import (
    get_accepted_files,
    decode_files,
    decoded_rows,
    rejected_files,
)
from wattmill.operators.quality import failed_rows
from wattmill.operators.sheets import build_clean_day_blocks, unpack_day_blocks
from wattmill.schemas import VALUE_COL
from wattmill.sinks.lake import Lake
from wattmill.sinks.scratch import materialize, materialized
from wattmill.sources.database import Database
from wattmill.sources.folder import read_folder
from wattmill.sources.tables import InputTables, ReferenceTables

# A folder of JSON files, or a DataFrame with one row per file.
FileSource = str | DataFrame
# A database, a folder of Parquet tables, or the three reference DataFrames.
ReferenceSource = Database | str | ReferenceTables


def open_files(spark: SparkSession, source: FileSource) -> DataFrame:
    return source if isinstance(source, DataFrame) else read_folder(spark, source)


def open_reference(spark: SparkSession, source: ReferenceSource) -> ReferenceTables:
    """Load the reference tables. A database is read once into scratch space so that all reports use the same snapshot."""
    if isinstance(source, Database):
        tables = source.reference(spark)._asdict()
        return ReferenceTables(*[materialize(df, name) for name, df in tables.items()])
    return (
        source
        if isinstance(source, ReferenceTables)
        else InputTables(spark, source).reference()
    )


@contextmanager
def decoded_files(files: DataFrame, lake: Lake) -> Iterator[DataFrame]:
    """Decode `files`, quarantine those that cannot be loaded, and yield the decoded DataFrame.

    The result is materialized in scratch space, so each file is opened once and all steps see the same version.
    """
    with materialized(decode_files(files), "decoded-files") as decoded_df:
        quarantine_files(decoded_df, lake)
        yield decoded_df


def build_ingestion_report(files: DataFrame, lake: Lake) -> DataFrame:
    """Load `files` and report each JSON file's `status`, with its reading count and total kWh after deduplication."""
    with decoded_files(files, lake) as decoded_df:
        status_df = get_accepted_files(decoded_df).unionByName(
            rejected_files(decoded_df), allowMissingColumns=True
        )
        status_df = status_df.select(
            "file_name", coalesce("reason", lit("loaded"))
        ).toDF("source_file", "status")
        file_totals = unpack_day_blocks(
            build_clean_day_blocks(decoded_rows(decoded_df))
        ).groupBy("source_file")
        file_totals = file_totals.agg(
            count("*").alias("readings"), sum_kwh(VALUE_COL).alias("total_kwh")
        )
        return materialize(
            status_df.join(file_totals, "source_file", "left").fillna(0, ["readings"]),
            "intake",
        )


def quarantine_files(checked_files: DataFrame, lake: Lake) -> None:
    """Overwrite the file quarantine table with the inspected or decoded files that cannot be loaded."""
    lake.rejected_files.overwrite(rejected_files(checked_files))


def quarantine_rows(raw_df: DataFrame, lake: Lake) -> None:
    """Overwrite the row quarantine table with the rows of `raw_df` that fail validation."""
    lake.failed_rows.overwrite(failed_rows(raw_df))


def quarantine_agreements(reference: ReferenceTables, lake: Lake) -> None:
    """Overwrite the agreement quarantine table with the agreements that have malformed dates."""
    lake.malformed_agreements.overwrite(malformed_agreements(reference.agreement))

"""Build, summarise and audit the ledger of processed files.

A file name can be logged multiple times, so entries are aggregated by file name before any join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from wattmill.functions.columns import first_matching_reason
from wattmill.functions.times import format_ledger_timestamp, parse_log_time
from wattmill.operators.quality import count_distinct_rows


def get_source_files(day_blocks: DataFrame) -> DataFrame:
    """Return the distinct source files of the clean day blocks as `file_name`."""
    return day_blocks.select(col("source_file").alias("file_name")).distinct()


def build_ledger_entries(files: DataFrame, logged_at: datetime) -> DataFrame:
    """Build one ledger entry per row of `files`."""
    return files.select(
        "file_name", lit(format_ledger_timestamp(logged_at)).alias("logged_at")
    )


def file_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each file as `new`, `done`, or `changed` since it was last logged."""
    ledger_summary = ledger.groupBy("file_name").agg(
        count("*").alias("entries"),
        F.max(parse_log_time("logged_at")).alias("last_logged_at"),
    )
    is_processed = col("entries").isNotNull()
    is_up_to_date = col("last_logged_at") >= col("modified_at")
    status = when(~is_processed, "new").when(is_up_to_date, "done").otherwise("changed")
    return files.join(ledger_summary, "file_name", "left").select(
        "file_name",
        "modified_at",
        is_processed.alias("processed"),
        coalesce("entries", lit(0)).alias("entries"),
        "last_logged_at",
        status.alias("status"),
    )


def summarise_run(ledger: DataFrame, logged_at: datetime) -> DataFrame:
    """Summarise the ledger by file name for the run with timestamp `logged_at`.

    Returns the entry count, whether this run appended an entry, and the earliest timestamp from any other run.
    """
    is_current_run = col("logged_at") == format_ledger_timestamp(logged_at)
    return ledger.groupBy("file_name").agg(
        count("*").alias("entries"),
        bool_or(is_current_run).alias("appended"),
        F.min(when(~is_current_run, col("logged_at"))).alias("first_logged_at"),
    )


def audit_ledger(ledger: DataFrame, raw: DataFrame, files: DataFrame) -> DataFrame:
    """Find inconsistencies between the ledger, the raw rows and the file listing.

    `finding` is `not_logged` (decoded but not in the ledger), `no_such_file` (logged but neither
    decoded nor listed) or `logged_again` (logged more than once).
    """
    decoded_counts = count_distinct_rows(raw).withColumnRenamed(
        "source_file", "file_name"
    )
    listed_files = files.select("file_name", lit(True).alias("in_folder"))
    file_stats = (
        ledger.unionByName(decoded_counts, allowMissingColumns=True)
        .unionByName(listed_files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("logged_at").alias("entries"),
            coalesce(F.sum("row_count"), lit(0)).alias("decoded_rows"),
            count("in_folder").alias("in_folder"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    entries = col("entries")
    decoded_rows = col("decoded_rows")
    finding = first_matching_reason(
        {
            "not_logged": (decoded_rows > 0) & (entries == 0),
            "no_such_file": (decoded_rows == 0) & (col("in_folder") == 0),
            "logged_again": entries > 1,
        }
    )
    return file_stats.select(
        "file_name",
        finding.alias("finding"),
        "entries",
        "decoded_rows",
        "first_logged_at",
        "last_logged_at",
    ).filter(col("finding").isNotNull())

"""Streaming jobs that ingest files into the raw layer and deduplicate the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from wattmill.functions.columns import first_matching_reason
from wattmill.functions.times import add_hours, utc_now
from wattmill.operators.files import (
    get_accepted_files,
    decode_files,
    decoded_rows,
    rejected_files,
)
from wattmill.operators.ledger import build_ledger_entries
from wattmill.operators.raw_rows import has_key, parse_rows
from wattmill.schemas import (
    LEDGER,
    RAW_READINGS,
    READINGS,
    STRING,
    TIME_COL,
    extend_schema,
)
from wattmill.sinks.lake import REJECTED_FILES, Lake
from wattmill.sinks.scratch import cached
from wattmill.sinks.table import StoredTable
from wattmill.sources.folder import (
    LISTING,
    create_file_stream_reader,
    list_folder,
    with_file_text,
)
from wattmill.streaming.job import (
    StreamJob,
    append_idempotent,
    get_batch_log_table,
    get_stream_lake,
)
from wattmill.streaming.resends import deduplicate_resends, explode_reading_arrays

FILES_PER_BATCH = 20_000


def watch_folder(
    folder: str, lake: Lake, files_per_batch: int = FILES_PER_BATCH
) -> StreamJob:
    """On each trigger, record a landing folder's new file names, regardless of file age, for `read_landed_files`.

    Each name is processed once, so move files into the folder only after they are fully written.
    """
    names_table = _get_landed_names_table(lake)

    def apply_batch(_trigger_df: DataFrame, _batch_id: int) -> None:
        # Each listing file becomes a micro-batch, so rebalance to coalesce a small listing into one file.
        new_files_df = list_folder(lake.spark, folder, names_table.read()).hint(
            "rebalance"
        )
        names_table.append(new_files_df, max_rows_per_file=files_per_batch)

    trigger_stream = (
        lake.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return StreamJob(
        get_stream_lake(lake, "folder_watch"),
        trigger_stream,
        apply_batch,
        names_table.read,
    )


def read_landed_files(
    folder: str, lake: Lake, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files found by `watch_folder` with the `reading_files` schema. The watcher must have run at least once."""
    listing_df = (
        create_file_stream_reader(lake.spark, LISTING)
        .option("maxFilesPerTrigger", 1)
        .parquet(_get_landed_names_table(lake).path)
    )
    return with_file_text(listing_df, folder, files_per_batch)


def _get_landed_names_table(lake: Lake) -> StoredTable:
    return get_stream_lake(lake, "folder_watch").table("names", LISTING)


def file_ingest(files: DataFrame, lake: Lake) -> StreamJob:
    """Decode a file stream into a raw table, quarantine rejected files and record accepted files in the ledger."""
    stream_lake = get_stream_lake(lake, "file_ingest")
    raw_table = get_batch_log_table(stream_lake, "raw_readings", RAW_READINGS)
    quarantine_table = get_batch_log_table(
        stream_lake, "rejected_files", REJECTED_FILES
    )
    ledger_table = get_batch_log_table(stream_lake, "raw_ingestion_log", LEDGER)

    def apply_batch(decoded_df: DataFrame, batch_id: int) -> None:
        started_at = utc_now()
        with cached(decoded_df):
            append_idempotent(raw_table, decoded_rows(decoded_df), batch_id)
            append_idempotent(quarantine_table, rejected_files(decoded_df), batch_id)
            append_idempotent(
                ledger_table,
                build_ledger_entries(get_accepted_files(decoded_df), started_at),
                batch_id,
            )

    return StreamJob(stream_lake, decode_files(files), apply_batch, raw_table.read)


def drop_resends(raw_df: DataFrame, lake: Lake, max_delay_days: int) -> StreamJob:
    """Deduplicate readings by meter, time and value. Corrections have a new value, so they are kept.

    Rows that are `invalid`, `early` (received before their interval starts) or `too_late` are quarantined.
    A reading is emitted in the first batch that contains it, with its minimum source file name in that batch.
    """
    stream_lake = get_stream_lake(lake, "drop_resends")
    readings_table = get_batch_log_table(stream_lake, "readings", READINGS)
    quarantine_table = get_batch_log_table(
        stream_lake, "set_aside", extend_schema(RAW_READINGS, reason=STRING)
    )
    rejection_reason = first_matching_reason(
        {
            "invalid": ~has_key(),
            "early": col("received_at") < col(TIME_COL),
            "too_late": col("received_at") > add_hours(TIME_COL, 24 * max_delay_days),
        }
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_idempotent(
                readings_table,
                explode_reading_arrays(batch_df.filter("refused is null")),
                batch_id,
            )
            append_idempotent(
                quarantine_table,
                batch_df.filter("refused is not null").select("refused.*"),
                batch_id,
            )

    parsed_df = parse_rows(raw_df).withColumn("reason", rejection_reason)
    rejected_df = parsed_df.filter("reason is not null").withColumn(
        TIME_COL, col("time_text")
    )
    rejected_df = rejected_df.select(
        struct(*RAW_READINGS.names, "reason").alias("refused")
    )
    deduplicated_df = deduplicate_resends(parsed_df.filter("reason is null"))
    return StreamJob(
        stream_lake,
        deduplicated_df.unionByName(rejected_df, allowMissingColumns=True),
        apply_batch,
        readings_table.read,
    )

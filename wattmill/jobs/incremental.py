"""Incremental loads that update stored tables from new files without reprocessing the full history.

Only the date partitions affected by the new readings are read and rewritten. Each job is idempotent:
rerunning it after a failure, or with the same input, produces the same state.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from wattmill.functions.times import days_between, utc_now
from wattmill.jobs import batch, loading
from wattmill.operators import ledger, reports
from wattmill.operators.agreements import compute_tariff_weights
from wattmill.operators.attribution import build_agreement_timeline
from wattmill.operators.consumption import compute_dated_product_daily_totals
from wattmill.operators.files import (
    get_accepted_files,
    decode_files,
    decoded_rows,
    filter_json_files,
    rejected_files,
)
from wattmill.operators.quality import failed_rows
from wattmill.operators.raw_rows import get_valid_rows
from wattmill.operators.sheets import (
    FILE_PRECEDENCE,
    POSITION_PRECEDENCE,
    build_clean_day_blocks,
    deduplicate_day_blocks,
    upsert_day_blocks,
    pack_last_rows,
    get_day_block_changes,
    unpack_day_blocks,
)
from wattmill.schemas import METER_COL, TIME_COL
from wattmill.sinks.lake import Lake
from wattmill.sinks.scratch import Workspace, materialize, materialized
from wattmill.sinks.table import StoredTable
from wattmill.sinks.together import write_concurrently
from wattmill.sources.tables import ReferenceTables

_FILE_VERSION_COLUMNS = ["file_name", "modified_at"]


def merge_files(raw_df: DataFrame, table: StoredTable) -> DataFrame:
    """Upsert readings from complete files into a day block table, and return the `get_day_block_changes` result.

    For each meter and timestamp, the incoming reading replaces the stored one unless its file name sorts earlier.
    """
    with materialized(build_clean_day_blocks(raw_df), "arrivals") as incoming_blocks:
        stored_blocks = table.read_for_update(table.partitions_of(incoming_blocks))
        changes = materialize(
            get_day_block_changes(stored_blocks, incoming_blocks, FILE_PRECEDENCE),
            "changes",
        )
        table.rewrite_partitions(
            upsert_day_blocks(stored_blocks, incoming_blocks, FILE_PRECEDENCE)
        )
    return changes


def pending_files(files: DataFrame, lake: Lake, workspace: Workspace) -> DataFrame:
    """Return the JSON files whose current version is neither in the ledger nor quarantined for invalid content.

    Files are selected by name and modification time only. The earliest pending time is pushed down as a scan filter,
    so most processed files are never opened. Files that were empty or unreadable are retried.
    """
    files = filter_json_files(files)
    unprocessed_df = (
        ledger.file_status(files, lake.ledger.read())
        .filter(col("status") != "done")
        .select(*_FILE_VERSION_COLUMNS)
    )
    pending_df = unprocessed_df.join(
        lake.rejected_files.read_for_update().filter("had_text"),
        _FILE_VERSION_COLUMNS,
        "left_anti",
    )
    pending_df = workspace.keep(pending_df, "pending-files")
    min_modified_at = timestamp_micros(
        lit(pending_df.agg(unix_micros(F.min("modified_at"))).first()[0]).cast("long")
    )
    return files.filter(col("modified_at") >= min_modified_at).join(
        pending_df, "file_name", "left_semi"
    )


@dataclass(frozen=True, eq=False)
class Load:
    """An incremental load: its `files`, the `days` they may change, and the clean day blocks `before` and `after`."""

    files: DataFrame
    days: set[date]
    before: DataFrame
    after: DataFrame

    def changes(self) -> DataFrame:
        """Return the `get_day_block_changes` result for this load's readings that remain after deduplication."""
        return get_day_block_changes(
            self.before,
            self.after.join(self.files, "source_file", "left_semi"),
            precedence=(),
        )


@contextmanager
def pending_load(files: DataFrame, lake: Lake) -> Iterator[Load]:
    """Yield a `Load` for the new and changed files, and commit it when the `with` block succeeds.

    A new file version fully replaces earlier ones, and the days covered by either are deduplicated again. A reading
    removed from the file is thus deleted or falls back to an older file, as in a full load. A file no longer in the
    folder is treated as archived and keeps its readings. The ledger is written last, so a failure leaves files pending.
    """
    started_at = utc_now()
    _backfill_logged_files(files, lake)
    with Workspace() as workspace:
        decoded_df = workspace.keep(
            decode_files(pending_files(files, lake, workspace)), "decoded-files"
        )
        raw_df = decoded_rows(decoded_df)
        file_names = workspace.keep(
            _exclude_unreadable_retries(decoded_df, lake), "file-names"
        )
        incoming_blocks = workspace.keep(
            pack_last_rows(get_valid_rows(raw_df)), "arrivals"
        )
        previous_days = lake.readings.partitions_of(
            lake.file_days.read_for_update().join(
                file_names, "source_file", "left_semi"
            )
        )
        affected_days = {*previous_days, *lake.readings.partitions_of(incoming_blocks)}
        # Record these days first so that a retry reprocesses them even if the file has changed again.
        lake.file_days.append(batch.get_file_dates(incoming_blocks))

        stored_blocks = lake.readings.read_for_update(affected_days)
        file_blocks = (
            lake.file_sheets.read_for_update(affected_days)
            .join(file_names, "source_file", "left_anti")
            .unionByName(incoming_blocks)
        )
        candidate_blocks = file_blocks.unionByName(
            stored_blocks.join(file_names, "source_file", "left_anti")
        )
        merged_blocks = workspace.keep(
            deduplicate_day_blocks(candidate_blocks), "settled-days"
        )
        upserted_days = lake.readings.partitions_of(
            merged_blocks.join(file_names, "source_file", "left_semi")
        )
        changed_days = {*previous_days, *upserted_days}
        yield Load(
            file_names,
            changed_days,
            stored_blocks,
            merged_blocks.filter(lake.readings.partition.is_among(changed_days)),
        )
        write_concurrently(
            lake.spark,
            lambda: lake.file_sheets.replace_exactly(file_blocks, affected_days),
            lambda: lake.readings.replace_exactly(merged_blocks, affected_days),
            lambda: lake.failed_rows.insert_missing(
                failed_rows(raw_df), lake.failed_rows.schema.names
            ),
        )
        lake.rejected_files.insert_missing(
            rejected_files(decoded_df), lake.rejected_files.schema.names
        )
        lake.ledger.append(
            ledger.build_ledger_entries(get_accepted_files(decoded_df), started_at)
        )


def _exclude_unreadable_retries(decoded_df: DataFrame, lake: Lake) -> DataFrame:
    """Return the decoded file names as `source_file`, excluding retried files that are still empty or unreadable."""
    join_keys = [*_FILE_VERSION_COLUMNS, "had_text"]
    files_to_process = (
        decoded_df.select(*join_keys)
        .distinct()
        .join(lake.rejected_files.read(), join_keys, "left_anti")
    )
    return files_to_process.select(col("file_name").alias("source_file"))


def _backfill_logged_files(files: DataFrame, lake: Lake) -> None:
    """On the first incremental load, backfill readings for files that full loads logged but did not store.

    The previous contents of a changed file are unknown, so it is assumed to have affected every published day.
    """
    if lake.file_days.exists() or not lake.ledger.exists():
        return
    status_df = ledger.file_status(files, lake.ledger.read())
    processed_files = files.join(
        status_df.filter("status = 'done'").select("file_name"),
        "file_name",
        "left_semi",
    )
    published_days = lake.half_hour_totals.scan().agg(collect_set("date")).scalar()
    changed_files = status_df.filter("status = 'changed'").select(
        "file_name", published_days.alias("days")
    )
    with materialized(
        pack_last_rows(get_valid_rows(decoded_rows(decode_files(processed_files)))),
        "logged-files",
    ) as file_blocks:
        write_concurrently(
            lake.spark,
            lambda: lake.file_sheets.overwrite(file_blocks),
            lambda: lake.readings.overwrite(
                deduplicate_day_blocks(
                    lake.readings.read_for_update().unionByName(file_blocks)
                )
            ),
        )
        lake.file_days.overwrite(
            batch.get_file_dates(file_blocks).union(
                changed_files.select("file_name", explode("days"))
            )
        )


def run_increment(
    spark: SparkSession,
    files: loading.FileSource,
    reference: loading.ReferenceSource,
    output_dir: str,
    snapshot_day: date,
) -> Lake:
    """Load new and changed `files`, updating the reports under `output_dir` to match what `run_batch` would publish.

    Affected days are reaggregated from the stored readings of all meters. The tariff reports are also recomputed
    for days with readings from meters whose agreements have changed.
    """
    lake = Lake(spark, output_dir)
    reference = loading.open_reference(spark, reference)
    with (
        materialized(compute_tariff_weights(reference), "weights") as weights,
        pending_load(loading.open_files(spark, files), lake) as load,
    ):
        reweighted_days = set(
            _find_days_with_changed_weights(weights, lake)
        ).difference(load.days)
        day_blocks = load.after.unionByName(lake.readings.read(reweighted_days))
        affected_days = [*load.days, *reweighted_days]
        write_concurrently(
            spark,
            lambda: lake.half_hour_totals.replace_exactly(
                reports.half_hour_totals(load.after), load.days
            ),
            lambda: lake.product_half_hours.replace_exactly(
                reports.compute_product_half_hour_average(day_blocks, weights),
                affected_days,
            ),
            lambda: lake.product_days.replace_exactly(
                reports.product_daily_totals(day_blocks, weights), affected_days
            ),
            lambda: batch.publish_snapshot(lake, reference, snapshot_day),
            lambda: loading.quarantine_agreements(reference, lake),
        )
        lake.published_weights.overwrite(weights)
    return lake


def _find_days_with_changed_weights(weights: DataFrame, lake: Lake) -> list[date]:
    combined_weights = weights.unionByName(lake.published_weights.read_for_update())
    changed_meters = (
        combined_weights.groupBy(*combined_weights.columns)
        .count()
        .filter("count = 1")
        .select(METER_COL)
    )
    return lake.readings.partitions_of(
        lake.readings.read().join(changed_meters, METER_COL, "left_semi")
    )


def refresh_half_hours(increment_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert raw rows into the stored readings, recompute the affected half-hour totals, and return their timestamps.

    Totals are aggregated from the stored readings of all meters, never from the increment alone.
    """
    incoming_blocks = materialize(
        build_clean_day_blocks(increment_df, keep_positions=True), "arrivals"
    )
    affected_days = lake.readings.partitions_of(incoming_blocks)
    lake.readings.rewrite_partitions(
        upsert_day_blocks(
            lake.readings.read_for_update(affected_days),
            incoming_blocks,
            POSITION_PRECEDENCE,
        )
    )
    affected_timestamps = unpack_day_blocks(incoming_blocks).select(TIME_COL).distinct()
    totals = reports.half_hour_totals(lake.readings.read(affected_days))
    lake.half_hour_totals.upsert(
        totals.join(affected_timestamps, TIME_COL, "left_semi"), [TIME_COL]
    )
    return affected_timestamps


def backfill_product_days(
    day_blocks: DataFrame,
    reference: ReferenceTables,
    lake: Lake,
    first_day: date,
    last_day: date,
) -> None:
    """Overwrite a date range of the daily tariff totals, attributing readings by agreement effective dates.

    Unlike an upsert, this deletes stored rows in the range that are absent from the new totals.
    """
    blocks_in_range = day_blocks.filter(col("date").between(first_day, last_day))
    totals = compute_dated_product_daily_totals(
        blocks_in_range, build_agreement_timeline(reference)
    )
    lake.product_days.replace_exactly(totals, days_between(first_day, last_day))

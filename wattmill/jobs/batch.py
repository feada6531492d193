"""Full load: ingest all files, publish the four reports, and record the files in the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattmill.functions.times import utc_now
from wattmill.jobs import loading
from wattmill.operators import agreements, ledger, reports
from wattmill.operators.files import decode_files, decoded_rows
from wattmill.operators.raw_rows import get_valid_rows
from wattmill.operators.sheets import build_clean_day_blocks, pack_last_rows
from wattmill.sinks.lake import Lake
from wattmill.sinks.scratch import materialized
from wattmill.sinks.table import StoredTable
from wattmill.sinks.together import write_concurrently
from wattmill.sources.tables import ReferenceTables

log = logging.getLogger(__name__)


def publish_half_hour_totals(lake: Lake, day_blocks: DataFrame) -> StoredTable:
    """Overwrite the half-hour totals. Schema changes are rejected because dashboards depend on the columns."""
    table = lake.half_hour_totals
    table.overwrite(reports.half_hour_totals(day_blocks))
    return table


def publish_product_averages(
    lake: Lake, day_blocks: DataFrame, weights: DataFrame
) -> StoredTable:
    """Overwrite the half-hourly tariff averages, allowing schema changes."""
    table = lake.product_half_hours
    table.overwrite(
        reports.compute_product_half_hour_average(day_blocks, weights),
        allow_schema_change=True,
    )
    return table


def publish_snapshot(
    lake: Lake, reference: ReferenceTables, snapshot_day: date
) -> StoredTable:
    """Overwrite the snapshot with the agreements active on `snapshot_day`."""
    table = lake.active_agreements
    table.overwrite(
        agreements.get_active_snapshot(
            agreements.stage_agreements(reference), snapshot_day
        )
    )
    return table


def publish_product_days(
    lake: Lake, day_blocks: DataFrame, weights: DataFrame
) -> StoredTable:
    """Create or upsert the daily tariff totals. `day_blocks` must contain all readings for each date it covers."""
    table = lake.product_days
    totals = reports.product_daily_totals(day_blocks, weights)
    if not table.create_if_absent(totals):
        table.upsert(totals, ["display_name", "date"])
    return table


def log_publication(table: StoredTable) -> None:
    log.info("Published %s", table.path)


def run_batch(
    spark: SparkSession,
    files: loading.FileSource,
    reference: loading.ReferenceSource,
    output_dir: str,
    snapshot_day: date,
    on_published: Callable[[StoredTable], None] = log_publication,
) -> Lake:
    """Load all `files`, publish the reports under `output_dir`, and append the files to the ledger.

    Any exception, including one raised by `on_published`, aborts the run. The ledger is written last,
    so it records only completed runs, and all other writes are idempotent. To recover from a
    failure, rerun the job. Ledger entries use the run's start time, so a file modified during
    the run is still detected as changed.
    """
    started_at = utc_now()
    lake = Lake(spark, output_dir)
    reference = loading.open_reference(spark, reference)
    with (
        materialized(
            decode_files(loading.open_files(spark, files)), "decoded-files"
        ) as decoded_df,
        materialized(
            build_clean_day_blocks(decoded_rows(decoded_df)), "sheets"
        ) as day_blocks,
    ):
        # The totals do not depend on agreements, so publish them first, alongside the quarantine tables.
        write_concurrently(
            spark,
            lambda: on_published(publish_half_hour_totals(lake, day_blocks)),
            lambda: loading.quarantine_files(decoded_df, lake),
            lambda: loading.quarantine_rows(decoded_rows(decoded_df), lake),
            lambda: loading.quarantine_agreements(reference, lake),
        )
        weights = agreements.compute_tariff_weights(reference)
        write_concurrently(
            spark,
            lambda: on_published(publish_product_averages(lake, day_blocks, weights)),
            lambda: on_published(publish_snapshot(lake, reference, snapshot_day)),
            lambda: on_published(publish_product_days(lake, day_blocks, weights)),
        )
        if lake.file_days.exists():
            _sync_incremental_tables(lake, decoded_df, day_blocks)
        write_concurrently(
            spark,
            lambda: lake.published_weights.overwrite(weights),
            lambda: lake.ledger.append(
                ledger.build_ledger_entries(
                    ledger.get_source_files(day_blocks), started_at
                )
            ),
        )
    return lake


def get_file_dates(day_blocks: DataFrame) -> DataFrame:
    return day_blocks.select("source_file", "date").distinct()


def _sync_incremental_tables(
    lake: Lake, decoded_df: DataFrame, day_blocks: DataFrame
) -> None:
    """Rebuild the incremental state tables, which incremental loads expect to cover every file in the ledger."""
    write_concurrently(
        lake.spark,
        lambda: lake.readings.overwrite(day_blocks),
        lambda: lake.file_sheets.overwrite(
            pack_last_rows(get_valid_rows(decoded_rows(decoded_df)))
        ),
    )
    lake.file_days.overwrite(get_file_dates(lake.file_sheets.read()))

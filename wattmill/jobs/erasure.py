"""Erasure of stored readings for closed customer accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col

from wattmill.operators.agreements import find_closed_accounts
from wattmill.operators.attribution import (
    build_agreement_timeline,
    join_agreement_in_force,
)
from wattmill.operators.joins import join_lookup
from wattmill.sinks.lake import Lake
from wattmill.sinks.scratch import materialize, materialized
from wattmill.sinks.table import StoredTable
from wattmill.sources.tables import ReferenceTables


def erase_closed_accounts(
    lake: Lake, reference: ReferenceTables, cutoff_date: date
) -> DataFrame:
    """Delete each meter's readings for the days it belonged to a closed account. Return the `erased` count per `date`.

    Superseded versions are also deleted so that a later load cannot restore them. Only affected date partitions are
    rewritten, and the erased readings are never written to an intermediate copy.
    """
    closed_timeline = join_lookup(
        build_agreement_timeline(reference),
        find_closed_accounts(reference.agreement, cutoff_date),
        "account_id",
    )
    with materialized(closed_timeline, "closed-stretches") as periods:
        if lake.file_sheets.exists():
            _erase_periods(lake.file_sheets, periods)
        return _erase_periods(lake.readings, periods)


def _erase_periods(table: StoredTable, periods: DataFrame) -> DataFrame:
    matched_by_date = join_agreement_in_force(table.read_for_update(), periods).groupBy(
        "date"
    )
    erased_counts = materialize(
        matched_by_date.agg(F.sum(bit_count("slots")).alias("erased")), "erased-counts"
    )
    if affected_days := table.partitions_of(erased_counts):
        retained_df = join_agreement_in_force(
            table.read(affected_days), periods, "left"
        ).filter(col("agreement_id").isNull())
        table.replace_exactly(retained_df.select(*table.schema.names), affected_days)
    return erased_counts

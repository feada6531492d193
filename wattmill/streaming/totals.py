"""Streaming jobs that consume the `revisions` changelog to update their results when a reading is corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, row_number, struct, when

from wattmill.functions.masks import holds, first_seen_bits
from wattmill.functions.times import slot_start
from wattmill.operators.agreements import compute_tariff_weights
from wattmill.operators.joins import join_lookup
from wattmill.operators.series import find_high_usage_windows
from wattmill.operators.sheets import unpack_day_blocks
from wattmill.schemas import DOUBLE, LONG, METER_COL, STRING, TIMESTAMP, schema
from wattmill.sinks.lake import BY_DATE, PRODUCT_DAYS, Lake, partition_by_date
from wattmill.sinks.scratch import materialized
from wattmill.sources.tables import ReferenceTables
from wattmill.streaming.job import StreamJob, get_stream_lake
from wattmill.streaming.results import (
    CurrentRows,
    RunningTotals,
    compute_signed_sums,
    compute_weighted_sums,
)
from wattmill.streaming.revisions import revisions

_WINDOW_TOTALS = schema(window_start=TIMESTAMP, meterpoint_count=LONG, total_kwh=DOUBLE)
_USAGE_ALERTS = schema(
    meterpoint_id=STRING, window_start=TIMESTAMP, window_kwh=DOUBLE, readings=LONG
)


def half_hour_totals(raw: DataFrame, lake: Lake) -> StreamJob:
    """Maintain meter counts and consumption per half hour, assigning unaligned readings to the window containing them.

    A meter is counted only on its first reading in each window, which avoids a distinct count.
    """
    stream_lake = get_stream_lake(lake, "half_hour_totals")
    table = stream_lake.table(
        "totals", _WINDOW_TOTALS, partition_by_date("window_start"), summary=True
    )
    totals = RunningTotals(stream_lake, table, ["window_start"])

    def apply_batch(blocks_df: DataFrame, batch_id: int) -> None:
        readings_df = unpack_day_blocks(
            blocks_df.withColumn(
                "firsts", first_seen_bits("slots", _meter_day_window())
            )
        )
        window_start = slot_start("date", col("slot")).alias("window_start")
        totals.apply(
            compute_signed_sums(readings_df, [window_start], holds("firsts", "slot")),
            batch_id,
        )

    return StreamJob(stream_lake, revisions(raw), apply_batch, totals.read)


def product_daily_totals(
    raw: DataFrame, reference: ReferenceTables, lake: Lake
) -> StreamJob:
    """Maintain daily totals per tariff by rewriting the full totals for each affected day.

    Agreements are snapshotted on the first run, because a reading must be retracted with the weights it was added with.
    """
    stream_lake = get_stream_lake(lake, "product_daily_totals")
    totals = RunningTotals(
        stream_lake,
        stream_lake.table("totals", PRODUCT_DAYS, BY_DATE, summary=True),
        ["display_name", "date"],
    )
    stream_lake.published_weights.create_if_absent(compute_tariff_weights(reference))

    def apply_batch(blocks_df: DataFrame, batch_id: int) -> None:
        lowest_set_bit = col("slots").bitwiseAND(-col("slots"))
        first_mask = when(
            row_number().over(_meter_day_window()) == 1, lowest_set_bit
        ).otherwise(0)
        daily_df = compute_signed_sums(
            unpack_day_blocks(blocks_df.withColumn("first", first_mask)),
            [METER_COL, "date"],
            holds("first", "slot"),
        )
        totals.apply(
            compute_weighted_sums(
                join_lookup(daily_df, stream_lake.published_weights.read(), METER_COL),
                totals.keys,
            ),
            batch_id,
        )

    return StreamJob(stream_lake, revisions(raw), apply_batch, totals.read)


def high_usage_alerts(
    raw: DataFrame, lake: Lake, window_slots: int, limit_kwh: float
) -> StreamJob:
    """Maintain a table of the windows in which a meter's consumption exceeded `limit_kwh`.

    Alerts are computed on the before and after images of the revised days, and only the differences are written.
    This inserts, updates and retracts alerts in one step.
    """
    stream_lake = get_stream_lake(lake, "high_usage_alerts")
    alerts = CurrentRows(
        stream_lake, "alerts", _USAGE_ALERTS, [METER_COL, "window_start"]
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, "revisions") as blocks_df:
            old_df, new_df = (
                find_high_usage_windows(
                    blocks_df.filter(col("sign") == sign), window_slots, limit_kwh
                ).select(*alerts.keys, struct("window_kwh", "readings").alias(name))
                for name, sign in (("old", -1), ("new", 1))
            )
            changes_df = old_df.join(new_df, alerts.keys, "full").filter(
                ~col("old").eqNullSafe(col("new"))
            )
            alerts.apply(
                changes_df.select(*alerts.keys, "new.*"),
                batch_id,
                withdrawn=col("readings").isNull(),
            )

    return StreamJob(
        stream_lake,
        revisions(raw, lookahead=window_slots - 1),
        apply_batch,
        alerts.read,
    )


def _meter_day_window() -> WindowSpec:
    return Window.partitionBy(METER_COL, "date", "sign").orderBy("offset")

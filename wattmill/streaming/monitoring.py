"""Streaming jobs that monitor feed volume, each meter's latest reading, and meter inactivity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattmill.functions.times import HOUR_SECONDS, add_hours
from wattmill.operators.raw_rows import has_key, parse_rows, get_valid_rows
from wattmill.schemas import (
    DELIVERY_ORDER,
    DOUBLE,
    LONG,
    METER_COL,
    STRING,
    TIME_COL,
    TIMESTAMP,
    VALUE_COL,
    schema,
)
from wattmill.sinks.lake import Lake, partition_by_date
from wattmill.streaming.job import StreamJob, get_stream_lake
from wattmill.streaming.packed import is_last
from wattmill.streaming.results import CurrentRows

_FEED_WINDOWS = schema(
    window_start=TIMESTAMP,
    row_count=LONG,
    invalid_rows=LONG,
    null_values=LONG,
    late_rows=LONG,
)
_LAST_READINGS = schema(
    meterpoint_id=STRING,
    last_interval=TIMESTAMP,
    last_kwh=DOUBLE,
    source_file=STRING,
    last_received_at=TIMESTAMP,
    rows_seen=LONG,
)
_SILENCE_ALERTS = schema(
    meterpoint_id=STRING,
    last_contact=TIMESTAMP,
    alert_at=TIMESTAMP,
    resumed_at=TIMESTAMP,
)

_CONTACT_SPANS = "starts array<long>, ends array<long>"
_NEVER = 2**63 - 1
_MAX_HELD_ROWS = 100_000


def feed_monitor(
    raw: DataFrame, lake: Lake, window_hours: int, late_hours: float
) -> StreamJob:
    """Count total, invalid, null and late rows in `received_at` windows that slide by one hour.

    The state grows by only one row per hour, so no watermark is needed.
    """
    stream_lake = get_stream_lake(lake, "feed_monitor")
    table = stream_lake.table(
        "windows", _FEED_WINDOWS, partition_by_date("window_start"), summary=True
    )
    flags = {
        "invalid_rows": ~has_key(),
        "null_values": col(VALUE_COL).isNull(),
        "late_rows": has_key() & (col("received_at") > add_hours(TIME_COL, late_hours)),
    }
    window_counts_df = (
        parse_rows(raw)
        .withColumns(flags)
        .groupBy(
            window("received_at", f"{window_hours} hours", "1 hour")["start"].alias(
                "window_start"
            )
        )
        .agg(
            count("*").alias("row_count"),
            *[count_if(name).alias(name) for name in flags],
        )
    )
    return StreamJob(
        stream_lake,
        window_counts_df,
        lambda df, _: table.upsert(df, ["window_start"]),
        table.read,
        "update",
    )


def last_readings(raw: DataFrame, lake: Lake) -> StreamJob:
    """Maintain one row per meter with its latest reading and arrival time; that row is also the meter's state.

    Rows with an event time after their arrival time are ignored, so clock skew cannot block later updates.
    Spark uses a sort-based aggregate for the max of a struct, so each task pre-aggregates to about one row per meter.
    """
    stream_lake = get_stream_lake(lake, "last_readings")
    table = CurrentRows(stream_lake, "meters", _LAST_READINGS, [METER_COL])
    df = get_valid_rows(raw).where(col(TIME_COL) <= col("received_at"))
    df = df.select(
        METER_COL,
        TIME_COL,
        *DELIVERY_ORDER,
        VALUE_COL,
        "received_at",
        lit(1).cast("long").alias("rows_seen"),
    )
    latest_df = (
        df.mapInArrow(_reduce_to_latest_rows, df.schema.toNullable())
        .groupBy(METER_COL)
        .agg(
            F.max(struct(TIME_COL, *DELIVERY_ORDER, VALUE_COL)).alias("last"),
            F.max("received_at").alias("last_received_at"),
            F.sum("rows_seen").alias("rows_seen"),
        )
        .select(
            METER_COL,
            col("last")[TIME_COL].alias("last_interval"),
            col("last")[VALUE_COL].alias("last_kwh"),
            "last.source_file",
            "last_received_at",
            "rows_seen",
        )
    )
    return StreamJob(stream_lake, latest_df, table.apply, table.read, "update")


def _reduce_to_latest_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in filter(len, batches):
        buffer.append(_get_latest_rows([batch]))
        row_count += len(buffer[-1])
        if row_count >= _MAX_HELD_ROWS:
            yield _get_latest_rows(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield _get_latest_rows(buffer)


def _get_latest_rows(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return each meter's latest row by time, file and position, with its max `received_at` and total `rows_seen`."""
    [rows] = pa.Table.from_batches(batches).combine_chunks().to_batches()
    meter_codes = rows[METER_COL].dictionary_encode().indices.to_numpy()
    file_names = rows["source_file"].dictionary_encode()
    file_ranks = (
        pc.rank(file_names.dictionary).take(file_names.indices).fill_null(0).to_numpy()
    )
    order = np.lexsort(
        (
            rows["row_pos"].fill_null(-(2**31)).to_numpy(),
            file_ranks,
            rows[TIME_COL].to_numpy(),
            meter_codes,
        )
    )
    last_indices = np.flatnonzero(is_last(meter_codes[order]))
    start_indices = np.append(0, last_indices[:-1] + 1)
    columns = dict(zip(rows.column_names, rows.take(order[last_indices]).columns))
    for name, ufunc in (("received_at", np.maximum), ("rows_seen", np.add)):
        columns[name] = pa.array(
            ufunc.reduceat(rows[name].to_numpy()[order], start_indices), rows[name].type
        )
    return pa.record_batch(columns)


def silence_alerts(raw: DataFrame, lake: Lake, silence_hours: int) -> StreamJob:
    """Maintain a table of gaps in which a meter sent no data for more than `silence_hours`.

    The state holds each meter's activity sessions in microseconds, one more than its number of gaps.
    A late row can extend, merge or fall between sessions, so an alert can also be retracted or split.
    The end of a meter's last session is stored as a pending alert, which becomes visible once the
    stream has passed its `alert_at`. This way no batch has to process inactive meters.
    """
    stream_lake = get_stream_lake(lake, "silence_alerts")
    alerts = CurrentRows(
        stream_lake, "alerts", _SILENCE_ALERTS, [METER_COL, "last_contact"]
    )
    max_gap_micros = silence_hours * HOUR_SECONDS * 1_000_000

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by([METER_COL, "period"], use_threads=False)
            yield from grouped.aggregate([("at", "min"), ("at", "max")]).drop_columns(
                "period"
            ).to_batches()

    def update_sessions(
        key: tuple[str], parts: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        starts, ends = state.get if state.exists else ([], [])
        old_gaps = dict(zip(ends, [*starts[1:], _NEVER]))
        for pdf in parts:
            starts, ends = _merge_intervals(
                [*starts, *pdf["at_min"]], [*ends, *pdf["at_max"]], max_gap_micros
            )
        state.update((starts, ends))
        new_gaps = dict(zip(ends, [*starts[1:], _NEVER]))
        changes = [
            (*key, end, resumed, False)
            for end, resumed in new_gaps.items() - old_gaps.items()
        ]
        changes += [
            (*key, end, _NEVER, True) for end in old_gaps.keys() - new_gaps.keys()
        ]
        yield pd.DataFrame(changes, columns=[METER_COL, "end", "resumed", "withdrawn"])

    def read_due_alerts() -> DataFrame:
        latest_arrival = alerts.table.read().agg(F.max("last_contact")).scalar()
        return alerts.read().where(
            col(METER_COL).isNotNull() & (col("alert_at") < latest_arrival)
        )

    arrival = unix_micros("received_at")
    output_schema = f"{METER_COL} string, end long, resumed long, withdrawn boolean"
    changes_df = (
        # Bucket by the gap threshold: two arrivals in the same bucket are too close together to trigger an alert.
        raw.select(
            METER_COL,
            arrival.alias("at"),
            floor(arrival / max_gap_micros).alias("period"),
        )
        .mapInArrow(pre_aggregate, f"{METER_COL} string, at_min long, at_max long")
        .groupBy(METER_COL)
        .applyInPandasWithState(
            update_sessions,
            output_schema,
            _CONTACT_SPANS,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            METER_COL,
            timestamp_micros("end").alias("last_contact"),
            timestamp_micros(col("end") + max_gap_micros).alias("alert_at"),
            timestamp_micros(nullif("resumed", lit(_NEVER))).alias("resumed_at"),
            "withdrawn",
        )
    )
    return StreamJob(
        stream_lake,
        changes_df,
        partial(alerts.apply, withdrawn=col("withdrawn")),
        read_due_alerts,
    )


def _merge_intervals(
    starts: list[int], ends: list[int], reach: int
) -> tuple[list[int], list[int]]:
    """Sort the intervals and merge those that are at most `reach` apart."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = starts[1:] - ends[:-1] > reach
    return (
        starts[np.append(True, is_gap)].tolist(),
        ends[np.append(is_gap, True)].tolist(),
    )

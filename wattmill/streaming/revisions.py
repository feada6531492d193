"""Convert a stream of raw rows into a changelog of day blocks, with before and after images of each changed day.

The state holds the latest version of each reading for one meter and multi-week period, compressed. Each task
deduplicates locally first, so few duplicates reach the stateful operator even if a meter keeps re-sending.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    sequence,
    unix_seconds,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattmill.functions.times import DAY_SECONDS, SLOT_SECONDS, SLOTS_PER_DAY
from wattmill.operators.raw_rows import get_valid_rows
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL
from wattmill.streaming.packed import (
    PERIOD_SECONDS,
    compressed,
    decompress_records,
    is_last,
)

# `file` is an index into a list of file names stored alongside the readings. NaN in `kwh` represents null.
_READING = np.dtype(
    [("seconds", "<i8"), ("kwh", "<f8"), ("file", "<i4"), ("row_pos", "<i4")]
)
_PACKED_SCHEMA = f"{METER_COL} string, period long, source_file string, readings binary"
_STATE_SCHEMA = "files array<string>, readings binary"
_OUTPUT_SCHEMA = f"{METER_COL} string, day int, offset int, slots long, slot_kwh array<double>, sign int"


def revisions(raw: DataFrame, lookahead: int = 0) -> DataFrame:
    """Emit the old (`sign` -1) and new (`sign` 1) day blocks for each meter day that a batch changes.

    The signed sum of any per-block measure gives the change in its total. With a `lookahead`, the output includes enough
    of the adjacent days to cover every window of `lookahead` + 1 half hours that contains a changed reading.
    """

    def emit_revisions(
        key: tuple[str, int], parts: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        file_names, payload = state.get if state.exists else ([], b"")
        old = new = _deserialize_readings(payload)
        for pdf in parts:
            file_names, new = _merged(
                file_names, new, pdf["source_file"].tolist(), pdf["readings"].tolist()
            )
        state.update((file_names, compressed(new)))
        days = _find_changed_days(old, new)
        if len(days):
            days = np.concatenate([days - 1, days, days + 1]) if lookahead else days
            before, after = (
                _to_daily_arrays(rows[np.isin(rows["seconds"] // DAY_SECONDS, days)])
                for rows in (old, new)
            )
            columns = {
                name: np.concatenate([before[name], after[name]]) for name in after
            }
            signs = np.repeat(
                np.int32([-1, 1]), [len(before["day"]), len(after["day"])]
            )
            yield pd.DataFrame(
                {
                    METER_COL: key[0],
                    **columns,
                    "slot_kwh": list(columns["slot_kwh"]),
                    "sign": signs,
                }
            )
        else:
            # PySpark buffers every key's state until it has enough output rows to flush, so emit at least a placeholder row.
            yield pd.DataFrame(
                {
                    METER_COL: key[0],
                    "day": 0,
                    "offset": 0,
                    "slots": 0,
                    "slot_kwh": [None],
                    "sign": 0,
                }
            )

    seconds = unix_seconds(TIME_COL)
    first_period, last_period = (
        floor((seconds - shift) / PERIOD_SECONDS)
        for shift in (lookahead * SLOT_SECONDS, 0)
    )
    return (
        get_valid_rows(raw)
        .withColumn("period", explode(sequence(first_period, last_period)))
        .select(
            METER_COL,
            "period",
            "source_file",
            "row_pos",
            VALUE_COL,
            seconds.alias("seconds"),
        )
        .mapInArrow(_deduplicate_and_pack, _PACKED_SCHEMA)
        .groupBy(METER_COL, "period")
        .applyInPandasWithState(
            emit_revisions,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .where(col("sign") != 0)
        .withColumn("date", date_from_unix_date("day"))
        .drop("day")
    )


def _deserialize_readings(payload: bytes) -> np.ndarray:
    """Deserialize readings from state, falling back to the uncompressed format used by older checkpoints."""
    try:
        return decompress_records(payload, _READING)
    except zlib.error:
        return np.frombuffer(payload, _READING)


def _deduplicate_and_pack(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest version of each reading per Arrow batch, packed into one row per meter, period and file."""
    for batch in filter(len, batches):
        meters = batch[METER_COL].dictionary_encode()
        file_names = batch["source_file"].dictionary_encode()
        group_keys = (meters.indices.to_numpy().astype(np.int64) << 32) + batch[
            "period"
        ].to_numpy()
        readings = np.empty(len(batch), _READING)
        readings["seconds"], readings["row_pos"] = (
            batch["seconds"].to_numpy(),
            batch["row_pos"].to_numpy(),
        )
        readings["kwh"] = batch[VALUE_COL].to_numpy(zero_copy_only=False)
        readings["file"] = (
            pc.rank(file_names.dictionary).take(file_names.indices).to_numpy()
        )

        indices = _find_latest_indices(readings, group_keys)
        indices = indices[np.lexsort((readings["file"][indices], group_keys[indices]))]
        readings = readings[indices]
        ends = np.flatnonzero(is_last(group_keys[indices], readings["file"])) + 1
        packed = pa.array(
            [readings[start:end].tobytes() for start, end in pairwise([0, *ends])]
        )
        yield batch.select([METER_COL, "period", "source_file"]).take(
            indices[ends - 1]
        ).append_column("readings", packed)


def _merged(
    existing_files: list[str],
    existing: np.ndarray,
    new_files: list[str],
    packed: list[bytes],
) -> tuple[list[str], np.ndarray]:
    """Merge the per-file `packed` readings into `existing`, keeping the latest version of each.

    Returns the referenced file names and the readings sorted by time.
    """
    readings = np.frombuffer(bytearray().join([existing.tobytes(), *packed]), _READING)
    counts = [len(chunk) // _READING.itemsize for chunk in packed]
    readings["file"][len(existing) :] = len(existing_files) + np.repeat(
        np.arange(len(new_files)), counts
    )
    sorted_files, rank_lookup = np.unique(
        np.array([*existing_files, *new_files], object), return_inverse=True
    )
    readings["file"] = rank_lookup[readings["file"]]
    readings = readings[_find_latest_indices(readings)]
    used_ranks, readings["file"] = np.unique(readings["file"], return_inverse=True)
    return sorted_files[used_ranks].tolist(), readings


def _find_latest_indices(readings: np.ndarray, *group_keys: np.ndarray) -> np.ndarray:
    """Return the index of the latest row by file rank and row position for each (group, time), in key order."""
    order = np.lexsort(
        (readings["row_pos"], readings["file"], readings["seconds"], *group_keys)
    )
    return order[is_last(*(key[order] for key in (readings["seconds"], *group_keys)))]


def _find_changed_days(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Return the days with inserted or updated readings. None are ever deleted, so every time in `old` is in `new`."""
    is_changed = np.ones(len(new), bool)
    indices = np.searchsorted(new["seconds"], old["seconds"])
    is_changed[indices] = new["kwh"][indices].view(np.int64) != old["kwh"].view(
        np.int64
    )
    return np.unique(new["seconds"][is_changed] // DAY_SECONDS)


def _to_daily_arrays(readings: np.ndarray) -> dict[str, np.ndarray]:
    slots = readings["seconds"] % DAY_SECONDS // SLOT_SECONDS
    block_starts, block_indices = np.unique(
        readings["seconds"] - slots * SLOT_SECONDS, return_inverse=True
    )
    values = np.full((len(block_starts), SLOTS_PER_DAY), np.nan)
    values[block_indices, slots] = readings["kwh"]
    days, offsets = np.int32(np.divmod(block_starts, DAY_SECONDS))
    slot_masks = np.bincount(block_indices, 1 << slots, len(block_starts)).astype(
        np.int64
    )
    return {"day": days, "offset": offsets, "slots": slot_masks, "slot_kwh": values}

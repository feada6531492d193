"""Stateful streaming deduplication of re-sent readings.

The state holds the distinct (time, value) pairs for one meter and multi-week period, compressed into a single row.
Each task deduplicates locally first, so few duplicates reach the stateful operator even if a meter keeps re-sending.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    floor,
    inline,
    isnan,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattmill.functions.times import DAY_SECONDS
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL
from wattmill.streaming.packed import (
    PERIOD_SECONDS,
    compressed,
    decompress_records,
    is_last,
)

# `seconds` is the offset from the start of the period.
_READING = np.dtype([("seconds", "<i4"), ("kwh", "<f8")])
_PACKED_SCHEMA = f"{METER_COL} string, period long, source_file string, readings binary"
_OUTPUT_SCHEMA = f"{METER_COL} string, period long, source_file string, seconds array<int>, kwh array<double>"

# Sentinel rank that sorts before every file, so a reading emitted by an earlier batch takes precedence over duplicates.
_ALREADY_EMITTED = -1


def deduplicate_resends(valid_df: DataFrame) -> DataFrame:
    """Emit each distinct (meter, time, value) in the first batch containing it, with its minimum file name in that batch.

    Expects valid rows. Readings are returned as arrays per meter, file and day; `explode_reading_arrays` flattens them.
    """
    seconds = unix_seconds(TIME_COL)
    return (
        valid_df.select(
            METER_COL,
            floor(seconds / PERIOD_SECONDS).alias("period"),
            "source_file",
            pmod(seconds, PERIOD_SECONDS).cast("int").alias("seconds"),
            # Adding zero normalizes -0.0 to 0.0.
            coalesce(col(VALUE_COL) + 0.0, lit(float("nan"))).alias("kwh"),
        )
        .mapInArrow(_deduplicate_and_pack, _PACKED_SCHEMA)
        .groupBy(METER_COL, "period")
        .applyInPandasWithState(
            _emit_new_readings,
            _OUTPUT_SCHEMA,
            "readings binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .where(col("seconds").isNotNull())
    )


def explode_reading_arrays(deduplicated_df: DataFrame) -> DataFrame:
    """Explode the output of `deduplicate_resends` into one row per reading: meter, time, value and file."""
    return deduplicated_df.select(
        METER_COL, "period", "source_file", inline(arrays_zip("seconds", "kwh"))
    ).select(
        METER_COL,
        timestamp_seconds(col("period") * PERIOD_SECONDS + col("seconds")).alias(
            TIME_COL
        ),
        when(~isnan("kwh"), col("kwh")).alias(VALUE_COL),
        "source_file",
    )


def _deduplicate_and_pack(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch and pack its readings into one row per meter, period and file."""
    for batch in filter(len, batches):
        meters = batch[METER_COL].dictionary_encode()
        file_names = batch["source_file"].dictionary_encode()
        group_keys = (meters.indices.to_numpy().astype(np.int64) << 32) + batch[
            "period"
        ].to_numpy()
        file_ranks = pc.rank(file_names.dictionary).take(file_names.indices).to_numpy()
        readings = np.empty(len(batch), _READING)
        readings["seconds"], readings["kwh"] = (
            batch["seconds"].to_numpy(),
            batch["kwh"].to_numpy(),
        )

        indices = _find_min_file_indices(readings, file_ranks, group_keys)
        indices = indices[np.lexsort((file_ranks[indices], group_keys[indices]))]
        ends = np.flatnonzero(is_last(group_keys[indices], file_ranks[indices])) + 1
        packed = pa.array(
            [chunk.tobytes() for chunk in _split_at_offsets(readings[indices], ends)]
        )
        yield batch.select([METER_COL, "period", "source_file"]).take(
            indices[ends - 1]
        ).append_column("readings", packed)


def _emit_new_readings(
    key: tuple[str, int], parts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    readings = (
        decompress_records(state.get[0], _READING)
        if state.exists
        else np.empty(0, _READING)
    )
    file_names = np.empty(0, object)
    file_ranks = np.full(len(readings), _ALREADY_EMITTED)
    for pdf in parts:
        readings, file_names, file_ranks = _merged(
            readings, file_names, file_ranks, pdf
        )
    new_indices = np.flatnonzero(file_ranks != _ALREADY_EMITTED)
    if len(new_indices):
        state.update((compressed(readings),))
        new_indices = new_indices[np.argsort(file_ranks[new_indices], kind="stable")]
        ends = (
            np.flatnonzero(
                is_last(
                    file_ranks[new_indices],
                    readings["seconds"][new_indices] // DAY_SECONDS,
                )
            )
            + 1
        )
        arrays = {
            name: _split_at_offsets(readings[name][new_indices].tolist(), ends)
            for name in _READING.names
        }
        yield pd.DataFrame(
            {
                METER_COL: key[0],
                "period": key[1],
                "source_file": file_names[file_ranks[new_indices[ends - 1]]],
                **arrays,
            }
        )
    else:
        # PySpark buffers every key's state until it has enough output rows to flush, so emit at least a placeholder row.
        yield pd.DataFrame(
            {
                METER_COL: key[0],
                "period": key[1],
                "source_file": [None],
                "seconds": None,
                "kwh": None,
            }
        )


def _merged(
    readings: np.ndarray,
    file_names: np.ndarray,
    file_ranks: np.ndarray,
    pdf: pd.DataFrame,
) -> tuple[np.ndarray, ...]:
    """Merge in the packed readings from `pdf` and deduplicate. `file_ranks` indexes into the sorted `file_names`."""
    packed = pdf["readings"].tolist()
    counts = [len(chunk) // _READING.itemsize for chunk in packed]
    readings = np.frombuffer(b"".join([readings.tobytes(), *packed]), _READING)
    file_ranks = np.append(
        file_ranks, len(file_names) + np.repeat(np.arange(len(packed)), counts)
    )
    file_names, rank_lookup = np.unique(
        np.array([*file_names, *pdf["source_file"].tolist()], object),
        return_inverse=True,
    )
    file_ranks = np.where(
        file_ranks == _ALREADY_EMITTED, _ALREADY_EMITTED, rank_lookup[file_ranks]
    )

    unique_indices = _find_min_file_indices(readings, file_ranks)
    readings = readings[unique_indices]
    file_ranks = file_ranks[unique_indices]
    is_new = file_ranks != _ALREADY_EMITTED
    used_ranks, file_ranks[is_new] = np.unique(file_ranks[is_new], return_inverse=True)
    return readings, file_names[used_ranks], file_ranks


def _find_min_file_indices(
    readings: np.ndarray, file_ranks: np.ndarray, *group_keys: np.ndarray
) -> np.ndarray:
    """Return the index of a row with the lowest file rank for each (group, time, value), in key order."""
    keys = (readings["kwh"].view(np.int64), readings["seconds"], *group_keys)
    order = np.lexsort((~file_ranks, *keys))
    return order[is_last(*(key[order] for key in keys))]


def _split_at_offsets(values: np.ndarray | list, ends: np.ndarray) -> list:
    return [values[start:end] for start, end in pairwise([0, *ends.tolist()])]

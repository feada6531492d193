"""Helpers for readings as NumPy structured arrays, the format used for deduplication and streaming state.

Each record has a `kwh` field, where NaN represents null, and any number of integer fields.
"""

from __future__ import annotations

import zlib

import numpy as np

from wattmill.functions.times import DAY_SECONDS

PERIOD_SECONDS = 32 * DAY_SECONDS

_WH_PER_KWH = 1000
_MAX_EXACT_KWH = 1e12


def is_last(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the last element of each run of equal keys."""
    return np.append(np.logical_or.reduce([key[1:] != key[:-1] for key in keys]), True)


def compressed(readings: np.ndarray) -> bytes:
    """Compress records losslessly, to about two bytes each when sorted by time.

    `kwh` is encoded as integer watt-hours plus an XOR residual, and all other fields are delta-encoded.
    This leaves mostly zero bytes, which are grouped by significance (byte shuffling) before zlib compression.
    """
    kwh = readings["kwh"]
    watt_hours = np.rint(
        np.where(np.abs(kwh) < _MAX_EXACT_KWH, kwh, 0) * _WH_PER_KWH
    ).astype(np.int64)
    columns = np.array(
        [
            watt_hours,
            kwh.view(np.int64),
            *(readings[name] for name in _counts(readings.dtype)),
        ],
        "<i8",
    )
    columns[1] ^= (watt_hours / _WH_PER_KWH).view(np.int64)
    columns[2:, 1:] = np.diff(columns[2:])
    return zlib.compress(columns.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def decompress_records(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Decode the output of `compressed` back into the original records."""
    byte_planes = np.frombuffer(zlib.decompress(payload), np.uint8).reshape(8, -1)
    watt_hours, xor_residuals, *deltas = np.frombuffer(
        byte_planes.T.tobytes(), "<i8"
    ).reshape(len(dtype) + 1, -1)
    readings = np.empty(len(watt_hours), dtype)
    readings["kwh"] = ((watt_hours / _WH_PER_KWH).view(np.int64) ^ xor_residuals).view(
        np.float64
    )
    for name, field_deltas in zip(_counts(dtype), deltas):
        readings[name] = np.cumsum(field_deltas)
    return readings


def _counts(dtype: np.dtype) -> list[str]:
    return [name for name in dtype.names if name != "kwh"]

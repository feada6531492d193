"""Lag and rolling-mean consumption features, computed on executors from a matrix of days by slots."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from wattmill.models.kernels import as_lists, as_matrix

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("like_days_kwh", "last_week_kwh", "yesterday_kwh", "week_ago_kwh")
HISTORY_DAYS = 28
# Offset added before the log transform to avoid log(0).
FLOOR_KWH = 0.01


def add_features(profiles: pa.Table) -> pa.Table:
    """Append an array of 48 values per feature to each profile, with nulls for slots that have no history.

    `like_days_kwh` is the geometric mean over days of the same type (weekday or weekend) in the last
    four weeks. `last_week_kwh` is the geometric mean over the last seven days.
    """
    profiles = profiles.sort_by([("meterpoint_id", "ascending"), ("date", "ascending")])
    dates = profiles["date"].to_numpy()
    meter_codes = (
        profiles["meterpoint_id"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    keys = (meter_codes << 32) + dates.astype(np.int64)
    lags = np.arange(1, HISTORY_DAYS + 1)[:, None]
    # Look up the row index for each lag. Missing days map to -1, the trailing row of NaN padding.
    positions = np.searchsorted(keys, keys - lags)
    lag_rows = np.where(keys[positions] == keys - lags, positions, -1)
    usage = np.pad(
        as_matrix(profiles["slot_kwh"]), ((0, 1), (0, 0)), constant_values=np.nan
    )

    day_type_mean = _geometric_mean_usage(
        usage, np.where(np.is_busday(dates - lags) == np.is_busday(dates), lag_rows, -1)
    )
    for name, values in zip(
        FEATURES,
        (
            day_type_mean,
            _geometric_mean_usage(usage, lag_rows[:7]),
            usage[lag_rows[0]],
            usage[lag_rows[6]],
        ),
    ):
        profiles = profiles.append_column(name, as_lists(values))
    return profiles


def _geometric_mean_usage(usage: np.ndarray, lag_rows: np.ndarray) -> np.ndarray:
    """Return the geometric mean of the `usage` rows indexed by each column of `lag_rows`, ignoring NaNs."""
    is_present = ~np.isnan(usage)
    log_usage = np.where(is_present, np.log(usage + FLOOR_KWH), 0.0)
    sums = sum(log_usage[rows] for rows in lag_rows)
    counts = is_present[lag_rows].sum(axis=0, dtype=np.uint8)
    return np.exp(sums / np.where(counts > 0, counts, np.nan)) - FLOOR_KWH

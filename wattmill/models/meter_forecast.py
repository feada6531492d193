"""A day-ahead forecast of each meter's half-hourly consumption.

A single linear model for all meters uses lagged consumption in the same slot as its features. It is
fitted in log space, which gives meters of all sizes equal weight, dampens isolated spikes, and
keeps the forecast near the median, reducing absolute error. All steps take the materialized output
of `build_plausible_profiles`.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    unix_date,
)

from wattmill.functions.energy import MAX_PLAUSIBLE_KWH, mean_kwh
from wattmill.functions.times import SLOTS_PER_DAY, slot_start
from wattmill.functions.vectors import null_vector
from wattmill.models.forecast_features import (
    FEATURES,
    FLOOR_KWH,
    HISTORY_DAYS,
    add_features,
)
from wattmill.operators.joins import join_lookup
from wattmill.schemas import DOUBLE_ARRAY, METER_COL, TIME_COL, VALUE_COL, extend_schema

INTERCEPT = "intercept"

_PERIOD_DAYS = 512
_PROFILES_PER_CALL = 4000
# The prior uses only the mean over days of the same type, and weighs about as much as one training example.
_PRIOR_WEIGHTS = {"like_days_kwh": 1.0}
_PRIOR_STRENGTH = 1.0


def train(profiles: DataFrame, before: date) -> DataFrame:
    """Fit the model on all readings earlier than `before` and return each `feature` with its `weight`.

    One aggregation computes the 30 sums of the normal equations, which are solved on the driver.
    Ridge regularisation shrinks towards the prior weights, whose influence decreases with more data.
    """
    feature_names = (INTERCEPT, *FEATURES)
    training_data = (
        _build_labelled_examples(_with_features(_before(profiles, before)))
        .filter(coalesce(*FEATURES).isNotNull())
        .select(lit(1.0), *map(_log_feature, FEATURES), _log_kwh(col(VALUE_COL)))
        .toDF(*feature_names, "label")
    )
    sums = training_data.agg(
        *[
            F.sum(col(name) * col(other))
            for name in feature_names
            for other in training_data.columns
        ]
    ).first()
    cross_products = np.nan_to_num(np.array(sums, dtype=float)).reshape(
        len(feature_names), -1
    )
    ridge = _PRIOR_STRENGTH * np.eye(len(feature_names))
    prior = [_PRIOR_WEIGHTS.get(name, 0.0) for name in feature_names]
    weights = np.linalg.solve(
        cross_products[:, :-1] + ridge, cross_products[:, -1] + ridge @ prior
    )
    # Floating-point sums depend on task completion order, so round the weights to make reruns reproducible.
    return profiles.sparkSession.createDataFrame(
        pa.table({"feature": feature_names, "weight": weights.round(4)})
    )


def score_period(
    profiles: DataFrame, model: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return actuals, forecasts and a naive baseline for a period, for meters with readings before it.

    The naive baseline is the value a week earlier, falling back to the meter's mean before the period.
    """
    meter_means = _compute_meter_means(_before(profiles, first_day))
    with_history = profiles.filter(
        col("date").between(first_day - timedelta(HISTORY_DAYS), last_day)
    )
    days = _with_features(with_history).filter(col("date") >= lit(first_day))
    return _build_labelled_examples(join_lookup(days, meter_means, METER_COL)).select(
        METER_COL,
        slot_start("date", col("slot")).alias(TIME_COL),
        col(VALUE_COL).alias("actual_kwh"),
        coalesce("week_ago_kwh", "mean_kwh").alias("naive_kwh"),
        _predict_kwh(model, col("mean_kwh")).alias("forecast_kwh"),
    )


def forecast_day(
    profiles: DataFrame, model: DataFrame, day: date, max_inactive_days: int
) -> DataFrame:
    """Forecast every half hour of a future day for each meter with a reading in the preceding `max_inactive_days`."""
    age_days = datediff(lit(day), "date")
    history = profiles.filter(age_days.between(1, HISTORY_DAYS))
    meter_means = _compute_meter_means(
        profiles.filter(age_days.between(1, max_inactive_days))
    )
    placeholders = meter_means.select(
        METER_COL, lit(day).alias("date"), null_vector(SLOTS_PER_DAY).alias("slot_kwh")
    )
    days = _with_features(history.unionByName(placeholders)).filter(
        col("date") == lit(day)
    )
    return _explode_half_hours(join_lookup(days, meter_means, METER_COL)).select(
        METER_COL,
        slot_start("date", col("slot")).alias(TIME_COL),
        _predict_kwh(model, col("mean_kwh")).alias("forecast_kwh"),
    )


def _compute_meter_means(profiles: DataFrame) -> DataFrame:
    return (
        profiles.withColumn(VALUE_COL, explode("slot_kwh"))
        .groupBy(METER_COL)
        .agg(mean_kwh(VALUE_COL).alias("mean_kwh"))
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns. Long histories are partitioned into periods, each with a copy of its lookback window."""

    def period_index(day: Column) -> Column:
        return floor(unix_date(day) / _PERIOD_DAYS)

    row_period = period_index(col("date"))
    periods = profiles.withColumn(
        "period",
        explode(sequence(row_period, period_index(date_add("date", HISTORY_DAYS)))),
    )
    periods = periods.withColumn(
        "bucket", pmod(F.hash(METER_COL), profiles.count() // _PROFILES_PER_CALL + 1)
    )
    output_schema = extend_schema(
        periods.schema, **dict.fromkeys(FEATURES, DOUBLE_ARRAY)
    )
    return (
        periods.groupBy("bucket", "period")
        .applyInArrow(add_features, output_schema)
        .filter(col("period") == row_period)
    )


def _explode_half_hours(days: DataFrame) -> DataFrame:
    """Explode each day into one row per half-hour slot with that slot's feature values."""
    slots = days.select("*", posexplode("slot_kwh").alias("slot", VALUE_COL))
    return slots.withColumns({name: get(name, "slot") for name in FEATURES})


def _build_labelled_examples(days: DataFrame) -> DataFrame:
    return _explode_half_hours(days).filter(col(VALUE_COL).isNotNull())


def _predict_kwh(model: DataFrame, fallback_kwh: Column) -> Column:
    """Predict consumption for a half hour, using `fallback_kwh` if all its features are null."""
    weights = dict(model.select("feature", "weight").collect())
    intercept = lit(weights.pop(INTERCEPT))
    prediction = (
        exp(
            sum(
                (weights[name] * _log_feature(name) for name in sorted(weights)),
                intercept,
            )
        )
        - FLOOR_KWH
    )
    return least(
        greatest(coalesce(prediction, fallback_kwh), lit(0.0)), lit(MAX_PLAUSIBLE_KWH)
    )


def _before(profiles: DataFrame, day: date) -> DataFrame:
    return profiles.filter(col("date") < lit(day))


def _log_feature(name: str) -> Column:
    """Log-transform a feature, imputing nulls with the first non-null feature."""
    return _log_kwh(coalesce(name, *FEATURES))


def _log_kwh(kwh: Column) -> Column:
    return log(kwh + FLOOR_KWH)

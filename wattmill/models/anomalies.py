"""Detect meter days that deviate from the meter's baseline and classify the suspected cause.

Each day has three features: `level` (log mean consumption), `swing` (log coefficient of variation)
and `night` (share of consumption at night). Each is compared with the meter's median for that day
type, adjusted for effects common to all meters on that date (weather, holidays), and scaled by the
meter's median absolute deviation (MAD). Using medians tolerates up to half the days being outliers.

Every meter day is scored. Sparse data is down-weighted rather than filtered out: deviations shrink
towards zero for incomplete days and short meter histories, and the peer adjustment shrinks when
there are few meters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lag,
    lead,
    lit,
    log,
    median,
    percentile,
    posexplode_outer,
    shiftright,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wattmill.functions.columns import first_matching_reason
from wattmill.functions.energy import MAX_PLAUSIBLE_KWH, is_plausible, mean_kwh, sum_kwh
from wattmill.functions.times import SLOTS_PER_DAY, is_weekend
from wattmill.operators.joins import join_lookup
from wattmill.operators.ordering import with_positions
from wattmill.operators.outliers import MAD_PER_SIGMA
from wattmill.operators.sheets import combine_day_blocks
from wattmill.schemas import METER_COL, VALUE_COL
from wattmill.sinks.scratch import materialize

# Minimum dispersion per feature, so that a very regular meter is not flagged for minor deviations.
_MIN_DISPERSION = {"level": 0.1, "swing": 0.15, "night": 0.05}

# Shrinkage priors: an estimate gets half weight with this many other days, or peer meters on a date.
_PRIOR_DAYS = 2
_PRIOR_METERS = 3
_NIGHT_SLOTS = 12
_STUCK_REPEATS = 24
_BACKWARD_READINGS = 3
_FLOOR = 0.01


def anomalous_days(sheets: DataFrame, min_score: float) -> DataFrame:
    """Return meter days with a `score` of at least `min_score`, with their rank (`place`) and `suspected_cause`.

    The score is the largest absolute robust z-score across features. Out-of-range and stuck
    readings are flagged even without history. The cause is the first matching rule:

    - `fault`: an isolated out-of-range value, or consecutive readings that are unchanged for half the day.
    - `empty_home`: usage far below baseline, with either low variation (standby load) or a multi-day run that later recovers.
    - `tampering`: the meter ran backwards, or usage is far below baseline in any other pattern.
    - `unusual_use`: any other deviation.

    `coverage` is the fraction of the day's half-hour slots that have a value.
    """
    days = materialize(
        _add_baseline_deviations(_compute_daily_features(sheets)), "meter-day-traits"
    )
    flagged = _score_anomalies(_subtract_peer_deviations(days), min_score).filter(
        col("score") >= min_score
    )
    flagged = materialize(flagged, "anomalous-days")
    # Many days can share a score, so break ties with a hash, which also salts the bands to avoid skew.
    tiebreaker = F.hash(METER_COL, "date")
    band = struct(-col("score"), shiftright(tiebreaker, 26))
    ranked = with_positions(flagged, [], [tiebreaker, METER_COL, "date"], band)
    return ranked.select(col("position").alias("place"), *flagged.columns)


def _compute_daily_features(sheets: DataFrame) -> DataFrame:
    value = col(VALUE_COL)
    aligned_value = when(col("offset") == 0, value)
    kwh = when(is_plausible(aligned_value), value)
    mean = coalesce(mean_kwh(kwh), lit(0.0))
    night_kwh = sum_kwh(when(col("slot") < _NIGHT_SLOTS, kwh))
    return (
        combine_day_blocks(sheets)
        .select("*", posexplode_outer("slot_kwh").alias("slot", VALUE_COL))
        .groupBy(METER_COL, "date")
        .agg(
            (count(aligned_value) / SLOTS_PER_DAY).alias("coverage"),
            count_if(value < 0).alias("negative"),
            count_if(value > MAX_PLAUSIBLE_KWH).alias("huge"),
            (
                count_if(value == get("slot_kwh", col("slot") + 1)) >= _STUCK_REPEATS
            ).alias("flat"),
            (mean * SLOTS_PER_DAY).alias("day_kwh"),
            log(mean + _FLOOR).alias("level"),
            log((stddev_pop(kwh) + _FLOOR / 10) / (mean + _FLOOR)).alias("swing"),
            try_divide(night_kwh, sum_kwh(kwh)).alias("night"),
        )
    )


def _add_baseline_deviations(days: DataFrame) -> DataFrame:
    day_type_window = Window.partitionBy(METER_COL, "weekend")
    weight = col("coverage") ** 2

    def weighted_median(col_name: str) -> Column:
        return percentile(
            col_name, 0.5, F.round(weight * SLOTS_PER_DAY**2).cast("long")
        ).over(day_type_window)

    deviations = {
        feature: weight * (col(feature) - weighted_median(feature))
        for feature in _MIN_DISPERSION
    }
    return days.withColumn("weekend", is_weekend("date")).withColumns(
        {"usual_kwh": weighted_median("day_kwh"), **deviations}
    )


def _subtract_peer_deviations(days: DataFrame) -> DataFrame:
    """Subtract the mean deviation of the other meters on the same date, clipping each to limit outlier influence."""

    def clip(feature: str) -> Column:
        limit = 3 * _MIN_DISPERSION[feature]
        return when(F.abs(feature) > limit, signum(feature) * limit).otherwise(
            col(feature)
        )

    def peer_mean(feature: str) -> Column:
        return (col(f"all_{feature}") - clip(feature)) / (
            col("meters") - 1 + _PRIOR_METERS
        )

    sums = [F.sum(clip(feature)).alias(f"all_{feature}") for feature in _MIN_DISPERSION]
    daily_totals = days.groupBy("date").agg(count("*").alias("meters"), *sums)
    residuals = {
        feature: col(feature) - peer_mean(feature) for feature in _MIN_DISPERSION
    }
    return join_lookup(days, daily_totals, "date", "left").withColumns(residuals)


def _score_anomalies(days: DataFrame, min_score: float) -> DataFrame:
    meter_window = Window.partitionBy(METER_COL)

    def standardise(feature: str) -> Column:
        dispersion = greatest(
            median(F.abs(feature)).over(meter_window) / MAD_PER_SIGMA,
            lit(_MIN_DISPERSION[feature]),
        )
        other_days = F.sum("coverage").over(meter_window) - col("coverage")
        return col(feature) / dispersion * other_days / (other_days + _PRIOR_DAYS)

    invalid_count = col("negative") + col("huge")
    rule_score = when((invalid_count > 0) | col("flat"), invalid_count + min_score)
    return days.withColumns(
        {feature: standardise(feature) for feature in _MIN_DISPERSION}
    ).select(
        METER_COL,
        "date",
        F.round(
            greatest(
                lit(0.0), rule_score, *[F.abs(feature) for feature in _MIN_DISPERSION]
            ),
            2,
        ).alias("score"),
        _classify_cause(clearly=min_score / 2).alias("suspected_cause"),
        F.round("day_kwh", 3).alias("day_kwh"),
        F.round("usual_kwh", 3).alias("usual_kwh"),
        invalid_count.alias("impossible_readings"),
        "coverage",
    )


def _classify_cause(clearly: float) -> Column:
    """Classify the suspected cause from standardised features, ignoring deviations smaller than the threshold `clearly`."""
    date_window = Window.partitionBy(METER_COL).orderBy("date")
    is_low_usage = col("level") <= -clearly
    has_adjacent_low_day = lag(is_low_usage).over(date_window) | lead(
        is_low_usage
    ).over(date_window)
    recovers = col("date") < F.max(when(~is_low_usage, col("date"))).over(
        Window.partitionBy(METER_COL)
    )
    runs_backwards = col("negative") >= _BACKWARD_READINGS
    return first_matching_reason(
        {
            "fault": (col("huge") > 0)
            | ((col("negative") > 0) & ~runs_backwards)
            | col("flat"),
            "empty_home": is_low_usage
            & ~runs_backwards
            & ((col("swing") <= -clearly) | (has_adjacent_low_day & recovers)),
            "tampering": runs_backwards | is_low_usage,
            "unusual_use": lit(True),
        }
    )

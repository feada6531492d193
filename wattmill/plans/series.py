"""Per-meter time series jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattmill.operators import outliers, series
from wattmill.operators.raw_rows import filter_date_range
from wattmill.operators.sheets import build_clean_day_blocks
from wattmill.sinks.scratch import materialize
from wattmill.sources.tables import InputTables


def meter_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the readings into one row per meter and day with 48 half-hour values."""
    return series.build_profiles_with_totals(_load_daily_arrays(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing half-hour intervals in each meter's time series."""
    return series.find_reading_gaps(_load_daily_arrays(spark, data_dir))


def stuck_meter_runs(
    spark: SparkSession, data_dir: str, *, min_intervals: int = 12
) -> DataFrame:
    """Detect meters that report the same value, including zero, for at least `min_intervals` consecutive intervals."""
    return series.find_stuck_runs(_load_daily_arrays(spark, data_dir), min_intervals)


def fill_short_gaps(
    spark: SparkSession, data_dir: str, *, max_gap: int = 4
) -> DataFrame:
    """Linearly interpolate missing or implausible readings in gaps of up to `max_gap` intervals."""
    return series.interpolate_short_gaps(_load_daily_arrays(spark, data_dir), max_gap)


def estimated_daily_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2020, 12, 7),
    last_day: date = date(2021, 1, 10),
) -> DataFrame:
    """Estimate daily totals, imputing missing intervals with the meter's mean for the same weekday and slot."""
    day_blocks = build_clean_day_blocks(
        filter_date_range(
            InputTables(spark, data_dir).raw_readings(), first_day, last_day
        )
    )
    return series.impute_meter_days(day_blocks, first_day, last_day)


def consumption_outliers(
    spark: SparkSession, data_dir: str, *, min_readings: int = 7, max_score: float = 3.5
) -> DataFrame:
    """Flag outliers by modified z-score, computed per meter and half-hour slot."""
    return outliers.find_slot_outliers(
        _load_daily_arrays(spark, data_dir), min_readings, max_score
    )


def clipped_meter_baseline(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0, max_passes: int = 5
) -> DataFrame:
    """Compute each meter's baseline mean and standard deviation using iterative sigma clipping."""
    return outliers.compute_sigma_clipped_baseline(
        materialize(_load_daily_arrays(spark, data_dir), "sheets"),
        deviations,
        max_passes,
    )


def _load_daily_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_day_blocks(InputTables(spark, data_dir).raw_readings())

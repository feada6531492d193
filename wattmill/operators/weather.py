"""Weather normalisation of consumption using heating degree days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    greatest,
    lit,
    month,
    regr_intercept,
    regr_slope,
    when,
)

from wattmill.functions.times import SLOTS_PER_DAY, parse_date
from wattmill.operators.agreements import with_region
from wattmill.operators.joins import join_lookup
from wattmill.operators.readings import meter_days, get_plausible_readings
from wattmill.schemas import METER_COL

# Failed sensors report temperatures beyond this.
_MAX_CELSIUS = 50.0
_MIN_DEGREE_DAY_RANGE = 0.001


def degree_days(weather: DataFrame, base_celsius: float) -> DataFrame:
    """Compute heating `degree_days` per region and date, and `normal`, their mean for that calendar day over all years."""
    heating_degree_days = greatest(base_celsius - avg("temperature_c"), lit(0.0))
    calendar_day_window = Window.partitionBy(
        "region", month("date"), dayofmonth("date")
    )
    return (
        weather.withColumn("date", parse_date("weather_date"))
        .dropna(subset=["region", "date"])
        .filter(F.abs("temperature_c") <= _MAX_CELSIUS)
        .groupBy("region", "date")
        .agg(heating_degree_days.alias("degree_days"))
        .withColumn("normal", avg("degree_days").over(calendar_day_window))
    )


def normalise_for_weather(
    day_blocks: DataFrame,
    meterpoint: DataFrame,
    region_degree_days: DataFrame,
    min_readings: int,
) -> DataFrame:
    """Regress each meter's daily consumption on degree days and estimate its consumption in normal weather.

    `region_degree_days` is the output of `degree_days`. Only days with at least `min_readings` plausible readings
    are used, scaled up to full days. The fit is least squares with a non-negative intercept (base load) and slope.
    The slope is zero if the degree days barely vary.
    """
    daily_usage = meter_days(get_plausible_readings(day_blocks)).filter(
        col("readings") >= min_readings
    )
    daily_usage = join_lookup(
        with_region(daily_usage, meterpoint), region_degree_days, ["region", "date"]
    )
    x = col("degree_days")
    y = SLOTS_PER_DAY * col("total_kwh") / col("readings")

    ols_slope = regr_slope(y, x)
    ols_intercept = regr_intercept(y, x)
    is_flat = (F.max(x) - F.min(x) < _MIN_DEGREE_DAY_RANGE) | (ols_slope < 0)
    has_negative_intercept = ols_intercept < 0
    intercept = (
        when(is_flat, avg(y)).when(has_negative_intercept, 0.0).otherwise(ols_intercept)
    )
    slope = (
        when(is_flat, 0.0)
        .when(has_negative_intercept, F.sum(x * y) / F.sum(x * x))
        .otherwise(ols_slope)
    )
    return daily_usage.groupBy(METER_COL).agg(
        count("*").alias("days"),
        F.sum(y).alias("observed_kwh"),
        intercept.alias("daily_base_kwh"),
        slope.alias("kwh_per_degree_day"),
        (slope * F.sum(x)).alias("heating_kwh"),
        (F.sum(y) + slope * (F.sum("normal") - F.sum(x))).alias("corrected_kwh"),
    )

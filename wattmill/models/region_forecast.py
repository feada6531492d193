"""A forecast of each region's demand per meter, based on its weekday and weekend load curves.

Training and scoring take the output of `compute_region_demand`, which has one row per region and half hour.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from wattmill.functions.energy import sum_kwh
from wattmill.functions.times import is_weekend, slot_index, slot_start, utc_date
from wattmill.functions.vectors import all_slots
from wattmill.schemas import TIME_COL


def train(demand: DataFrame, before: date, half_life_days: float) -> DataFrame:
    """Compute `forecast_kwh` per day type and slot for each region with demand earlier than `before`.

    The forecast is a weighted median, which is robust to holidays and outages. All history is used,
    with weights that halve every `half_life_days` to track seasonality. Slots without history
    fall back to the other day type, and then to `flat_kwh`, the region's overall mean.
    """
    day = utc_date(TIME_COL)
    history = demand.filter(day < lit(before)).select("*", _place())
    slot_window = Window.partitionBy("place", "weekend", "slot")
    weight = F.pow(0.5, datediff(F.max(day).over(slot_window), day) / half_life_days)
    cumulative_share = F.sum("weight").over(
        slot_window.orderBy("demand", TIME_COL)
    ) / F.sum("weight").over(slot_window)
    medians = (
        history.withColumns(
            {
                "weekend": is_weekend(day),
                "slot": slot_index(TIME_COL),
                "demand": expr("kwh / meters"),
            }
        )
        .withColumn("weight", weight)
        .withColumn("share", cumulative_share)
        .filter(col("share") >= 0.5)
        .groupBy("place", "weekend", "slot")
        .agg(F.min("demand").alias("median_kwh"))
    )
    day_type_fallback = avg("median_kwh").over(Window.partitionBy("place", "slot"))
    return (
        history.groupBy("place")
        .agg((sum_kwh("kwh") / F.sum("meters")).alias("flat_kwh"))
        .withColumn("weekend", explode(lit([False, True])))
        .withColumn("slot", explode(all_slots()))
        .join(medians, ["place", "weekend", "slot"], "left")
        .withColumn(
            "forecast_kwh", coalesce("median_kwh", day_type_fallback, "flat_kwh")
        )
        .select("place.region", "weekend", "slot", "flat_kwh", "forecast_kwh")
    )


def score_period(
    curves: DataFrame, demand: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the forecast for every region and half hour of a period, with actual demand where available."""
    forecasts = (
        curves.withColumn("date", explode(sequence(lit(first_day), lit(last_day))))
        .filter(is_weekend("date") == col("weekend"))
        .select(
            _place(),
            slot_start("date", col("slot")).alias(TIME_COL),
            "flat_kwh",
            "forecast_kwh",
        )
    )
    actuals = demand.select(
        _place(), TIME_COL, (col("kwh") / col("meters")).alias("actual_kwh")
    )
    return forecasts.join(actuals, ["place", TIME_COL], "left").select(
        "place.region", TIME_COL, "actual_kwh", "flat_kwh", "forecast_kwh"
    )


def _place() -> Column:
    """Wrap the region in a struct to make a null-safe join key."""
    return struct("region").alias("place")

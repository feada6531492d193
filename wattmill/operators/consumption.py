"""Aggregate consumption by tariff, account, region and meter, counting each reading once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    grouping_id,
    least,
    median,
    min_by,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from wattmill.functions.energy import kwh_to_kw, mean_kwh, sum_kwh, sum_kwh_or_zero
from wattmill.functions.times import is_weekend, month_start, utc_date, week_start
from wattmill.operators.agreements import with_region
from wattmill.operators.attribution import join_agreement_in_force
from wattmill.operators.readings import meter_days, get_plausible_readings
from wattmill.operators.sheets import unpack_day_blocks
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL


def compute_dated_product_daily_totals(
    day_blocks: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Compute the meter count and consumption per day and tariff name in force on that day."""
    return (
        _get_attributed_meter_days(day_blocks, timeline)
        .groupBy("display_name", "date")
        .agg(
            count("*").alias("meterpoint_count"),
            sum_kwh("total_kwh").alias("total_kwh"),
        )
    )


def compute_account_monthly_totals(
    day_blocks: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Compute meter and reading counts, total consumption and variable-tariff consumption per account and month."""
    return (
        _get_attributed_meter_days(day_blocks, timeline)
        .groupBy("account_id", month_start("date").alias("month_start"))
        .agg(
            count_distinct(METER_COL).alias("meterpoint_count"),
            F.sum("readings").alias("readings"),
            sum_kwh_or_zero("total_kwh").alias("total_kwh"),
            sum_kwh_or_zero(when(col("is_variable") == 1, col("total_kwh"))).alias(
                "variable_kwh"
            ),
        )
    )


def compute_subtotals(
    day_blocks: DataFrame, timeline: DataFrame, meterpoint: DataFrame
) -> DataFrame:
    """Compute exact meter counts and consumption for every grouping set of region, tariff name and date.

    `subtotal` is the grouping ID: it adds 4, 2 and 1 respectively when these columns are rolled up.
    A meter has one region and one tariff per day, so distinct counts can be computed as sums. When
    grouping by date, every meter day counts. Otherwise only each meter's first day counts, per tariff
    name or overall. The cube then runs on a small pre-aggregated table instead of eight copies of
    the meter days.
    """

    def is_first_day(*keys: str) -> Column:
        return row_number().over(Window.partitionBy(*keys).orderBy("date")) == 1

    pre_aggregated = (
        with_region(_get_attributed_meter_days(day_blocks, timeline), meterpoint)
        .withColumn("first_at_all", is_first_day(METER_COL))
        .withColumn("first_on_tariff", is_first_day(METER_COL, "display_name"))
        .groupBy("region", "display_name", "date")
        .agg(
            count("*").alias("meters"),
            count_if("first_on_tariff").alias("new_on_tariff"),
            count_if("first_at_all").alias("new_at_all"),
            sum_kwh("total_kwh").alias("kwh"),
        )
    )
    meter_count = (
        when(grouping("date") == 0, F.sum("meters"))
        .when(grouping("display_name") == 0, F.sum("new_on_tariff"))
        .otherwise(F.sum("new_at_all"))
    )
    return (
        pre_aggregated.cube("region", "display_name", "date")
        .agg(
            grouping_id().cast("int").alias("subtotal"),
            meter_count.alias("meterpoint_count"),
            sum_kwh("kwh").alias("total_kwh"),
        )
        .select(
            "subtotal",
            "region",
            "display_name",
            "date",
            "meterpoint_count",
            "total_kwh",
        )
    )


def compute_product_load_profile(
    day_blocks: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Compute the mean and maximum plausible reading per tariff name and slot, for weekdays and weekends."""
    return (
        get_plausible_readings(
            join_agreement_in_force(day_blocks, timeline).withColumn(
                "weekend", is_weekend("date")
            )
        )
        .groupBy("display_name", "weekend", "slot")
        .agg(
            count("*").alias("readings"),
            mean_kwh(VALUE_COL).alias("avg_kwh"),
            F.max(VALUE_COL).alias("max_kwh"),
        )
    )


def compute_region_demand(day_blocks: DataFrame, meterpoint: DataFrame) -> DataFrame:
    """Compute the sum (`kwh`) and count (`meters`) of plausible readings per region and half hour."""
    return (
        get_plausible_readings(with_region(day_blocks, meterpoint))
        .groupBy("region", TIME_COL)
        .agg(sum_kwh(VALUE_COL).alias("kwh"), count("*").alias("meters"))
    )


def compute_region_daily_peak(
    day_blocks: DataFrame, meterpoint: DataFrame
) -> DataFrame:
    """Compute the peak half hour (earliest on ties) and load factor (mean / peak demand) per region and day."""
    demand = compute_region_demand(day_blocks, meterpoint).withColumn(
        "kwh", F.round("kwh", 3)
    )
    peak_sort_key = struct(-col("kwh"), TIME_COL)
    return (
        demand.groupBy("region", utc_date(TIME_COL).alias("date"))
        .agg(
            min_by(TIME_COL, peak_sort_key).alias("peak_interval"),
            F.max("kwh").alias("peak_kwh"),
            min_by("meters", peak_sort_key).alias("meters_at_peak"),
            mean_kwh("kwh").alias("mean_kwh"),
        )
        .withColumn("load_factor", try_divide("mean_kwh", "peak_kwh"))
    )


def rank_top_consumers(
    day_blocks: DataFrame, meterpoint: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` meters by consumption in each region and week.

    Spark applies the rank limit in every task before the shuffle, so a large region is
    never sorted in full.
    """
    weekly_totals = (
        get_plausible_readings(day_blocks.withColumn("week_start", week_start("date")))
        .groupBy(METER_COL, "week_start")
        .agg(
            F.round(sum_kwh(VALUE_COL), 3).alias("total_kwh"),
            F.max(VALUE_COL).alias("peak_kwh"),
        )
    )
    rank_window = Window.partitionBy("region", "week_start").orderBy(
        desc("total_kwh"), METER_COL
    )
    return (
        with_region(weekly_totals, meterpoint)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("region", "week_start", "place", METER_COL, "total_kwh", "peak_kwh")
    )


def compute_rolling_weekly_totals(day_blocks: DataFrame) -> DataFrame:
    """Compute consumption over the trailing seven calendar days and the previous seven, per meter and day."""
    daily_totals = meter_days(get_plausible_readings(day_blocks)).withColumnRenamed(
        "total_kwh", "day_kwh"
    )
    meter_window = Window.partitionBy(METER_COL).orderBy("day_number")
    week_window = meter_window.rangeBetween(-6, 0)
    previous_week_window = meter_window.rangeBetween(-13, -7)
    return daily_totals.withColumn("day_number", unix_date("date")).select(
        METER_COL,
        "date",
        "day_kwh",
        sum_kwh("day_kwh", over=week_window).alias("week_kwh"),
        count("*").over(week_window).alias("week_days"),
        sum_kwh("day_kwh", over=previous_week_window).alias("previous_week_kwh"),
    )


def estimate_standby_load(day_blocks: DataFrame, min_readings: int) -> DataFrame:
    """Estimate each meter's standby (always-on) load and its share of the meter's consumption.

    The estimate is the median daily minimum over days with at least `min_readings` plausible readings,
    so it is robust to a power cut or a day away. Daily standby consumption is capped at the day's total.
    """
    daily_totals = meter_days(
        get_plausible_readings(day_blocks), F.min(VALUE_COL).alias("min_kwh")
    )
    daily_standby_kwh = least(col("standby_kwh") * col("readings"), "total_kwh")
    return (
        daily_totals.filter(col("readings") >= min_readings)
        .withColumn(
            "standby_kwh", median("min_kwh").over(Window.partitionBy(METER_COL))
        )
        .groupBy(METER_COL)
        .agg(
            count("*").alias("days"),
            kwh_to_kw(F.max("standby_kwh")).alias("standby_kw"),
            try_divide(sum_kwh(daily_standby_kwh), sum_kwh("total_kwh")).alias(
                "standby_share"
            ),
        )
    )


def _get_attributed_meter_days(day_blocks: DataFrame, timeline: DataFrame) -> DataFrame:
    return join_agreement_in_force(meter_days(unpack_day_blocks(day_blocks)), timeline)

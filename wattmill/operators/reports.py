"""Published consumption reports and their reconciliation.

The two tariff reports count a reading once for every agreement its meter has ever had, regardless
of agreement dates, so their totals can exceed metered consumption. `reconcile_daily_totals`
quantifies the difference. See `operators.consumption` for reports that respect agreement dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from wattmill.functions.energy import mean_kwh, sum_kwh, sum_kwh_or_zero
from wattmill.operators.agreements import STAGED_COLUMNS, get_usable_agreements
from wattmill.operators.joins import join_lookup, join_skewed
from wattmill.operators.readings import meter_days
from wattmill.operators.sheets import unpack_day_blocks
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL
from wattmill.sources.tables import ReferenceTables


def half_hour_totals(day_blocks: DataFrame) -> DataFrame:
    """Compute the meter count and total consumption per exact timestamp.

    Readings are unique per meter and timestamp, so the row count equals the meter count.
    """
    return (
        unpack_day_blocks(day_blocks)
        .groupBy(TIME_COL)
        .agg(
            count("*").alias("meterpoint_count"), sum_kwh(VALUE_COL).alias("total_kwh")
        )
    )


def join_readings_to_agreements(
    day_blocks: DataFrame, staged_agreements: DataFrame
) -> DataFrame:
    """Join each reading to every staged agreement for its meter."""
    agreement_cols = [name for name in STAGED_COLUMNS if name != METER_COL]
    return unpack_day_blocks(
        join_skewed(day_blocks, staged_agreements, METER_COL, rarely_crowded=True)
    ).select(METER_COL, TIME_COL, VALUE_COL, *agreement_cols)


def compute_product_half_hour_average(
    day_blocks: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute mean consumption per exact timestamp and tariff name, using `weights` from `compute_tariff_weights`."""
    weighted_readings = unpack_day_blocks(join_lookup(day_blocks, weights, METER_COL))
    return weighted_readings.groupBy(TIME_COL, "display_name").agg(
        mean_kwh(VALUE_COL, "weight").alias("avg_kwh")
    )


def product_daily_totals(day_blocks: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute meter count and consumption per tariff name and date, using `weights` from `compute_tariff_weights`."""
    return (
        join_lookup(meter_days(unpack_day_blocks(day_blocks)), weights, METER_COL)
        .groupBy("display_name", "date")
        .agg(
            count("*").alias("meterpoint_count"),
            sum_kwh("total_kwh", "weight").alias("total_kwh"),
        )
    )


def reconcile_daily_totals(day_blocks: DataFrame, weights: DataFrame) -> DataFrame:
    """Reconcile the tariff totals for each date: `reported_kwh` = `metered_kwh` - `dropped_kwh` + `repeated_kwh`."""
    agreements_per_meter = weights.groupBy(METER_COL).agg(
        F.sum("weight").alias("agreements")
    )
    agreement_count = coalesce("agreements", lit(0))
    return (
        join_lookup(
            meter_days(unpack_day_blocks(day_blocks)),
            agreements_per_meter,
            METER_COL,
            "left",
        )
        .groupBy("date")
        .agg(
            sum_kwh_or_zero("total_kwh").alias("metered_kwh"),
            sum_kwh_or_zero("total_kwh", agreement_count).alias("reported_kwh"),
            sum_kwh_or_zero(when(agreement_count == 0, col("total_kwh"))).alias(
                "dropped_kwh"
            ),
            sum_kwh_or_zero("total_kwh", greatest(agreement_count - 1, lit(0))).alias(
                "repeated_kwh"
            ),
        )
    )


def find_unattributed_consumption(
    day_blocks: DataFrame, reference: ReferenceTables
) -> DataFrame:
    """Find meters whose readings are excluded from the tariff reports, with the `reason` and consumption totals."""
    meter_totals = (
        unpack_day_blocks(day_blocks)
        .groupBy(METER_COL)
        .agg(
            count("*").alias("readings"),
            sum_kwh(VALUE_COL).alias("total_kwh"),
            F.min(TIME_COL).alias("first_interval"),
            F.max(TIME_COL).alias("last_interval"),
        )
    )
    unmatched_meters = meter_totals.join(
        get_usable_agreements(reference).select(METER_COL).distinct(),
        METER_COL,
        "left_anti",
    )
    for table, flag_col in (
        (reference.meterpoint, "registered"),
        (reference.agreement, "contracted"),
    ):
        unmatched_meters = unmatched_meters.join(
            table.select(METER_COL, lit(True).alias(flag_col)).distinct(),
            METER_COL,
            "left",
        )
    reason = (
        when(col("registered").isNull(), "unknown_meter")
        .when(col("contracted").isNull(), "no_agreement")
        .otherwise("unusable_agreement")
    )
    return unmatched_meters.select(
        METER_COL,
        reason.alias("reason"),
        "readings",
        "total_kwh",
        "first_interval",
        "last_interval",
    )

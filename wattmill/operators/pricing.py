"""Consumption pricing: monthly bills under the tariffs in force, and quotes for alternative tariffs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from wattmill.functions.energy import sum_kwh_or_zero
from wattmill.functions.times import days_within, month_start, parse_date
from wattmill.operators.agreements import get_usable_agreements
from wattmill.operators.attribution import explode_supplied_days, term_in_force
from wattmill.operators.billing import PriceBands
from wattmill.operators.joins import join_lookup
from wattmill.operators.readings import get_plausible_readings
from wattmill.operators.sheets import unpack_day_blocks
from wattmill.schemas import METER_COL
from wattmill.sources.tables import ReferenceTables

_BANDS = ("night", "day", "peak")
_PRICE_COLUMNS = (*(f"{band}_rate" for band in _BANDS), "standing_charge")
_METER_BUCKETS = 256


def resolve_daily_prices(
    rates: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each tariff's effective prices for each `date` in the range.

    Overlapping rates are resolved by latest `valid_from`, then highest `rate_id`. Rates with a
    missing price, a missing start date or a malformed date are ignored.
    """
    start = parse_date("valid_from")
    end = parse_date("valid_to")
    return (
        rates.dropna(subset=["product_id", *_PRICE_COLUMNS])
        .filter(col("valid_to").isNull() | end.isNotNull())
        .withColumn("date", explode(days_within(start, end, first_day, last_day)))
        .groupBy("product_id", "date")
        .agg(F.max(struct("valid_from", "rate_id", *_PRICE_COLUMNS)).alias("entry"))
        .select(
            "product_id",
            "date",
            *[f"entry.{price_col}" for price_col in _PRICE_COLUMNS],
        )
    )


def compute_monthly_bills(
    day_blocks: DataFrame,
    timeline: DataFrame,
    rates: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute supplied meter days, consumption by band, and charges in pence per account and month in the range.

    Days without readings still incur the standing charge. Days without prices are not charged and are
    counted in `unpriced_days`.
    """
    daily_usage = explode_supplied_days(timeline, first_day, last_day).join(
        _aggregate_daily_bands(unpack_day_blocks(day_blocks)),
        [METER_COL, "date"],
        "left",
    )
    return (
        join_lookup(
            daily_usage,
            resolve_daily_prices(rates, first_day, last_day),
            ["product_id", "date"],
            "left",
        )
        .groupBy("account_id", month_start("date").alias("month_start"))
        .agg(
            count("*").alias("meter_days"),
            count_if(col("standing_charge").isNull()).alias("unpriced_days"),
            *_band_sums(),
            coalesce(F.sum(_energy_pence()), lit(0.0)).alias("energy_pence"),
            coalesce(F.sum("standing_charge"), lit(0.0)).alias("standing_pence"),
        )
        .withColumn("total_pence", col("energy_pence") + col("standing_pence"))
    )


def find_cheapest_offers(
    day_blocks: DataFrame, reference: ReferenceTables, rates: DataFrame, quote_day: date
) -> DataFrame:
    """Find each meter's cheapest tariff at `quote_day` prices and compare it with the current tariff.

    Plausible readings are pre-aggregated to four values per meter before joining to the offers. Meters are hashed
    into buckets and offers are replicated to every bucket, so the join needs no broadcast however many offers
    there are, and joined rows are aggregated in the task that produces them.
    """
    usage = (
        _aggregate_daily_bands(get_plausible_readings(day_blocks))
        .groupBy(METER_COL)
        .agg(count("*").alias("days"), *_band_sums())
    )
    current_product_id = term_in_force(quote_day)["product_id"].alias(
        "current_product_id"
    )
    meters = usage.join(
        get_usable_agreements(reference).groupBy(METER_COL).agg(current_product_id),
        METER_COL,
        "left",
    )
    offers = resolve_daily_prices(rates, quote_day, quote_day).join(
        reference.product, "product_id", "left_semi"
    )
    quotes = join_lookup(
        meters.withColumn("share", pmod(F.hash(METER_COL), _METER_BUCKETS)),
        offers.withColumn("share", explode(sequence(lit(0), lit(_METER_BUCKETS - 1)))),
        "share",
        "left",
    ).withColumn(
        "pence", F.round(_energy_pence() + col("days") * col("standing_charge"), 5)
    )
    return (
        quotes.groupBy(METER_COL, "current_product_id")
        .agg(
            F.min(struct("pence", "product_id")).alias("best"),
            F.min(
                when(col("product_id") == col("current_product_id"), col("pence"))
            ).alias("current_pence"),
        )
        .select(
            METER_COL,
            col("best.product_id").alias("best_product_id"),
            col("best.pence").alias("best_pence"),
            "current_product_id",
            "current_pence",
            (col("current_pence") - col("best.pence")).alias("saving_pence"),
        )
    )


def _aggregate_daily_bands(readings: DataFrame) -> DataFrame:
    return readings.groupBy(METER_COL, "date").agg(*PriceBands().totals())


def _band_sums() -> list[Column]:
    return [sum_kwh_or_zero(f"{band}_kwh").alias(f"{band}_kwh") for band in _BANDS]


def _energy_pence() -> Column:
    return sum(col(f"{band}_kwh") * col(f"{band}_rate") for band in _BANDS)

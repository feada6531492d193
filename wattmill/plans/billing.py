"""Jobs that prepare bills and network charges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattmill.operators import billing, pricing, settlement
from wattmill.operators.attribution import (
    build_agreement_timeline,
    explode_supplied_days,
)
from wattmill.operators.raw_rows import filter_date_range
from wattmill.operators.readings import build_plausible_profiles
from wattmill.operators.sheets import build_clean_day_blocks
from wattmill.sinks.scratch import materialize
from wattmill.sources.tables import InputTables


def time_of_use_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    night_until: int = 7,
    peak_from: int = 16,
    peak_until: int = 19,
) -> DataFrame:
    """Split each account's monthly consumption into night, day and weekday peak bands for time-of-use pricing."""
    tables = InputTables(spark, data_dir)
    bands = billing.PriceBands(night_until, peak_from, peak_until)
    day_blocks = build_clean_day_blocks(tables.raw_readings())
    timeline = build_agreement_timeline(tables.reference())
    return billing.compute_time_of_use_totals(day_blocks, timeline, bands)


def account_monthly_bill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2020, 12, 1),
    last_day: date = date(2021, 1, 31),
) -> DataFrame:
    """Compute each account's monthly energy and standing charges, using the tariff in effect on each day."""
    tables = InputTables(spark, data_dir)
    day_blocks = build_clean_day_blocks(
        filter_date_range(tables.raw_readings(), first_day, last_day)
    )
    timeline = build_agreement_timeline(tables.reference())
    return pricing.compute_monthly_bills(
        day_blocks, timeline, tables.read("tariff_rate"), first_day, last_day
    )


def cheapest_tariff_offer(
    spark: SparkSession, data_dir: str, *, quote_day: date = date(2021, 1, 11)
) -> DataFrame:
    """Find the cheapest tariff for each meter's consumption, and the saving against its current tariff."""
    tables = InputTables(spark, data_dir)
    day_blocks = build_clean_day_blocks(tables.raw_readings())
    return pricing.find_cheapest_offers(
        day_blocks, tables.reference(), tables.read("tariff_rate"), quote_day
    )


def region_settlement_volumes(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2020, 12, 7),
    last_day: date = date(2021, 1, 10),
) -> DataFrame:
    """Compute settlement volumes per region and half hour, with estimates for supplied meters that did not report."""
    tables = InputTables(spark, data_dir)
    day_blocks = build_clean_day_blocks(
        filter_date_range(tables.raw_readings(), first_day, last_day)
    )
    profiles = materialize(build_plausible_profiles(day_blocks), "profiles")
    supplied_days = explode_supplied_days(
        build_agreement_timeline(tables.reference()), first_day, last_day
    )
    return settlement.compute_settlement_volumes(
        profiles, supplied_days, tables.read("meterpoint")
    )


def unbilled_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of consecutive days on which a meter reported with no active agreement, e.g. between tenants."""
    tables = InputTables(spark, data_dir)
    return billing.find_unbilled_periods(
        build_clean_day_blocks(tables.raw_readings()),
        build_agreement_timeline(tables.reference()),
    )


def coincident_peak_demand(
    spark: SparkSession, data_dir: str, *, peaks: int = 3
) -> DataFrame:
    """Measure each meter's demand in the half hours when total demand peaked, the basis for network charges."""
    day_blocks = materialize(
        build_clean_day_blocks(InputTables(spark, data_dir).raw_readings()), "sheets"
    )
    return billing.compute_coincident_demand(day_blocks, peaks)

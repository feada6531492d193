"""Jobs that analyse agreements without using meter readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattmill.operators import agreement_history
from wattmill.operators.agreements import get_usable_agreements
from wattmill.operators.groups import build_account_groups
from wattmill.sources.tables import InputTables


def agreement_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every data quality issue in the agreement table: invalid dates, broken references and duplicates."""
    return agreement_history.find_agreement_issues(
        InputTables(spark, data_dir).reference()
    )


def agreement_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agreements for the same meter with overlapping date ranges."""
    return agreement_history.find_overlapping_agreements(
        InputTables(spark, data_dir).read("agreement")
    )


def supply_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each meter's agreements into contiguous supply periods, with the gap in days between them."""
    return agreement_history.build_supply_periods(
        InputTables(spark, data_dir).read("agreement")
    )


def active_agreements_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2020, 1, 1),
    last_day: date = date(2021, 1, 31),
) -> DataFrame:
    """Count the active agreements and their meters per tariff name on every day of a period."""
    usable_agreements = get_usable_agreements(InputTables(spark, data_dir).reference())
    return agreement_history.active_counts_by_day(
        usable_agreements, first_day, last_day
    )


def product_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meter switches from one tariff to another per month."""
    return agreement_history.count_product_switches(
        InputTables(spark, data_dir).read("agreement")
    )


def account_meter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters linked directly or transitively by shared accounts into customer groups (connected components)."""
    return build_account_groups(InputTables(spark, data_dir).read("agreement"))

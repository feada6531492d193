"""Jobs that track the customer portfolio over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattmill.operators import portfolio
from wattmill.operators.agreements import get_usable_agreements
from wattmill.operators.attribution import build_agreement_timeline
from wattmill.operators.sheets import build_clean_day_blocks
from wattmill.sinks.scratch import materialize
from wattmill.sources.tables import InputTables


def meter_tariff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlapping agreements into a history with at most one agreement in force per meter and day."""
    return portfolio.build_tariff_history(
        build_agreement_timeline(InputTables(spark, data_dir).reference())
    )


def portfolio_movements(
    spark: SparkSession,
    data_dir: str,
    *,
    opening_day: date = date(2020, 12, 1),
    closing_day: date = date(2021, 1, 1),
) -> DataFrame:
    """Break down the change in each tariff's meter count between two dates into gains, losses and switches."""
    return portfolio.compute_movements(
        get_usable_agreements(InputTables(spark, data_dir).reference()),
        opening_day,
        closing_day,
    )


def agreement_retention(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2021, 1, 10)
) -> DataFrame:
    """Estimate each tariff's Kaplan-Meier retention curve, treating ongoing agreements as right-censored."""
    return portfolio.estimate_retention(
        get_usable_agreements(InputTables(spark, data_dir).reference()), as_of
    )


def tariff_switch_impact(
    spark: SparkSession, data_dir: str, *, window_days: int = 14, min_readings: int = 40
) -> DataFrame:
    """Measure the change in a meter's consumption after a tariff switch, adjusted for the trend across all meters."""
    tables = InputTables(spark, data_dir)
    daily_totals = materialize(
        portfolio.estimate_full_day_totals(
            build_clean_day_blocks(tables.raw_readings()), min_readings
        ),
        "day-totals",
    )
    return portfolio.compute_switch_impact(
        daily_totals, build_agreement_timeline(tables.reference()), window_days
    )

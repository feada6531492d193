"""Parse agreements and join them to the product and meterpoint tables for reporting.

These joins use no broadcast hints. Spark broadcasts the product or meterpoint table when it is
below the broadcast threshold, and otherwise shuffles and splits the skewed partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    greatest,
    least,
    lit,
)

from wattmill.functions.columns import first_matching_reason
from wattmill.functions.times import parse_date
from wattmill.operators.joins import join_lookup
from wattmill.schemas import AGREEMENT, METER_COL
from wattmill.sources.tables import ReferenceTables

START = "agreement_valid_from"
END = "agreement_valid_to"

STAGED_COLUMNS = (
    "agreement_id",
    "product_id",
    METER_COL,
    START,
    END,
    "display_name",
    "is_variable",
    "region",
    "account_id",
)


def malformed_date_checks() -> dict[str, Column]:
    """Map each rejection reason to a check for a non-null start or end date that fails to parse."""
    return {
        reason: col(date_col).isNotNull() & parse_date(date_col).isNull()
        for reason, date_col in (("bad_start", START), ("bad_end", END))
    }


def malformed_agreements(agreement: DataFrame) -> DataFrame:
    """Return the raw agreements that `parse_agreements` rejects, with a `reason` column."""
    checked = agreement.select(
        *AGREEMENT.names, first_matching_reason(malformed_date_checks()).alias("reason")
    )
    return checked.filter(col("reason").isNotNull())


def parse_agreements(agreement: DataFrame) -> DataFrame:
    """Parse the start and end dates. Malformed rows are dropped, since a null end date would mean open-ended."""
    valid = agreement.filter(first_matching_reason(malformed_date_checks()).isNull())
    return valid.withColumns(
        {date_col: col(date_col).try_cast("date") for date_col in (START, END)}
    )


def covers_some_day() -> Column:
    """Return whether a parsed agreement has a meter and covers at least one day."""
    return (
        col(METER_COL).isNotNull()
        & col(START).isNotNull()
        & (col(END).isNull() | (col(END) > col(START)))
    )


def covers(day: Column) -> Column:
    """Return whether an agreement covers `day` (start inclusive, end exclusive)."""
    return (col(START) <= day) & (col(END).isNull() | (day < col(END)))


def is_active(day: date) -> Column:
    """Return whether an agreement is active for all of `day` (start and end both exclusive)."""
    return (col(START) < lit(day)) & covers(lit(day))


def get_active_spans(
    agreements: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the agreements active during a period, with `first_active` and `last_active` clipped to it."""
    bounds = {
        "first_active": greatest(date_add(START, 1), lit(first_day)),
        "last_active": least(date_sub(END, 1), lit(last_day)),
    }
    with_start_date = agreements.filter(col(START).isNotNull())
    return with_start_date.withColumns(bounds).filter(
        col("first_active") <= col("last_active")
    )


def stage_agreements(reference: ReferenceTables) -> DataFrame:
    """Return one row per combination of agreement, matching product row and matching meterpoint row."""
    return (
        _with_products(reference)
        .join(reference.meterpoint.select(METER_COL, "region"), METER_COL)
        .select(*STAGED_COLUMNS)
    )


def get_usable_agreements(reference: ReferenceTables) -> DataFrame:
    """Return the staged agreements without region, so duplicate meterpoint rows cause no fan-out."""
    return join_lookup(
        _with_products(reference),
        reference.meterpoint.select(METER_COL).distinct(),
        METER_COL,
        "left_semi",
    )


def compute_tariff_weights(reference: ReferenceTables) -> DataFrame:
    """Count the staged agreements per meter and tariff name as `weight`, regardless of their dates.

    The tariff reports count a reading once per agreement. Multiplying by the weight gives the
    same results without joining every reading to every agreement.
    """
    agreement_counts = (
        _with_products(reference)
        .groupBy(METER_COL, "display_name")
        .agg(count("*").alias("agreements"))
    )
    meterpoint_counts = reference.meterpoint.groupBy(METER_COL).agg(
        count("*").alias("listings")
    )
    weight = col("agreements") * col("listings")
    return agreement_counts.join(meterpoint_counts, METER_COL).select(
        METER_COL, "display_name", weight.alias("weight")
    )


def get_active_snapshot(staged: DataFrame, day: date) -> DataFrame:
    """Return the staged agreements that are active on `day`."""
    return staged.filter(is_active(day)).select(
        "agreement_id", METER_COL, "display_name", "is_variable"
    )


def find_closed_accounts(agreement: DataFrame, cutoff_date: date) -> DataFrame:
    """Return each `account_id` whose raw agreements all ended by `cutoff_date`. A malformed end date counts as open."""
    has_ended = coalesce(parse_date(END) <= lit(cutoff_date), lit(False))
    accounts = agreement.filter(col("account_id").isNotNull()).groupBy("account_id")
    return (
        accounts.agg(bool_and(has_ended).alias("closed"))
        .filter("closed")
        .drop("closed")
    )


def with_region(df: DataFrame, meterpoint: DataFrame) -> DataFrame:
    """Add each meter's `region`, using the minimum if it has several and null if it has none."""
    return join_lookup(
        df,
        meterpoint.groupBy(METER_COL).agg(F.min("region").alias("region")),
        METER_COL,
        "left",
    )


def _with_products(reference: ReferenceTables) -> DataFrame:
    agreements = parse_agreements(reference.agreement).select(*AGREEMENT.names)
    products = reference.product.select(
        "product_id", col("id").alias("product_row"), "display_name", "is_variable"
    )
    return agreements.join(products, "product_id")

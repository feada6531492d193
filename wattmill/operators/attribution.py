"""Attribute consumption to the single agreement in force on each day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from wattmill.functions.times import days_within
from wattmill.operators.agreements import (
    END,
    START,
    covers,
    covers_some_day,
    get_usable_agreements,
)
from wattmill.operators.joins import join_lookup
from wattmill.schemas import METER_COL
from wattmill.sources.tables import ReferenceTables

TERM_COLUMNS = (
    "agreement_id",
    "product_id",
    "account_id",
    "display_name",
    "is_variable",
)

# When agreements overlap, the one that sorts highest by these columns takes precedence.
_PRECEDENCE = (START, "agreement_id", "product_row")
_SALT_BUCKETS = 32


def term_in_force(day: date) -> Column:
    """Aggregate a meter's usable agreements to the `TERM_COLUMNS` of the one in force on `day`, or null."""
    return F.max(when(covers(lit(day)), _term_precedence_struct()))


def build_agreement_timeline(reference: ReferenceTables) -> DataFrame:
    """Split each meter's covered days into non-overlapping intervals with one agreement in force.

    An interval runs from `in_force_from` (inclusive) to `in_force_to` (exclusive, null if open-ended),
    and ends whenever any of the meter's agreements starts or ends. Resolving overlaps up front lets
    readings be attributed with a plain join that cannot duplicate them.

    When agreements start, the one with the highest precedence applies. A meter's agreements are only
    searched when one ends while others continue. That join is salted to handle meters with many agreements.
    """
    agreements = get_usable_agreements(reference).filter(covers_some_day())
    terms = agreements.groupBy(METER_COL, START, END).agg(
        F.max(_term_precedence_struct()).alias("term")
    )

    all_salts = when(col("opening").isNull(), sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    salted = terms.withColumnRenamed(METER_COL, "term_meter").withColumn(
        "term_salt", pmod(F.hash(START, END), _SALT_BUCKETS)
    )
    salted_key_matches = (col(METER_COL) == col("term_meter")) & (
        col("salt") == col("term_salt")
    )
    return (
        _build_covered_intervals(terms)
        .withColumn("salt", explode_outer(all_salts))
        .join(salted, salted_key_matches & covers(col("in_force_from")), "left")
        .groupBy(METER_COL, "in_force_from", "in_force_to")
        .agg(F.max(coalesce("opening", "term")).alias("term"))
        .select(
            METER_COL,
            "in_force_from",
            "in_force_to",
            *[f"term.{name}" for name in TERM_COLUMNS],
        )
    )


def _build_covered_intervals(terms: DataFrame) -> DataFrame:
    """Split each meter's coverage at every start and end. `opening` is the top-precedence term starting there, if any."""

    def boundary_event(date_col: str, opening: Column, delta: int) -> Column:
        return struct(
            col(date_col).alias("in_force_from"),
            opening.alias("opening"),
            lit(delta).alias("step"),
        )

    meter_window = Window.partitionBy(METER_COL).orderBy("in_force_from")
    return (
        terms.select(
            METER_COL,
            inline(
                array(
                    boundary_event(START, col("term"), 1),
                    boundary_event(END, lit(None), -1),
                )
            ),
        )
        .filter(col("in_force_from").isNotNull())
        .groupBy(METER_COL, "in_force_from")
        .agg(F.max("opening").alias("opening"), F.sum("step").alias("step"))
        .withColumns(
            {
                "running": F.sum("step").over(meter_window),
                "in_force_to": lead("in_force_from").over(meter_window),
            }
        )
        .filter(col("running") > 0)
    )


def join_agreement_in_force(
    daily_df: DataFrame, timeline: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `TERM_COLUMNS` of the agreement in force to day blocks or meter days, by meter and `date`.

    Unmatched rows are dropped, or kept with nulls if `how` is "left". Each row is compared with its
    meter's intervals. There is at most one interval per day, however many agreements the meter has.
    """
    join_condition = (
        (col(METER_COL) == col("timeline_meter"))
        & (col("in_force_from") <= col("date"))
        & (col("in_force_to").isNull() | (col("date") < col("in_force_to")))
    )
    lookup = timeline.withColumnRenamed(METER_COL, "timeline_meter")
    return join_lookup(daily_df, lookup, join_condition, how).select(
        *daily_df.columns, *TERM_COLUMNS
    )


def explode_supplied_days(
    timeline: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the `TERM_COLUMNS` in force for each meter and covered `date` in a period, with or without readings."""
    days = days_within("in_force_from", "in_force_to", first_day, last_day)
    return timeline.select(METER_COL, explode(days).alias("date"), *TERM_COLUMNS)


def _term_precedence_struct() -> Column:
    return struct(
        *_PRECEDENCE, *[name for name in TERM_COLUMNS if name not in _PRECEDENCE]
    )

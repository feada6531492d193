"""Customer portfolio analytics: tariff history, acquisition and churn, retention, and tariff switch impact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    inline,
    lag,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
)

from wattmill.functions.energy import mean_kwh
from wattmill.functions.times import SLOTS_PER_DAY
from wattmill.operators.agreements import END, START, covers_some_day
from wattmill.operators.attribution import TERM_COLUMNS, term_in_force
from wattmill.operators.joins import join_lookup
from wattmill.operators.readings import meter_days, get_plausible_readings
from wattmill.operators.spans import day_number, merge_spans, day_number_to_date
from wattmill.schemas import METER_COL


def build_tariff_history(timeline: DataFrame) -> DataFrame:
    """Merge the output of `build_agreement_timeline` into one row per contiguous period under the same agreement."""
    spans = timeline.withColumns(
        {
            "span_start": day_number("in_force_from"),
            "span_end": day_number("in_force_to"),
        }
    )
    return merge_spans(spans, [METER_COL, *TERM_COLUMNS]).select(
        METER_COL,
        day_number_to_date("span_start").alias("in_force_from"),
        day_number_to_date("span_end").alias("in_force_to"),
        *TERM_COLUMNS,
    )


def compute_movements(
    usable_agreements: DataFrame, opening_day: date, closing_day: date
) -> DataFrame:
    """Count meter movements per tariff name between two snapshot dates.

    The counts satisfy opening + gained + switched_in - switched_out - lost = closing. Gained and lost
    meters have no agreement in force on one of the dates. Intermediate changes are ignored.
    """

    def build_snapshot(snapshot_col: str, other_col: str) -> Column:
        return struct(
            lit(snapshot_col).alias("side"),
            col(snapshot_col).alias("own"),
            col(other_col).alias("other"),
        )

    is_opening = col("side") == "opening"
    is_unmatched = col("other").isNull()
    has_switched = ~is_unmatched & ~col("own.display_name").eqNullSafe(
        col("other.display_name")
    )
    count_conditions = {
        "opening": is_opening,
        "gained": ~is_opening & is_unmatched,
        "switched_in": ~is_opening & has_switched,
        "switched_out": is_opening & has_switched,
        "lost": is_opening & is_unmatched,
        "closing": ~is_opening,
    }
    return (
        usable_agreements.groupBy(METER_COL)
        .agg(
            term_in_force(opening_day).alias("opening"),
            term_in_force(closing_day).alias("closing"),
        )
        .select(
            inline(
                array(
                    build_snapshot("opening", "closing"),
                    build_snapshot("closing", "opening"),
                )
            )
        )
        .filter(col("own").isNotNull())
        .groupBy(col("own.display_name").alias("display_name"))
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )


def estimate_retention(usable_agreements: DataFrame, as_of: date) -> DataFrame:
    """Estimate Kaplan-Meier retention per tariff name at each age at which an agreement ended.

    Agreements still active on `as_of` are right-censored: they count as `at_risk` up to their
    current age, and never as `ended`.
    """
    age_asc_window = Window.partitionBy("display_name").orderBy("age_days")
    age_desc_window = Window.partitionBy("display_name").orderBy(desc("age_days"))
    survival_rate = 1 - col("ended") / col("at_risk")
    retained_share = when(
        survival_rate > 0, exp(F.sum(log(survival_rate)).over(age_asc_window))
    ).otherwise(0.0)
    return (
        usable_agreements.filter(covers_some_day() & (col(START) <= lit(as_of)))
        .select("agreement_id", "display_name", START, END)
        .distinct()
        .groupBy(
            "display_name", datediff(least(END, lit(as_of)), START).alias("age_days")
        )
        .agg(
            count("*").alias("agreements"),
            count_if(col(END) <= lit(as_of)).alias("ended"),
        )
        .withColumn("at_risk", F.sum("agreements").over(age_desc_window))
        .filter(col("ended") > 0)
        .select(
            "display_name",
            "age_days",
            "at_risk",
            "ended",
            retained_share.alias("retained_share"),
        )
    )


def estimate_full_day_totals(day_blocks: DataFrame, min_readings: int) -> DataFrame:
    """Estimate `day_kwh` per meter and date by scaling the sum of plausible readings to 48 slots.

    Days with fewer than `min_readings` plausible readings are excluded.
    """
    daily_totals = meter_days(get_plausible_readings(day_blocks)).filter(
        col("readings") >= min_readings
    )
    return daily_totals.select(
        METER_COL,
        "date",
        (col("total_kwh") * SLOTS_PER_DAY / col("readings")).alias("day_kwh"),
    )


def compute_switch_impact(
    daily_totals: DataFrame, timeline: DataFrame, window_days: int
) -> DataFrame:
    """Compare a meter's mean daily consumption in the `window_days` before and after each tariff name switch.

    The switch date counts as after. `adjusted_change` is the relative change normalised by that of all
    meters on the same dates, to control for weather and holidays. `daily_totals` is the output of
    `estimate_full_day_totals`. It is scanned twice, so it should be materialized.
    """
    portfolio_means = daily_totals.groupBy("date").agg(
        mean_kwh("day_kwh").alias("everyone_kwh")
    )
    window_dates = sequence(
        date_sub("switch_date", window_days), date_add("switch_date", window_days - 1)
    )
    totals_in_window = join_lookup(
        daily_totals,
        _find_tariff_name_switches(timeline).withColumn("date", explode(window_dates)),
        [METER_COL, "date"],
    )
    is_after = col("date") >= col("switch_date")

    def mean_if(kwh_col: str, condition: Column) -> Column:
        return mean_kwh(when(condition, col(kwh_col)))

    def compute_growth_ratio(kwh_col: str) -> Column:
        return try_divide(mean_if(kwh_col, is_after), mean_if(kwh_col, ~is_after))

    return (
        join_lookup(totals_in_window, portfolio_means, "date")
        .groupBy(METER_COL, "switch_date", "from_name", "to_name")
        .agg(
            count_if(~is_after).alias("days_before"),
            count_if(is_after).alias("days_after"),
            mean_if("day_kwh", ~is_after).alias("before_kwh"),
            mean_if("day_kwh", is_after).alias("after_kwh"),
            (
                try_divide(
                    compute_growth_ratio("day_kwh"),
                    compute_growth_ratio("everyone_kwh"),
                )
                - 1
            ).alias("adjusted_change"),
        )
        .filter((col("days_before") > 0) & (col("days_after") > 0))
    )


def _find_tariff_name_switches(timeline: DataFrame) -> DataFrame:
    """Find the dates on which a meter changed tariff name with no gap between agreements."""
    meter_window = Window.partitionBy(METER_COL).orderBy("in_force_from")
    return (
        timeline.select(
            METER_COL,
            col("in_force_from").alias("switch_date"),
            lag("display_name").over(meter_window).alias("from_name"),
            col("display_name").alias("to_name"),
            (lag("in_force_to").over(meter_window) == col("in_force_from")).alias(
                "unbroken"
            ),
        )
        .filter(col("unbroken") & ~col("from_name").eqNullSafe(col("to_name")))
        .drop("unbroken")
    )

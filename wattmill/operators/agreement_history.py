"""Agreement history per meter: data quality checks, overlaps, supply periods and product switches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
)

from wattmill.functions.times import month_start, parse_date
from wattmill.operators.agreements import (
    END,
    START,
    get_active_spans,
    covers_some_day,
    malformed_date_checks,
    parse_agreements,
)
from wattmill.operators.joins import join_lookup
from wattmill.operators.ordering import pair_adjacent_items
from wattmill.operators.spans import day_number, merge_spans, day_number_to_date
from wattmill.schemas import METER_COL
from wattmill.sources.tables import ReferenceTables

_AGREEMENTS_PER_BUCKET = 256


def find_agreement_issues(reference: ReferenceTables) -> DataFrame:
    """Return one row per `agreement_id` and `issue`: invalid dates, referential integrity violations and duplicates."""
    agreement, product, meterpoint = reference
    with_match_counts = agreement
    for table, join_key, count_col in (
        (product, "product_id", "products"),
        (meterpoint, METER_COL, "meters"),
    ):
        with_match_counts = join_lookup(
            with_match_counts,
            table.groupBy(join_key).agg(count("*").alias(count_col)),
            join_key,
            "left",
        )
    checks = {
        "null_start": col(START).isNull(),
        **malformed_date_checks(),
        "empty_range": parse_date(END) <= parse_date(START),
        "unknown_product": col("products").isNull(),
        "unknown_meter": col("meters").isNull(),
        "ambiguous_product": col("products") > 1,
        "ambiguous_meter": col("meters") > 1,
        "null_account": col("account_id").isNull(),
    }
    failed_checks = array_compact(
        array(*[when(check, issue) for issue, check in checks.items()])
    )
    issues = with_match_counts.select(
        "agreement_id", explode(failed_checks).alias("issue")
    )

    # Join on the unique ID rather than the duplicated columns to avoid skew when a row has many duplicates.
    deduplicated = agreement.groupBy(
        START, END, METER_COL, "product_id", "account_id"
    ).agg(F.min("agreement_id").alias("agreement_id"))
    duplicates = agreement.join(deduplicated, "agreement_id", "left_anti")
    return issues.union(duplicates.select("agreement_id", lit("double_entry")))


def find_overlapping_agreements(agreement: DataFrame) -> DataFrame:
    """Return each pair of overlapping agreements for the same meter, with the date range of the overlap.

    Two agreements overlap if and only if one covers the other's start date. Each meter's agreements
    are assigned to buckets numbered in start-date order, and each agreement is joined only to the
    range of buckets that it covers. The cost scales with the number of overlaps rather than with all
    pairs of agreements that share a meter.
    """
    intervals = _get_nonempty_agreements(agreement).select(
        METER_COL,
        struct("agreement_id", START, END).alias("term"),
        day_number(START).alias("start_day"),
        day_number(END).alias("end_day"),
    )
    bucket_counts = _count_buckets_by_day(intervals)
    start_buckets = bucket_counts.withColumnsRenamed(
        {"day": "start_day", "parts_before": "first_part"}
    )
    end_buckets = bucket_counts.select(
        METER_COL,
        col("day").alias("end_day"),
        (col("parts_before") - 1).alias("last_part"),
    )
    with_start_bucket = join_lookup(intervals, start_buckets, [METER_COL, "start_day"])
    salted_bucket = col("first_part") + pmod(F.hash("term"), "parts")
    starts = with_start_bucket.select(
        METER_COL, col("term").alias("b"), salted_bucket.alias("part")
    )
    covered_buckets = join_lookup(
        with_start_bucket, end_buckets, [METER_COL, "end_day"]
    ).select(
        METER_COL,
        col("term").alias("a"),
        explode(sequence("first_part", "last_part")).alias("part"),
    )
    a, b = col("a"), col("b")
    overlap_to = least(a[END], b[END])
    return (
        covered_buckets.join(starts.hint("merge"), [METER_COL, "part"])
        .filter((a[START] < b[START]) | (a["agreement_id"] < b["agreement_id"]))
        .select(
            least(a["agreement_id"], b["agreement_id"]).alias("agreement_id"),
            greatest(a["agreement_id"], b["agreement_id"]).alias("other_agreement_id"),
            METER_COL,
            b[START].alias("overlap_from"),
            overlap_to.alias("overlap_to"),
            datediff(overlap_to, b[START]).alias("overlap_days"),
        )
    )


def _count_buckets_by_day(intervals: DataFrame) -> DataFrame:
    """Per meter and start or end `day`, count the buckets for that day's starts (`parts`) and earlier ones (`parts_before`)."""
    return (
        intervals.select(
            METER_COL, posexplode(array("start_day", "end_day")).alias("bound", "day")
        )
        .groupBy(METER_COL, "day")
        .agg(ceil(count_if(col("bound") == 0) / _AGREEMENTS_PER_BUCKET).alias("parts"))
        .withColumn(
            "parts_before",
            F.sum("parts").over(Window.partitionBy(METER_COL).orderBy("day"))
            - col("parts"),
        )
    )


def build_supply_periods(agreement: DataFrame) -> DataFrame:
    """Merge each meter's agreements into continuous supply periods, with the gap in days before each period."""
    spans = (
        _get_nonempty_agreements(agreement)
        .groupBy(METER_COL, day_number(START).alias("span_start"))
        .agg(F.max(day_number(END)).alias("span_end"), count("*").alias("agreements"))
    )
    return merge_spans(
        spans, [METER_COL], totals=[F.sum("agreements").alias("agreements")]
    ).select(
        METER_COL,
        day_number_to_date("span_start").alias("period_from"),
        day_number_to_date("span_end").alias("period_to"),
        "agreements",
        (col("span_start") - col("previous_end")).alias("gap_days"),
    )


def count_product_switches(agreement: DataFrame) -> DataFrame:
    """Count product switches between a meter's consecutive agreements, by month and pair of tariff codes."""
    pairs = pair_adjacent_items(
        _get_nonempty_agreements(agreement),
        METER_COL,
        item=struct(START, "agreement_id", "product_id", "account_id"),
        bands=[col(START), shiftright("agreement_id", 16)],
    )
    return (
        pairs.filter(col("earlier.product_id") != col("later.product_id"))
        .groupBy(
            month_start(col("later")[START]).alias("month_start"),
            col("earlier.product_id").alias("from_product_id"),
            col("later.product_id").alias("to_product_id"),
        )
        .agg(
            count("*").alias("switches"),
            count_if(col("earlier.account_id") == col("later.account_id")).alias(
                "same_account"
            ),
        )
    )


def active_counts_by_day(
    valid_agreements: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count active agreements and their distinct meters by day and tariff name over a period.

    Each agreement emits one +1 and one -1 event, regardless of its duration. The counts are running
    sums of these deltas, and only the aggregated counts are exploded to daily rows.
    """

    def build_event(day: Column, delta: int) -> Column:
        return struct(day.alias("date"), lit(delta).alias("step"))

    spans = get_active_spans(valid_agreements, first_day, last_day)
    deltas = (
        spans.select(
            "agreement_id", METER_COL, "display_name", "first_active", "last_active"
        )
        .distinct()
        .select(
            "*",
            inline(
                array(
                    build_event(col("first_active"), 1),
                    build_event(date_add("last_active", 1), -1),
                )
            ),
        )
        .groupBy(METER_COL, "display_name", "date")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "held",
            F.sum("step").over(
                Window.partitionBy(METER_COL, "display_name").orderBy("date")
            ),
        )
    )
    # The meter count changes only when a meter's first active agreement on a tariff starts or its last one ends.
    meter_delta = (col("held") > 0).cast("int") - (col("held") > col("step")).cast(
        "int"
    )
    tariff_window = Window.partitionBy("display_name").orderBy("date")
    running_counts = (
        deltas.groupBy("display_name", "date")
        .agg(F.sum("step").alias("step"), F.sum(meter_delta).alias("meter_step"))
        .withColumns(
            {
                "agreement_count": F.sum("step").over(tariff_window),
                "meterpoint_count": F.sum("meter_step").over(tariff_window),
                "level_until": date_sub(lead("date").over(tariff_window), 1),
            }
        )
    )
    exploded_date = explode(sequence("date", "level_until")).alias("date")
    return running_counts.filter(col("agreement_count") > 0).select(
        exploded_date, "display_name", "agreement_count", "meterpoint_count"
    )


def _get_nonempty_agreements(agreement: DataFrame) -> DataFrame:
    return parse_agreements(agreement).filter(covers_some_day())

"""Tests for approximate aggregations and sampling against exact results from DuckDB."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import format_string, lit

from tests.support import make_raw_rows, rows, run_reference_sql, write_tables
from wattmill.operators.sampling import sample_stratified_panel
from wattmill.plans import consumption
from wattmill.plans.common_sql import AGREEMENTS, READINGS, REGIONS
from wattmill.sinks.lake import Lake


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_meter_counts_are_close_to_exact_counts(spark, tables):
    query = f"""
    WITH {READINGS}, {AGREEMENTS}
    SELECT display_name, grain, date_trunc(grain, date)::DATE, count(DISTINCT meterpoint_id)
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM readings JOIN staged USING (meterpoint_id))
    GROUP BY ALL
    """
    exact = rows(run_reference_sql(query, tables))
    estimated = rows(consumption.approx_meter_counts(spark, tables))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_daily_sketches_merge_without_double_counting_meters(spark, tmp_path):
    entries = [
        (f"2021-01-0{day} 00:00:00", None, f"m{day * 5000 + meter_index}")
        for day in (4, 5)
        for meter_index in range(20_000)
    ]
    meter_ids = sorted({entry[2] for entry in entries})
    tables = write_tables(
        tmp_path,
        raw_readings=make_raw_rows(entries),
        agreement=[
            (agreement_id, None, None, meter_id, "P", None)
            for agreement_id, meter_id in enumerate(meter_ids)
        ],
        product=[(1, "P", "Fixed", 0)],
        meterpoint=[(meter_id, None) for meter_id in meter_ids],
    )
    result = rows(consumption.approx_meter_counts(spark, tables))
    estimates = {(grain, start): count for _, grain, start, count in result}
    assert estimates["day", date(2021, 1, 5)] == pytest.approx(20_000, rel=0.03)
    assert estimates["week", date(2021, 1, 4)] == pytest.approx(25_000, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    query = f"""
    WITH {READINGS}, {REGIONS}
    SELECT region, date, list(consumption_delta ORDER BY consumption_delta)
    FROM readings LEFT JOIN regions USING (meterpoint_id) WHERE consumption_delta IS NOT NULL GROUP BY ALL
    """
    estimated = rows(consumption.approx_consumption_quantiles(spark, tables))
    exact = rows(run_reference_sql(query, tables))
    for (*key, values), (region, day, count, *quantiles) in zip(
        exact, estimated, strict=True
    ):
        assert [region, day, count] == [*key, len(values)] and quantiles == sorted(
            quantiles
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (probability + 0.002) * count + 1
                and upper_rank >= (probability - 0.002) * count - 1
            )


def test_panel_samples_ten_percent_of_meters_per_region_with_all_readings(
    spark, tables, tmp_path
):
    query = f"""
    WITH {READINGS}, {REGIONS}
    SELECT meterpoint_id, region, count(*), sum(consumption_delta)
    FROM readings LEFT JOIN regions USING (meterpoint_id) GROUP BY ALL
    """
    meter_stats = {
        meter_id: stats for meter_id, *stats in rows(run_reference_sql(query, tables))
    }
    region_sizes = Counter(region for region, _, _ in meter_stats.values())
    sample_sizes = {
        region: math.ceil(size / 10) for region, size in region_sizes.items()
    }
    panel = rows(consumption.meter_panel_sample(spark, tables, output_dir=tmp_path))
    assert Counter(row[1] for row in panel) == sample_sizes
    for meter_id, region, weight, n_readings, total_kwh in panel:
        assert [region, n_readings, pytest.approx(total_kwh)] == meter_stats[meter_id]
        assert weight == region_sizes[region] / sample_sizes[region]
    assert Lake(spark, tmp_path).panel_readings.read().count() == sum(
        row[3] for row in panel
    )


def test_sample_depends_on_seed_but_not_row_order_or_reading_count(spark):
    meters_df = spark.range(3001).select(
        format_string("%04d", "id").alias("meterpoint_id")
    )
    meter_regions_df = meters_df.withColumn("region", lit("North"))

    def sample_meter_ids(readings_df, seed):
        return {
            row[0]
            for row in rows(
                sample_stratified_panel(readings_df, meter_regions_df, 10, seed)
            )
        }

    panel = sample_meter_ids(meters_df, 0)
    assert (
        len(panel) == 301 and 120 < sum(meter_id < "1500" for meter_id in panel) < 180
    )
    assert (
        sample_meter_ids(
            meters_df.union(meters_df.filter("meterpoint_id < '0500'")).repartition(3),
            0,
        )
        == panel
    )
    assert len(sample_meter_ids(meters_df, 1) & panel) < 60

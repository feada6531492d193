"""Jobs that report consumption by tariff, account, region and meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wattmill.functions.energy import sum_kwh
from wattmill.operators import consumption, sketches, weather
from wattmill.operators.agreements import compute_tariff_weights
from wattmill.operators.attribution import (
    build_agreement_timeline,
    join_agreement_in_force,
)
from wattmill.operators.joins import join_lookup
from wattmill.operators.raw_rows import get_valid_rows
from wattmill.operators.readings import to_reading_rows
from wattmill.operators.sampling import sample_stratified_panel
from wattmill.operators.sheets import build_clean_day_blocks, unpack_day_blocks
from wattmill.schemas import METER_COL, TIME_COL, VALUE_COL
from wattmill.sinks.lake import Lake
from wattmill.sinks.scratch import materialize
from wattmill.sources.tables import InputTables


def dated_reading_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reading to the single agreement in force on its date, with nulls if there is none."""
    attributed = join_agreement_in_force(
        *_load_day_blocks_and_timeline(InputTables(spark, data_dir)), how="left"
    )
    return unpack_day_blocks(attributed).select(
        METER_COL,
        TIME_COL,
        VALUE_COL,
        "agreement_id",
        "product_id",
        "account_id",
        "display_name",
    )


def dated_product_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum consumption per tariff name and day, attributing each reading only to the agreement in force."""
    return consumption.compute_dated_product_daily_totals(
        *_load_day_blocks_and_timeline(InputTables(spark, data_dir))
    )


def account_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum consumption per account and month for billing, accounting for home moves and tariff changes."""
    return consumption.compute_account_monthly_totals(
        *_load_day_blocks_and_timeline(InputTables(spark, data_dir))
    )


def consumption_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumption and exact distinct meter counts over a cube of region, tariff name and day."""
    tables = InputTables(spark, data_dir)
    return consumption.compute_subtotals(
        *_load_day_blocks_and_timeline(tables), tables.read("meterpoint")
    )


def product_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tariff's average half-hourly load profile for weekdays and weekends."""
    return consumption.compute_product_load_profile(
        *_load_day_blocks_and_timeline(InputTables(spark, data_dir))
    )


def region_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak-demand half hour and the load factor for each region and day."""
    tables = InputTables(spark, data_dir)
    return consumption.compute_region_daily_peak(
        build_clean_day_blocks(tables.raw_readings()), tables.read("meterpoint")
    )


def top_consumers(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Rank meters by consumption and return the top `places` per region and week."""
    tables = InputTables(spark, data_dir)
    return consumption.rank_top_consumers(
        build_clean_day_blocks(tables.raw_readings()), tables.read("meterpoint"), places
    )


def rolling_weekly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's rolling seven-day consumption and the total for the preceding seven days."""
    return consumption.compute_rolling_weekly_totals(
        build_clean_day_blocks(InputTables(spark, data_dir).raw_readings())
    )


def standby_load(
    spark: SparkSession, data_dir: str, *, min_readings: int = 40
) -> DataFrame:
    """Estimate each meter's standby (always-on) load and its share of consumption, for energy advice."""
    return consumption.estimate_standby_load(
        build_clean_day_blocks(InputTables(spark, data_dir).raw_readings()),
        min_readings,
    )


def weather_corrected_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    base_celsius: float = 15.5,
    min_readings: int = 40,
) -> DataFrame:
    """Separate each meter's heating load from its base load and compute weather-normalised consumption."""
    tables = InputTables(spark, data_dir)
    day_blocks = build_clean_day_blocks(tables.raw_readings())
    degree_days = weather.degree_days(tables.read("region_weather"), base_celsius)
    return weather.normalise_for_weather(
        day_blocks, tables.read("meterpoint"), degree_days, min_readings
    )


def approx_meter_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct reporting meters per tariff name by day, week and month from stored daily sketches."""
    tables = InputTables(spark, data_dir)
    sketch_table = Lake(spark, output_dir).meter_sketches
    sketch_table.overwrite(
        sketches.daily_meter_sketches(
            tables.raw_readings(), compute_tariff_weights(tables.reference())
        )
    )
    return sketches.estimate_distinct_meters(sketch_table.read())


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of half-hourly consumption per region and day."""
    tables = InputTables(spark, data_dir)
    quantiles = {"p50_kwh": 0.5, "p90_kwh": 0.9, "p99_kwh": 0.99}
    return sketches.estimate_region_day_quantiles(
        build_clean_day_blocks(tables.raw_readings()),
        tables.read("meterpoint"),
        quantiles,
    )


def meter_panel_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 10,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Draw a reproducible, weighted sample of reporting meters, stratified by region, and store all their readings."""
    tables = InputTables(spark, data_dir)
    panel_table = Lake(spark, output_dir).panel_readings
    raw_readings = tables.raw_readings()
    reporting_meters = materialize(
        get_valid_rows(raw_readings).select(METER_COL).distinct(), "reporting-meters"
    )
    panel = materialize(
        sample_stratified_panel(
            reporting_meters, tables.read("meterpoint"), one_in, seed
        ),
        "panel",
    )
    # If the panel is small enough to broadcast, Spark pushes the semi join down below the deduplication.
    sampled_blocks = join_lookup(
        build_clean_day_blocks(raw_readings).join(panel, METER_COL, "left_semi"),
        panel,
        METER_COL,
    )
    panel_table.overwrite(to_reading_rows(sampled_blocks, "region", "weight"))
    readings_by_meter = panel_table.read().groupBy(METER_COL, "region", "weight")
    return readings_by_meter.agg(
        count("*").alias("readings"), sum_kwh(VALUE_COL).alias("total_kwh")
    )


def _load_day_blocks_and_timeline(tables: InputTables) -> tuple[DataFrame, DataFrame]:
    return build_clean_day_blocks(tables.raw_readings()), build_agreement_timeline(
        tables.reference()
    )

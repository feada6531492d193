"""Jobs that read an input table as a stream, process all available data, and return the stored result.

Rerunning a job with the same `output_dir` resumes from its checkpoint and reads only new files.
`files_per_batch` limits the micro-batch size, which otherwise depends on the cluster size.
To run a job continuously, build it from `wattmill.streaming` and `start` it with a trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmill.schemas import DELIVERY_ORDER, METER_COL, TIME_COL, VALUE_COL
from wattmill.sinks.lake import Lake
from wattmill.sources.tables import InputTables
from wattmill.streaming import ingest, monitoring, totals


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    input_dir: str | None = None,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Decode reading files as they land, and append their rows to the raw layer exactly once."""
    lake = Lake(spark, output_dir)
    if input_dir:
        landing_args = input_dir, lake, files_per_batch or ingest.FILES_PER_BATCH
        ingest.watch_folder(*landing_args).catch_up()
        file_stream = ingest.read_landed_files(*landing_args)
    else:
        file_stream = InputTables(spark, data_dir).stream(
            "reading_files", files_per_batch
        )
    ingested_rows = ingest.file_ingest(file_stream, lake).catch_up()
    return ingested_rows.select(
        *DELIVERY_ORDER, TIME_COL, VALUE_COL, METER_COL, "received_at"
    )


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    *,
    max_delay_days: int = 14,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate the readings stream, dropping resent copies but keeping corrections."""
    raw_stream = InputTables(spark, data_dir).stream("raw_readings", files_per_batch)
    return (
        ingest.drop_resends(raw_stream, Lake(spark, output_dir), max_delay_days)
        .catch_up()
        .drop("batch_id")
    )


def stream_half_hour_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update half-hour totals and meter counts as readings, late files and corrections arrive."""
    raw_stream = InputTables(spark, data_dir).stream("raw_readings", files_per_batch)
    return totals.half_hour_totals(raw_stream, Lake(spark, output_dir)).catch_up()


def stream_product_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join incoming readings to agreements and upsert the daily tariff totals."""
    tables = InputTables(spark, data_dir)
    raw_stream = tables.stream("raw_readings", files_per_batch)
    return totals.product_daily_totals(
        raw_stream, tables.reference(), Lake(spark, output_dir)
    ).catch_up()


def stream_meter_last_reading(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of each meter's latest reading and last delivery time."""
    raw_stream = InputTables(spark, data_dir).stream("raw_readings", files_per_batch)
    return monitoring.last_readings(raw_stream, Lake(spark, output_dir)).catch_up()


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    silence_hours: int = 168,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raise an alert when a meter sends no data for over `silence_hours`, and close it when deliveries resume."""
    raw_stream = InputTables(spark, data_dir).stream("raw_readings", files_per_batch)
    return monitoring.silence_alerts(
        raw_stream, Lake(spark, output_dir), silence_hours
    ).catch_up()


def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    window_hours: int = 6,
    late_hours: float = 48.0,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor feed volume, invalid rows and late arrivals over sliding windows."""
    raw_stream = InputTables(spark, data_dir).stream("raw_readings", files_per_batch)
    return monitoring.feed_monitor(
        raw_stream, Lake(spark, output_dir), window_hours, late_hours
    ).catch_up()


def stream_high_usage_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    window_slots: int = 4,
    limit_kwh: float = 8.0,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert on meters that exceed `limit_kwh` in a sliding window, retracting alerts invalidated by corrections."""
    raw_stream = InputTables(spark, data_dir).stream("raw_readings", files_per_batch)
    return totals.high_usage_alerts(
        raw_stream, Lake(spark, output_dir), window_slots, limit_kwh
    ).catch_up()

"""Tests that streams handling reading revisions keep a small memory footprint."""

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql.functions import repeat

from tests.support import make_raw_rows, make_reading_series, write_tables
from wattmill.sinks.lake import Lake
from wattmill.sources.tables import InputTables
from wattmill.streaming import revisions, totals
from wattmill.streaming.job import StreamJob


def make_readings_stream(spark, input_dir, num_readings):
    raw_rows = make_raw_rows(
        make_reading_series(
            "m", "2021-01-01", [i * 37 % 900 / 1000 for i in range(num_readings)]
        )
    )
    return InputTables(spark, write_tables(input_dir, raw_readings=raw_rows)).stream(
        "raw_readings"
    )


def test_state_uses_under_four_bytes_per_reading(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    job = totals.high_usage_alerts(
        make_readings_stream(spark, tmp_path, 1200),
        Lake(spark, tmp_path / "out"),
        4,
        8.0,
    )
    query = replace(job, apply_batch=lambda batch_df, _: batch_df.count()).start(
        availableNow=True
    )
    query.awaitTermination()
    assert (
        0
        < query.lastProgress["stateOperators"][0]["customMetrics"][
            "stateOnCurrentVersionSizeBytes"
        ]
        < 1200 * 4
    )


def test_state_function_receives_wide_rows_in_size_limited_batches(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})

    def count_rows(_key, pdf_iter, _state):
        yield pd.DataFrame({"rows": [len(pdf) for pdf in pdf_iter]})

    wide_df = make_readings_stream(spark, tmp_path, 1000).withColumn(
        "filler", repeat("interval_start", 1000)
    )
    grouped_by_meter = wide_df.groupBy("meterpoint_id")
    batch_sizes_df = grouped_by_meter.applyInPandasWithState(
        count_rows, "rows long", "unused int", "append", "NoTimeout"
    )
    batch_sizes = []
    StreamJob(
        Lake(spark, tmp_path / "out"),
        batch_sizes_df,
        lambda batch_df, _: batch_sizes.extend(batch_df.collect()),
        list,
    ).catch_up()
    assert (
        sum(size.rows for size in batch_sizes) == 1000
        and max(size.rows for size in batch_sizes) < 200
    )


def test_deserializes_uncompressed_state_from_legacy_checkpoint():
    readings = np.array([(1609459200, 0.5, 0, 7)], revisions._READING)
    assert (
        revisions._deserialize_readings(readings.tobytes()).tolist()
        == readings.tolist()
    )

"""Tests that deduplication of re-sent readings tracks every timestamp and value in compact state."""

import numpy as np

from tests.support import (
    at,
    make_raw_rows,
    rows,
    make_reading_series,
    write_table,
    write_tables,
)
from wattmill.plans import streams
from wattmill.sinks.lake import Lake
from wattmill.sources.tables import InputTables
from wattmill.streaming import ingest, packed


def test_state_has_one_row_per_meter_and_period(spark, tmp_path):
    entries = [
        entry
        for meter in "mn"
        for entry in make_reading_series(
            meter, "2021-01-01", [i / 8 for i in range(480)]
        )
    ]
    tables = InputTables(
        spark,
        write_tables(
            tmp_path, raw_readings=make_raw_rows(entries, received="2021-01-12")
        ),
    )
    job = ingest.drop_resends(
        tables.stream("raw_readings"), Lake(spark, tmp_path / "out"), 14
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert job.result().count() == 960
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_drops_only_exact_duplicates_across_batches(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
            "spark.sql.shuffle.partitions": "1",
        }
    )

    def ingest_and_deduplicate(**values_by_file):
        raw_rows = [
            row
            for file_name, values in values_by_file.items()
            for row in make_raw_rows(
                make_reading_series("m", "2021-01-31", values), file_name
            )
        ]
        write_table(
            tmp_path / f"raw_readings.parquet/{min(values_by_file)}.parquet",
            "raw_readings",
            raw_rows,
        )
        return {
            row[1:]
            for row in rows(
                streams.stream_drop_resends(
                    spark, tmp_path, output_dir=tmp_path / "out"
                )
            )
        }

    ts1, ts2, ts3 = (at(f"2021-01-31 {time}") for time in ("00:00", "00:30", "01:00"))
    expected = {(ts1, 0.0, "x"), (ts2, None, "x"), (ts3, 1.0, "y")}
    assert (
        ingest_and_deduplicate(y=[0.0, None, 1.0], x=[-0.0, None], z=[0.0, None, 1.0])
        == expected
    )
    assert ingest_and_deduplicate(a=[0.0, None, 1.0]) == expected
    assert ingest_and_deduplicate(b=[None, None, 1 + 2**-52]) == expected | {
        (ts1, None, "b"),
        (ts3, 1 + 2**-52, "b"),
    }


def test_compression_round_trip_is_lossless():
    record_dtype = np.dtype([("seconds", "<i8"), ("kwh", "<f8"), ("row_pos", "<i4")])
    values = [0.123, -0.0, np.nan, -1e300, 5e-324, 1 / 3, 1e12]
    entries = [
        ((-60) ** i, kwh, (-1) ** i * (2**31 - 1)) for i, kwh in enumerate(values)
    ]
    for readings in (np.array(entries, record_dtype), np.empty(0, record_dtype)):
        assert (
            packed.decompress_records(
                packed.compressed(readings), record_dtype
            ).tobytes()
            == readings.tobytes()
        )

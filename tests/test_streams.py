"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import random
from dataclasses import replace
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches,
    at,
    list_data_files,
    make_raw_rows,
    envelope,
    make_df,
    write_landing_file,
    make_reference_tables,
    rows,
    make_reading_series,
    run_reference_sql,
    write_table,
)
from wattmill.plans import loading_sql, streams, streams_sql
from wattmill.plans.common_sql import FILES
from wattmill.schemas import INT, schema
from wattmill.sinks.lake import Lake
from wattmill.sinks.table import StoredTable
from wattmill.sources.tables import InputTables
from wattmill.streaming import ingest, monitoring, results, totals


@pytest.fixture
def arrive(tmp_path):
    """Return a function that appends a Parquet file to an input table in `tmp_path`."""
    file_counter = count()

    def add_file(records, table_name="raw_readings"):
        write_table(
            tmp_path / f"{table_name}.parquet/{next(file_counter)}.parquet",
            table_name,
            records,
        )

    return add_file


@pytest.fixture
def run_with_a_stop(spark, tmp_path, arrive):
    """Return a function that runs a job on three random batches of edge-case rows, failing once in the second.

    The failure is injected after the batch has written its output but before it is committed to the
    checkpoint, so the restart replays that batch.
    """

    def run(build_job, table_name="raw_readings"):
        shuffled_rows = generate_edge_case_tables(seed=1)[table_name]
        random.Random(5).shuffle(shuffled_rows)
        arrive(shuffled_rows[0::3], table_name)
        arrive(shuffled_rows[1::3], table_name)

        def create_job():
            stream_df = InputTables(spark, tmp_path).stream(
                table_name, files_per_batch=1
            )
            return build_job(stream_df, Lake(spark, tmp_path / "out"))

        def apply_and_interrupt(batch_df, batch_id):
            first_run.apply_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        first_run = create_job()
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            replace(first_run, apply_batch=apply_and_interrupt).catch_up()
        arrive(shuffled_rows[2::3], table_name)
        return create_job().catch_up()

    return run


@pytest.mark.parametrize(
    "statement, build_job",
    [
        (streams_sql.STREAM_HALF_HOUR_TOTALS, totals.half_hour_totals),
        (
            streams_sql.STREAM_HIGH_USAGE_ALERTS,
            lambda raw_df, lake: totals.high_usage_alerts(raw_df, lake, 4, 8.0),
        ),
        (streams_sql.STREAM_METER_LAST_READING, monitoring.last_readings),
        (
            streams_sql.STREAM_SILENCE_ALERTS,
            lambda raw_df, lake: monitoring.silence_alerts(raw_df, lake, 168),
        ),
        (
            streams_sql.STREAM_FEED_MONITOR,
            lambda raw_df, lake: monitoring.feed_monitor(raw_df, lake, 6, 48),
        ),
    ],
    ids=[
        "half_hour_totals",
        "high_usage_alerts",
        "last_readings",
        "silence_alerts",
        "feed_monitor",
    ],
)
def test_stream_output_is_exactly_once_after_restart(
    run_with_a_stop, awkward_tables, statement, build_job
):
    assert_matches(
        run_with_a_stop(build_job), run_reference_sql(statement, awkward_tables)
    )


def test_daily_totals_are_exactly_once_after_restart(
    spark, run_with_a_stop, awkward_tables
):
    reference_tables = InputTables(spark, awkward_tables).reference()
    stored_df = run_with_a_stop(
        lambda raw_df, lake: totals.product_daily_totals(raw_df, reference_tables, lake)
    )
    assert_matches(
        stored_df,
        run_reference_sql(streams_sql.STREAM_PRODUCT_DAILY_UPSERT, awkward_tables),
    )


def test_drop_resends_emits_each_value_once_after_restart(
    run_with_a_stop, awkward_tables
):
    deduplicated_df = run_with_a_stop(
        lambda raw_df, lake: ingest.drop_resends(raw_df, lake, 14)
    )
    expected = run_reference_sql(streams_sql.STREAM_DROP_RESENDS, awkward_tables)
    assert_matches(
        deduplicated_df.drop("source_file", "batch_id"),
        expected.drop_columns("source_file"),
    )


def test_file_ingest_records_each_file_once_after_restart(
    spark, run_with_a_stop, awkward_tables, tmp_path
):
    expected = run_reference_sql(streams_sql.STREAM_FILE_INGEST, awkward_tables)
    assert_matches(
        run_with_a_stop(ingest.file_ingest, "reading_files").select(
            expected.column_names
        ),
        expected,
    )
    for table_name, statement in (
        ("rejected_files", loading_sql.REJECTED_READING_FILES),
        (
            "raw_ingestion_log",
            f"WITH {FILES} SELECT file_name FROM verdicts WHERE reason IS NULL",
        ),
    ):
        expected = run_reference_sql(statement, awkward_tables)
        stored_df = spark.read.parquet(
            f"{tmp_path}/out/streams/file_ingest/{table_name}"
        )
        assert_matches(stored_df.select(expected.column_names), expected)


def test_ingests_new_files_from_landing_directory(spark, tmp_path):
    def run_ingest():
        return rows(
            streams.stream_file_ingest(
                spark, "", input_dir=str(tmp_path / "in"), output_dir=tmp_path / "out"
            )
        )

    write_landing_file(tmp_path / "in", "b 1.json", envelope([["noon", "ERR", "007"]]))
    assert run_ingest() == [("b 1.json", 0, "noon", None, "007", at("2021-01-02"))]
    write_landing_file(
        tmp_path / "in", "a.json", envelope([[None, 1, None]]), modified="2020-06-01"
    )
    assert run_ingest()[:-1] == [("a.json", 0, None, 1.0, None, at("2020-06-01"))]


def test_invalid_early_and_late_rows_are_quarantined(spark, tmp_path, arrive):
    timestamps = [
        "noon",
        "2021-02-01 00:00:01",
        "2021-01-17 23:59:59",
        "2021-01-18 00:00:00",
        "2021-02-01 00:00:00",
    ]
    arrive(
        make_raw_rows(
            [(timestamp, 1.0, "m") for timestamp in timestamps], received="2021-02-01"
        )
    )
    assert (
        streams.stream_drop_resends(
            spark, tmp_path, output_dir=tmp_path / "out"
        ).count()
        == 2
    )
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/streams/drop_resends/set_aside"
    )
    reasons = dict(rows(quarantined_df.select("interval_start", "reason")))
    assert reasons == dict(zip(timestamps, ["invalid", "early", "too_late"]))


def test_corrections_update_and_retract_alert_spanning_midnight(
    spark, tmp_path, arrive
):
    def ingest_and_get_alerts(file_name, entries):
        arrive(make_raw_rows(entries, file_name))
        return rows(
            streams.stream_high_usage_alerts(
                spark, tmp_path, output_dir=tmp_path / "out"
            )
        )

    window_start = at("2021-01-01 23:00")
    unaffected_alert = ("n", at("2021-01-02 12:00"), 8.4, 4)
    initial_entries = make_reading_series(
        "m", "2021-01-01 23:00", [2.5] * 4
    ) + make_reading_series("n", "2021-01-02 12:00", [2.1] * 4)
    assert ingest_and_get_alerts("a.json", initial_entries) == [
        ("m", window_start, 10.0, 4),
        unaffected_alert,
    ]
    assert ingest_and_get_alerts(
        "b.json", make_reading_series("m", "2021-01-01 23:00", [2.0])
    ) == [("m", window_start, 9.5, 4), unaffected_alert]
    assert ingest_and_get_alerts(
        "c.json", make_reading_series("m", "2021-01-02 00:30", [None])
    ) == [unaffected_alert]


def test_silence_alert_opens_closes_and_is_retracted(spark, tmp_path, arrive):
    def ingest_and_get_alerts(*deliveries):
        arrive(
            [
                row
                for meter, day in deliveries
                for row in make_raw_rows([(None, None, meter)], f"{day}.json", day)
            ]
        )
        return rows(
            streams.stream_silence_alerts(spark, tmp_path, output_dir=tmp_path / "out")
        )

    alert = ("m", at("2021-01-01"), at("2021-01-08"))
    assert ingest_and_get_alerts(("m", "2021-01-01"), (None, "2021-01-08")) == []
    assert ingest_and_get_alerts((None, "2021-01-09")) == [(*alert, None)]
    assert ingest_and_get_alerts(("m", "2021-01-10")) == [(*alert, at("2021-01-10"))]
    assert ingest_and_get_alerts(("m", "2021-01-05")) == []


def test_totals_are_exact_after_outlier_correction_and_respect_file_precedence(
    spark, tmp_path, arrive
):
    def ingest_and_get_totals(file_name, values, extra_entries=()):
        arrive(
            make_raw_rows(
                [*make_reading_series("m", "2021-01-01", values), *extra_entries],
                file_name,
            )
        )
        return [
            row[1:]
            for row in rows(
                streams.stream_half_hour_totals(
                    spark, tmp_path, output_dir=tmp_path / "out"
                )
            )
        ]

    assert ingest_and_get_totals(
        "a.json", [1e30, 2.0], make_reading_series("n", "2021-01-01", [0.125])
    ) == [(2, pytest.approx(1e30)), (1, 2)]
    assert ingest_and_get_totals("c.json", [3.0]) == [(2, 3.125), (1, 2.0)]
    assert ingest_and_get_totals("b.json", [5.0, None]) == [(2, 3.125), (1, None)]


def test_current_rows_stay_correct_after_compaction_and_batch_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(results, "FOLDERS_PER_LEVEL", 2)
    row_schema = schema(key=INT, value=INT)
    current_rows, expected = (
        results.CurrentRows(Lake(spark, tmp_path), "rows", row_schema, ["key"]),
        {},
    )
    for batch_id in range(9):
        changes = (
            {batch_id % 4: batch_id, 10 + batch_id: batch_id, 8 + batch_id: None}
            if batch_id != 5
            else {}
        )
        expected |= changes
        for _ in range(1 + (batch_id == 3)):
            current_rows.apply(
                make_df(spark, row_schema, changes.items()),
                batch_id,
                withdrawn=col("value").isNull(),
            )
        assert dict(rows(current_rows.read())) == {
            key: value for key, value in expected.items() if value is not None
        }
    assert len({path.parent for path in list_data_files(tmp_path)}) == 4


@pytest.mark.parametrize(
    "build_job",
    [
        lambda raw_df, _, lake: totals.half_hour_totals(raw_df, lake),
        totals.product_daily_totals,
        lambda raw_df, _, lake: totals.high_usage_alerts(raw_df, lake, 4, 8.0),
        lambda raw_df, _, lake: ingest.drop_resends(raw_df, lake, 99),
        lambda raw_df, _, lake: monitoring.last_readings(raw_df, lake),
        lambda raw_df, _, lake: monitoring.silence_alerts(raw_df, lake, 168),
    ],
    ids=[
        "half_hour_totals",
        "product_daily_totals",
        "high_usage_alerts",
        "drop_resends",
        "last_readings",
        "silences",
    ],
)
def test_batch_io_does_not_grow_with_history(
    spark, settings, tmp_path, arrive, build_job
):
    settings({"spark.sql.shuffle.partitions": "1"})
    meters = [f"m{i:03}" for i in range(160)]
    for batch_index in range(8):
        arrive(
            make_raw_rows(
                [
                    entry
                    for meter in meters[batch_index::8]
                    for entry in make_reading_series(meter, "2021-01-01", [2.5] * 50)
                ]
            )
        )
    agreements = [
        (agreement_id, "2020-01-01", None, meter, "P", "A")
        for agreement_id, meter in enumerate(meters)
    ]
    meterpoints = [(meter, None) for meter in meters]
    reference_tables = make_reference_tables(
        spark,
        agreement=agreements,
        product=[(1, "P", "Fixed", 0)],
        meterpoint=meterpoints,
    )
    job = build_job(
        InputTables(spark, tmp_path).stream("raw_readings", 1),
        reference_tables,
        Lake(spark, tmp_path / "out"),
    )
    scanned_row_counts = []
    io_per_batch = []
    original_scan = StoredTable.scan

    def record_scan(*args):
        stored_df = original_scan(*args)
        scanned_row_counts.extend(
            pq.read_metadata(path.removeprefix("file://")).num_rows
            for path in stored_df.inputFiles()
        )
        return stored_df

    def measure_batch_io(batch_df, batch_id):
        files_before = list_data_files(tmp_path / "out")
        job.apply_batch(batch_df, batch_id)
        written_row_counts = [
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path / "out") - files_before
        ]
        io_per_batch.append((sum(scanned_row_counts), sum(written_row_counts)))
        scanned_row_counts.clear()

    with patch.object(StoredTable, "scan", record_scan):
        replace(job, apply_batch=measure_batch_io).catch_up()
    assert (
        len(io_per_batch) == 8
        and set(io_per_batch[1:]) == {io_per_batch[1]}
        and io_per_batch[1][1] > 0
    )


def test_last_readings_are_preaggregated_before_sort(
    spark, settings, tmp_path, arrive, monkeypatch, capsys
):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "1",
        }
    )
    monkeypatch.setattr(monitoring, "_MAX_HELD_ROWS", 3, raising=False)
    day_entries = make_reading_series("m", "2021-01-01", [1.0] * 48)
    late_rows = make_raw_rows(
        day_entries + make_reading_series("n", "2021-01-01", [2.0]),
        "a.json",
        "2021-03-01",
    )
    arrive(
        make_raw_rows([*day_entries, (day_entries[-1][0], None, "m")], "b.json")
        + late_rows
    )
    job = monitoring.last_readings(
        InputTables(spark, tmp_path).stream("raw_readings"),
        Lake(spark, tmp_path / "out"),
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert rows(job.result()) == [
        ("m", at("2021-01-01 23:30"), None, "b.json", at("2021-03-01"), 97),
        ("n", at("2021-01-01"), 2.0, "a.json", at("2021-03-01"), 1),
    ]
    query.explain()
    assert "MapInArrow" in capsys.readouterr().out.rpartition("Sort [")[2]

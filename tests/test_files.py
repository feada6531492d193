"""Tests for validating and decoding reading files, from a table and from a folder on disk."""

import pytest

from tests.support import (
    HEADER,
    assert_matches,
    at,
    envelope,
    make_df,
    write_landing_file,
    get_executed_plan,
    rows,
    run_reference_sql,
)
from wattmill.operators import files
from wattmill.plans import loading, loading_sql, publishing, streams
from wattmill.sinks.lake import Lake
from wattmill.sources.folder import list_folder, read_folder

ENTRY = ["2021-01-01 00:30:00", 0.5, "0000012345"]
VALID_PAYLOAD = envelope([ENTRY])

# Synthetic payloads mapped to their rejection reason (None if valid). Each invalid payload has one deliberate defect.
EXPECTED_REJECTION_REASONS = {
    VALID_PAYLOAD: None,
    f"\n {VALID_PAYLOAD}\r\n": None,
    envelope([]): None,
    envelope([[None, "ERR", {"a": [1]}]]): None,
    None: "bad_json",
    " ": "bad_json",
    VALID_PAYLOAD[:-1]: "bad_json",
    VALID_PAYLOAD + VALID_PAYLOAD: "bad_json",
    VALID_PAYLOAD + "]}": "bad_json",
    VALID_PAYLOAD + ",null": "bad_json",
    VALID_PAYLOAD + '],"more":[1': "bad_json",
    VALID_PAYLOAD + ',null],"x":[1': "bad_json",
    VALID_PAYLOAD.replace('"', "'"): "bad_json",
    VALID_PAYLOAD.replace("0.5", "NaN"): "bad_json",
    VALID_PAYLOAD.replace("0.5", "00.5"): "bad_json",
    "7": "bad_shape",
    f"[{VALID_PAYLOAD}]": "bad_shape",
    VALID_PAYLOAD.replace("data", "Data"): "bad_shape",
    envelope([ENTRY, "abc", ENTRY]): "bad_shape",
    envelope([ENTRY, dict(zip(HEADER, ENTRY))]): "bad_shape",
    envelope([ENTRY, [*ENTRY, 1]]): "bad_shape",
    envelope([], "interval_start"): "bad_shape",
    envelope([ENTRY], HEADER[:2]): "bad_shape",
    envelope([ENTRY[:2]], HEADER[:2]): "bad_header",
    envelope([ENTRY], [*HEADER[:2], "meterpoint_id "]): "bad_header",
    envelope([ENTRY], [*HEADER[:2], HEADER[0]]): "bad_header",
    envelope([], [*HEADER, HEADER[0]]): "bad_header",
}


def test_invalid_files_get_expected_rejection_reason(spark):
    payloads = {
        f"{index}.json": payload
        for index, payload in enumerate(EXPECTED_REJECTION_REASONS)
    }
    files_df = make_df(
        spark,
        "reading_files",
        [(name, at("2021-01-02"), payload) for name, payload in payloads.items()],
    )
    actual = rows(files.validate_files(files_df).select("file_name", "reason"))
    assert {
        payloads[name]: reason for name, reason in actual
    } == EXPECTED_REJECTION_REASONS


def test_folder_load_maps_columns_by_header_and_reports_rejected_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_landing_file(
        input_dir,
        "a 1%.json",
        envelope([ENTRY, ["2021-01-01 01:00:00", 1, "0000012345"]], indent=2),
    )
    reordered_header = ["meterpoint_id", "note", "consumption_delta", "interval_start"]
    write_landing_file(
        input_dir,
        "b+é.json",
        envelope(
            [["0000012345", "x", "0.75", "2021-01-01T00:30:00"]], reordered_header
        ),
    )
    write_landing_file(
        input_dir, "c.json.tmp", envelope([[ENTRY[0], 9.0, "unfinished"]])
    )
    write_landing_file(
        input_dir, "older/d.json", envelope([[ENTRY[0], 9.0, "elsewhere"]])
    )
    write_landing_file(input_dir, "empty é.json", "")
    write_landing_file(
        input_dir, "binary.json", VALID_PAYLOAD.encode().replace(b"123", b"\xff\xfe")
    )

    loaded_df = loading.load_reading_files(
        spark, "", input_dir=str(input_dir), output_dir=output_dir
    )

    assert rows(loaded_df) == [
        ("0000012345", at("2021-01-01 00:30"), 0.75, "b+é.json"),
        ("0000012345", at("2021-01-01 01:00"), 1.0, "a 1%.json"),
    ]
    rejected_df = (
        Lake(spark, output_dir).rejected_files.read().select("file_name", "reason")
    )
    assert rows(rejected_df) == [
        ("binary.json", "bad_json"),
        ("empty é.json", "bad_json"),
    ]


@pytest.mark.parametrize("name", [".", "missing"])
def test_empty_or_missing_folder_returns_empty_df_with_schema(spark, tmp_path, name):
    loaded_df = loading.load_reading_files(spark, "", input_dir=str(tmp_path / name))
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "string",
        "timestamp",
        "double",
        "string",
    ]
    assert loaded_df.isEmpty()


def test_folder_input_matches_table_input(spark, medium_tables, tmp_path):
    for name, modified_at, payload in rows(
        run_reference_sql("FROM reading_files", medium_tables)
    ):
        write_landing_file(tmp_path, name, payload or "", modified_at)
    for job in (
        loading.load_reading_files,
        loading.recent_files_load,
        loading.rejected_reading_files,
    ):
        expected = run_reference_sql(
            getattr(loading_sql, job.__name__.upper()), medium_tables
        )
        assert_matches(job(spark, "", input_dir=str(tmp_path)), expected)


@pytest.fixture
def untidy(tmp_path):
    """Create a landing folder of edge cases and return its path, valid file names and rejected file names."""
    input_dir = tmp_path / "landing é"
    valid_names = [
        "a.json",
        "_b.json",
        ".c.json",
        "m2_2021-01-01T00:30.json",
        "[d]{*}.json",
        "checked.json",
    ]
    for name in [*valid_names, "year=2020/old.json", "inner.json/deep.json"]:
        write_landing_file(input_dir, name, envelope([[ENTRY[0], 1.0, name]]))
    write_landing_file(input_dir, ".checked.json.crc", b"crc\0 made-up, wrong checksum")
    write_landing_file(input_dir, "zero.json", "")
    write_landing_file(input_dir, "glued.json", VALID_PAYLOAD + ',null],"x":[1')
    (input_dir / "unreadable.json").symlink_to(input_dir / "nowhere")
    return (
        str(input_dir),
        sorted(valid_names),
        ["glued.json", "unreadable.json", "zero.json"],
    )


@pytest.mark.parametrize(
    "job",
    [loading.load_reading_files, loading.recent_files_load, publishing.meter_batch_run],
)
def test_batch_jobs_load_or_reject_every_json_file(
    spark, untidy, empty_tables, tmp_path, job
):
    input_dir, valid_names, rejected_names = untidy
    lookback_kwargs = (
        {"now": at("2200-01-01"), "hours": 24 * 365 * 200}
        if job is loading.recent_files_load
        else {}
    )
    lake = Lake(spark, tmp_path / "out")
    result_df = job(
        spark,
        empty_tables,
        input_dir=input_dir,
        output_dir=lake.folder,
        **lookback_kwargs,
    )
    loaded_df = (
        lake.ledger.read().select("file_name")
        if lake.ledger.exists()
        else result_df.select("source_file")
    )
    assert [name for (name,) in rows(loaded_df)] == valid_names
    assert [row[0] for row in rows(lake.rejected_files.read())] == rejected_names


def test_stream_loads_or_rejects_every_json_file(spark, untidy, tmp_path):
    input_dir, valid_names, rejected_names = untidy
    loaded_df = streams.stream_file_ingest(
        spark, "", input_dir=input_dir, output_dir=tmp_path / "out", files_per_batch=6
    )
    assert [row[0] for row in rows(loaded_df)] == valid_names
    assert [
        row[0]
        for row in rows(
            spark.read.parquet(f"{tmp_path}/out/streams/file_ingest/rejected_files")
        )
    ] == rejected_names


def test_file_names_are_not_collected_and_files_are_filtered_before_reading(
    spark, untidy
):
    plan = get_executed_plan(files.filter_json_files(read_folder(spark, untidy[0])))
    assert "LocalTableScan" not in plan and plan.index("ArrowEvalPython") < plan.index(
        "EndsWith"
    )


def test_modification_times_are_read_in_parallel(spark, tmp_path):
    expected = [(f"{n:02}.json", at(f"2021-01-{n:02}")) for n in range(1, 29)]
    for name, modified_at in expected:
        write_landing_file(tmp_path, name, VALID_PAYLOAD, modified_at)
    listing_df = list_folder(spark, str(tmp_path))
    assert rows(listing_df) == expected
    partition_ids = set(rows(listing_df.selectExpr("spark_partition_id()")))
    assert len(partition_ids) >= min(2, spark.sparkContext.defaultParallelism)
    seen_df = spark.createDataFrame(
        [(name,) for name, _ in expected[2:]], "file_name string"
    )
    assert rows(list_folder(spark, str(tmp_path), seen_df)) == expected[:2]


def test_header_drift_distinguishes_headers_that_concatenate_to_same_string(spark):
    headers = [HEADER, ["interval_start,consumption_delta", "meterpoint_id"]]
    files_df = make_df(
        spark,
        "reading_files",
        [("a.json", at("2021-01-02"), envelope([], header)) for header in headers],
    )
    assert rows(
        files.detect_header_drift(files_df).select(
            "files", "missing_columns", "extra_columns"
        )
    ) == [
        (1, "", ""),
        (1, "consumption_delta,interval_start", "interval_start,consumption_delta"),
    ]

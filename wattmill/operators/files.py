"""Validate and decode meter reading files.

A file is one JSON object, `{"columns": [names], "data": [[cells], ...]}`. The operators take
files as rows of `file_name`, `modified_at` and `file_text`, and support both batch and streaming.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    forall,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    sort_array,
    struct,
    try_variant_get,
    when,
)

from wattmill.functions.columns import prevent_filter_pushdown
from wattmill.functions.json_text import (
    document_value,
    finite_number,
    is_json,
    is_valid_document,
    parse_document,
)
from wattmill.functions.times import as_utc, timestamp_literal
from wattmill.schemas import METER_COL, RAW_READINGS, TIME_COL, VALUE_COL

# Columns that every header must contain, in alphabetical order.
REQUIRED_COLUMNS = (VALUE_COL, TIME_COL, METER_COL)

# Read cells as strings to preserve malformed values and leading zeros in meter IDs.
_ENVELOPE_SCHEMA = "columns: array<string>, data: array<array<string>>"


def filter_json_files(files: DataFrame) -> DataFrame:
    """Keep only `.json` files. Others, such as `.json.tmp`, are ignored rather than rejected."""
    return files.filter(col("file_name").endswith(".json"))


def filter_recent_files(
    files: DataFrame, now: datetime, lookback_hours: float
) -> DataFrame:
    """Keep the files modified in the `lookback_hours` up to and including `now`."""
    since = as_utc(now) - timedelta(hours=lookback_hours)
    return files.filter(
        (col("modified_at") > timestamp_literal(since))
        & (col("modified_at") <= timestamp_literal(now))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Parse each JSON file into `columns` and `data`, with a rejection `reason` if it cannot be loaded.

    The reasons are `bad_json`, `bad_shape` (no envelope, or a row whose length differs from the header's)
    and `bad_header`. Valid files are parsed once. Malformed files are parsed again to distinguish the first two.
    """
    parsed = filter_json_files(files).withColumn(
        "document",
        prevent_filter_pushdown(parse_document("file_text", _ENVELOPE_SCHEMA)),
    )
    envelope = document_value(col("document"))
    header = envelope["columns"]
    data = envelope["data"]
    row_lengths_match = forall(data, lambda row: size(row) == size(header))
    has_valid_shape = (
        is_valid_document(col("document")) & header.isNotNull() & row_lengths_match
    )
    required_names = sort_array(
        F.filter(header, lambda name: name.isin(*REQUIRED_COLUMNS))
    )
    reason = (
        when(has_valid_shape, when(required_names != _required_columns(), "bad_header"))
        .when(is_json("file_text"), "bad_shape")
        .otherwise("bad_json")
    )
    return parsed.select(
        "file_name",
        "modified_at",
        coalesce(col("file_text") != "", lit(False)).alias("had_text"),
        header.alias("columns"),
        data.alias("data"),
        prevent_filter_pushdown(reason).alias("reason"),
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Explode each valid file into one row per data entry, mapping cells to columns by the file's own header.

    A rejected or empty file produces one row with a null `row_pos`, so a single pass provides
    everything that `decoded_rows`, `get_accepted_files` and `rejected_files` need.
    """
    positions = [
        (array_position("columns", name).cast("int") - 1).alias(name)
        for name in REQUIRED_COLUMNS
    ]
    entries = (
        validate_files(files)
        .withColumn("positions", prevent_filter_pushdown(struct(*positions)))
        .select(
            "*",
            posexplode_outer(when(col("reason").isNull(), col("data"))).alias(
                "row_pos", "cells"
            ),
        )
    )

    def get_cell(name: str) -> Column:
        return get("cells", col("positions")[name])

    return entries.select(
        "file_name",
        "modified_at",
        "reason",
        "had_text",
        "row_pos",
        get_cell(TIME_COL).alias(TIME_COL),
        finite_number(get_cell(VALUE_COL)).alias(VALUE_COL),
        get_cell(METER_COL).alias(METER_COL),
    )


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """Return the entries of decoded files as raw readings, without validation or deduplication."""
    renamed = decoded.withColumnsRenamed(
        {"file_name": "source_file", "modified_at": "received_at"}
    )
    return renamed.filter(col("row_pos").isNotNull()).select(*RAW_READINGS.names)


def get_accepted_files(decoded: DataFrame) -> DataFrame:
    """Return the `file_name` and `modified_at` of each valid decoded file, including those with no entries."""
    is_first_row = col("row_pos").isNull() | (col("row_pos") == 0)
    return decoded.filter(col("reason").isNull() & is_first_row).select(
        "file_name", "modified_at"
    )


def rejected_files(validated: DataFrame) -> DataFrame:
    """Return the files rejected by `validate_files` or `decode_files`, with their `reason` and `had_text` flag."""
    return validated.filter(col("reason").isNotNull()).select(
        "file_name", "modified_at", "reason", "had_text"
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return each distinct header with its first and last seen times and its missing and extra columns."""
    # Parse as a variant to preserve JSON types, so that 1 is not mistaken for "1".
    document = prevent_filter_pushdown(parse_document("file_text", "columns: variant"))
    raw_header = document_value(col("document"))["columns"]
    names = try_variant_get(raw_header, "$", "array<string>")
    all_strings = schema_of_variant(raw_header).isin(
        "ARRAY<STRING>", "ARRAY<VOID>"
    ) & forall(names, isnotnull)
    headers = (
        filter_json_files(files)
        .withColumn("document", document)
        .filter(is_valid_document(col("document")) & all_strings)
        .select("modified_at", names.alias("names"))
    )

    def format_names(column_names: Column) -> Column:
        return array_join(sort_array(column_names), ",")

    header_stats = headers.groupBy(
        array_join("names", ",").alias("header"),
        format_names(array_except(_required_columns(), "names")).alias(
            "missing_columns"
        ),
        format_names(array_except("names", _required_columns())).alias("extra_columns"),
    ).agg(
        count("*").alias("files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
    return header_stats.select(
        "header", "files", "first_seen", "last_seen", "missing_columns", "extra_columns"
    )


def _required_columns() -> Column:
    return lit(list(REQUIRED_COLUMNS))

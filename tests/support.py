"""Helpers for building small test inputs and inspecting results. All timestamps are timezone-naive UTC."""

import json
import math
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattmill.sources.tables import INPUT_SCHEMAS, ReferenceTables

HEADER = ["interval_start", "consumption_delta", "meterpoint_id"]
HALF_HOUR = timedelta(minutes=30)


def at(text):
    return datetime.fromisoformat(text)


def envelope(entries, columns=HEADER, **layout):
    return json.dumps({"columns": columns, "data": entries}, **layout)


def write_landing_file(folder, name, content, modified="2021-01-02"):
    """Write a file to a landing directory and set its modification time."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    mtime = at(str(modified)).replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))


def make_raw_rows(entries, source_file="a.json", received="2021-02-01"):
    """Build the raw rows for one source file from (timestamp, value, meter ID) entries."""
    return [
        (*entry, source_file, position, at(received))
        for position, entry in enumerate(entries)
    ]


def make_reading_series(meter_id, start, values):
    """Build entries for consecutive half-hour intervals. A value of `...` skips that interval."""
    return [
        (str(at(start) + step * HALF_HOUR), value, meter_id)
        for step, value in enumerate(values)
        if value is not ...
    ]


def make_arrow_table(schema, records):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], to_arrow_schema(schema)
    )


def make_df(spark, schema, records):
    """Create a DataFrame from tuples. `schema` is either a Spark schema or the name of an input table."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_reference_tables(spark, **tables):
    return ReferenceTables(
        *[
            make_df(spark, name, tables.get(name, []))
            for name in ReferenceTables._fields
        ]
    )


def write_table(path, name, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _strip_timezones(make_arrow_table(INPUT_SCHEMAS[name], records)), path
    )


def write_tables(folder, **tables):
    """Write all input tables to `folder` and return its path. Tables that are not provided are written empty."""
    for name in INPUT_SCHEMAS:
        write_table(Path(folder, f"{name}.parquet"), name, tables.get(name, []))
    return str(folder)


def rows(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples."""
    table = _strip_timezones(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def run_reference_sql(query, folder):
    """Run `query` in DuckDB against the input tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches(df, expected):
    """Assert that a DataFrame has the columns, types and rows of an Arrow table, within floating-point tolerance."""
    actual = _strip_timezones(df.toArrow())
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def run_cases_concurrently(request, test_fn, check_fn):
    """Run `check_fn` for each selected case of `test_fn` and return the completed futures, keyed by parameter values.

    Jobs on small tables spend most of their time waiting, so running them concurrently is much faster than serially.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test_fn
    ]
    with ThreadPoolExecutor(6) as pool:
        return {tuple(case.values()): pool.submit(check_fn, **case) for case in cases}


def list_data_files(folder):
    """Return the set of data files under `folder`. Every write uses new file names, so equal sets mean no rewrite."""
    return set(Path(folder).rglob("part-*"))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row):
    """Return a sort key that compares floats last, so rounding errors cannot change the row order."""
    exact_values = [
        None if isinstance(value, (float, list)) else value for value in row
    ]
    return [(value is not None, value) for value in exact_values], [
        value for value in row if isinstance(value, float)
    ]


def _strip_timezones(table):
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))

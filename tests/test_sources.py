"""Tests for reading the input tables from Parquet and over JDBC.

The JDBC tests use Derby, which ships with Spark and runs as an embedded in-memory database, so no server is needed.
"""

import uuid

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_matches,
    at,
    make_raw_rows,
    make_df,
    rows,
    run_reference_sql,
    write_table,
)
from wattmill.plans import loading_sql
from wattmill.plans.ledger import ledger_file_status
from wattmill.plans.loading import load_reference_tables
from wattmill.plans.quality import quarantine_readings
from wattmill.schemas import SchemaMismatchError
from wattmill.sources.database import Database
from wattmill.sources.tables import InputTables


def literal(cell):
    return (
        "NULL" if cell is None else f"'{cell}'" if isinstance(cell, str) else str(cell)
    )


def create_test_database(spark, input_dir, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    statement = connection.createStatement()
    for table_name, df in InputTables(spark, input_dir).reference()._asdict().items():
        columns_ddl = ", ".join(
            f"{column} {dtype.replace('string', 'varchar(2000)')}"
            for column, dtype in df.dtypes
        )
        statement.execute(f"CREATE TABLE {table_name} (undeclared int, {columns_ddl})")
        for row in rows(df):
            statement.execute(
                f"INSERT INTO {table_name} VALUES (0, {', '.join(map(literal, row))})"
            )
    connection.close()
    return url


@pytest.mark.parametrize("connections", [1, 5])
def test_jdbc_source_matches_parquet_source(
    spark, awkward_tables, tmp_path, connections
):
    database = Database(
        create_test_database(spark, awkward_tables, tmp_path), connections=connections
    )
    loaded_df = load_reference_tables(spark, "", database=database)
    assert_matches(
        loaded_df, run_reference_sql(loading_sql.LOAD_REFERENCE_TABLES, awkward_tables)
    )
    assert [df.rdd.getNumPartitions() for df in database.reference(spark)] == [
        connections,
        1,
        connections,
    ]


def test_empty_database_returns_no_rows(spark, empty_tables, tmp_path):
    assert load_reference_tables(
        spark,
        "",
        database=Database(create_test_database(spark, empty_tables, tmp_path)),
    ).isEmpty()


@pytest.mark.parametrize(
    "drift",
    [
        lambda df: df.drop("consumption_delta"),
        lambda df: df.withColumn("consumption_delta", lit("1")),
    ],
    ids=["missing", "retyped"],
)
def test_validation_rejects_schema_drift(spark, tmp_path, drift):
    raw_df = make_df(
        spark, "raw_readings", make_raw_rows([("2021-01-01 00:00:00", 1.0, "m")])
    )
    drift(raw_df).write.parquet(str(tmp_path / "raw_readings.parquet"))
    with pytest.raises(SchemaMismatchError, match="consumption_delta"):
        quarantine_readings(spark, str(tmp_path))


def test_all_files_are_new_when_ledger_is_missing(spark, tmp_path):
    write_table(
        tmp_path / "reading_files.parquet",
        "reading_files",
        [("a.json", at("2021-01-01"), None)],
    )
    assert rows(ledger_file_status(spark, str(tmp_path))) == [
        ("a.json", False, 0, None, "new")
    ]

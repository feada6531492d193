"""Helpers for reading text corpus tables and joining results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from wattmill.sources import filesystem

ROW_KEY = "struct<doc_id: long, text_hash: long>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null texts become empty strings."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), _text_or_empty().alias("text")
    )


def row_key() -> Column:
    """Return a null-safe key for joining results back to rows. It distinguishes texts that share a `doc_id`."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(_text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the join `key` and `text` of each row."""
    return docs_df.select(row_key().alias("key"), _text_or_empty().alias("text"))


def pack_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select the join `key` and pack all columns into a `row` struct to avoid name collisions."""
    return docs_df.select(row_key().alias("key"), struct("*").alias("row"))


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack `pack_keyed_rows` output. A non-null `text` replaces the original and updates `n_chars`, if present."""
    row_schema = packed_df.schema["row"].dataType
    row = col("row").withField("text", coalesce("text", "row.text"))
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars",
            coalesce(
                length("text").cast(row_schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return (
        packed_df.select("row", text.alias("text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))

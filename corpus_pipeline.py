"""Convert raw documents into training sequences: `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the corpus tables. Its output is
checkpointed to Parquet and read back as the next stage's `docs`, so losing an executor recomputes at most part of one
stage. Every stage except the last preserves its input columns, regardless of their names.

Texts are never truncated. A null or empty text passes through every stage and is packed as a single EOS token, as is a
text made up entirely of repeated passages. Nulls in other columns, including `doc_id`, do not exclude a row from any
stage. Duplicate rows are reduced to one, identical texts keep the smallest ID, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wattmill.llm.corpus import read_table
from wattmill.llm.jaccard_join import drop_near_duplicates
from wattmill.llm.packing import pack_documents
from wattmill.llm.pii import mask_personal_data
from wattmill.llm.queries import load_packing_encoder
from wattmill.llm.substring_dedup import deduplicate_text_column
from wattmill.llm.toxicity import drop_toxic, fit_toxicity
from wattmill.sinks.scratch import Workspace, materialize, releasing_shuffles


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier using the `labels` table and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per group. Texts without words never match."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 200-byte substring that still occurs more than once. Preserves all rows and null texts."""
    return deduplicate_text_column(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII (addresses, numbers and detected identifiers) with placeholders. Preserves all rows and null texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 4,096-token sequences."""
    return pack_documents(docs, load_packing_encoder())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Scratch storage holds at most two versions of the corpus at a time."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    source_docs = docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark), Workspace() as workspace:
        for name, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.keep(stage(spark, docs, sf_dir), name)
            if previous_docs is not source_docs:
                workspace.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, options.data_dir).write.parquet(options.output_dir)

"""Jobs that run the operators on a directory of corpus tables. Each is a function of `(spark, data_dir)`.

Jobs return digests instead of token ids and texts, so that two runs can be compared row by row. Vocabulary files are
read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wattmill.llm.bpe_merges import read_ranks
from wattmill.llm.byte_bpe import decode_documents, encode_documents
from wattmill.llm.corpus import read_table
from wattmill.llm.embedding_dedup import find_near_duplicate_vectors
from wattmill.llm.html_text import extract_main_text
from wattmill.llm.jaccard_join import find_near_duplicate_groups
from wattmill.llm.packing import pack_documents
from wattmill.llm.pii import find_personal_data
from wattmill.llm.pii_rules import KINDS
from wattmill.llm.substring_dedup import remove_duplicate_substrings
from wattmill.llm.token_files import read_token_files, write_token_files
from wattmill.llm.tokenizing import ID_TYPE, TextEncoder, vocabulary_path
from wattmill.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_documents
from wattmill.sinks.scratch import create_scratch_folder


def load_packing_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the tokenizer used to pack training sequences."""
    return TextEncoder(vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=1)


def sequence_layout(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        load_packing_encoder(tokenizer_dir),
        with_ids=False,
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, and decode it again."""
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return decode_documents(
        encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and report how much was removed from each document."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        get("neighbours", 0)["doc_id"].alias("nearest_example"),
        get("neighbours", 0)["cosine"].alias("nearest_cosine"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files (to scratch space by default), then read them back and summarize them."""
    folder = output_dir or create_scratch_folder(spark, "tokens")
    encoder = TextEncoder(vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    write_token_files(read_table(spark, data_dir, "documents"), encoder, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's rule-based PII matches, and list them along with the discovered identifiers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))

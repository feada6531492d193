"""Helpers for generating synthetic documents and comparing results."""

import random
import reprlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from wattmill.llm.tokenizing import vocabulary_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "spans",
    "start",
    "length",
    "ids",
    "set",
    "score",
    "copy",
    "first",
    "offset",
    "file",
]
EDGE_CASE_TEXTS = [
    "It's  12.5%,\tisn't it?\r\n\n\n  'll 've x'l",
    "Ünïcödé İstanbul ΟΔΥΣΣΕΥΣ e\u0301 \u0301x \u00a0 \u2003y\u0085z \x1c\x00 日本語のテキスト 🙂👩\u200d👩\u200d👧",
    "<|endoftext|> a<|startoftext|>b",
    " " * 300 + "a" * 1000 + "\n" * 70 + "1234567890" * 40 + "'s" * 90,
    " \n ",
]


def generate_text(num_words, seed):
    """Generate random words. Texts with different seeds are unlikely to share an n-gram of several words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ten",
        "ur",
        "sé",
        "vo",
        "nd",
        "ap",
        "ix",
        "qu",
        "be",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return (doc_id, text) rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    duplicate_row = (3, generate_text(80, "repeated"))
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, 10))
    long_row = (2**62, generate_text(40_000, "long"))
    same_id_rows = [(4, generate_text(70, "one")), (4, generate_text(60, "other"))]
    return [
        (1, None),
        (2, ""),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text(50, "no id")),
        long_row,
        *edge_case_rows,
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) tuples or texts (numbered from 0), plus columns with conflicting names."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(["other"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(partitions)


def tuples_of(result):
    return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def assert_same_rows(result, expected_rows):
    actual = Counter(tuples_of(result))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"extra {reprlib.repr(list(actual - expected))}; lacks {reprlib.repr(list(expected - actual))}"


def read_sample_documents(data_dir):
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_duckdb_query(query, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).fetchall()


def load_reference_encoder(name, eos_id):
    """Return a function that encodes text directly with the `tokenizers` library and appends the EOS token."""
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]

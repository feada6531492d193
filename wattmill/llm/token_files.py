"""Store a tokenised corpus as compressed binary files with random access to individual documents.

Directory layout:

- `frames/*.zst`: seekable Zstandard; token ids as little-endian integers of 2 bytes, or 4 for a large vocabulary.
- `documents/`: Parquet; the `file`, `offset` within that file and `n_tokens` of each `doc_id`.
- `files/`: Parquet; the `id_bytes` and `file_start` (total tokens in all preceding files) of each `file`.

Each task attempt writes a uniquely named file, and Spark commits the index rows of only one attempt. A lost
executor can therefore leave an orphaned file, but readers never open it. `files/` is written last.
"""

from __future__ import annotations

import uuid
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from wattmill.llm.arrays import Batches, iter_groups
from wattmill.llm.corpus import select_texts
from wattmill.llm.seekable import SeekableFrameReader, SeekableFrameWriter
from wattmill.llm.tokenizing import ID_TYPE, TextEncoder
from wattmill.sources import filesystem

_DOCUMENTS_SCHEMA = "doc_id long, file string, offset long, n_tokens long"
_FILES_SCHEMA = "file string, id_bytes int, file_start long"
_IDS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, corpus_dir: str, *, frame_bytes: int = 2**18
) -> None:
    """Tokenise `docs` and write the token ids to `corpus_dir` in ascending `doc_id` order.

    The directory must not already contain a corpus, and executors must be able to access it through PyArrow: a mounted
    path, HDFS, S3 or GCS. Texts are shuffled once, into one `doc_id` range per file; tokens are never shuffled.

    Null or empty text produces only the end token, and long text spans several frames. Null ids sort last, rows with
    the same id are ordered by text hash, and duplicate rows are all written. Other columns are ignored. Empty input
    produces a corpus with no token files.
    """
    spark = docs.sparkSession
    frames_uri = filesystem.resolve_uri(spark, filesystem.join(corpus_dir, "frames"))
    id_bytes = 2 if encoder.largest_id() < 2**16 else 4

    def write_partition(batches: Batches) -> Batches:
        encoded = encoder.encode(batches)
        first = next(encoded, None)
        if first is None:
            return
        fs, path = FileSystem.from_uri(frames_uri)
        fs.create_dir(path)
        file_name = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.zst"
        with fs.open_output_stream(f"{path}/{file_name}", compression=None) as file:
            writer, tokens_written = SeekableFrameWriter(file, frame_bytes), 0
            for batch, ids, offsets in chain([first], encoded):
                writer.write(ids.astype(f"<u{id_bytes}").tobytes())
                columns = [
                    batch["doc_id"],
                    pa.repeat(file_name, len(batch)),
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "file", "offset", "n_tokens"])
                tokens_written += len(ids)
            writer.finish()

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_texts = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_texts.mapInArrow(write_partition, _DOCUMENTS_SCHEMA).write.parquet(
        filesystem.join(corpus_dir, "documents")
    )

    # This unpartitioned window has only one row per write task, and the file names sort in partition order.
    file_sizes = (
        _read_document_index(spark, corpus_dir)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    file_index = file_sizes.select(
        "file", lit(id_bytes).alias("id_bytes"), file_start.alias("file_start")
    )
    file_index.write.parquet(filesystem.join(corpus_dir, "files"))


def read_token_files(
    spark: SparkSession, corpus_dir: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read a tokenised corpus as `doc_id`, `start` (global token offset), `n_tokens` and packed `ids`.

    If `doc_ids`, a DataFrame with a `doc_id` column, is given, only the frames containing those documents are fetched
    and decompressed. Unknown ids are ignored. A frame checksum mismatch fails the read.
    """
    frames_uri = filesystem.resolve_uri(spark, filesystem.join(corpus_dir, "frames"))

    def read_partition(batches: Batches) -> Batches:
        fs, path = FileSystem.from_uri(frames_uri)
        for file_name, chunks in groupby(
            iter_groups(batches, "stretch"), lambda rows: rows["file"][0].as_py()
        ):
            with fs.open_input_file(f"{path}/{file_name}") as file:
                reader = SeekableFrameReader(file)
                for rows in chunks:
                    yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                        "ids", _read_ids(reader, rows)
                    )

    doc_index = _read_document_index(spark, corpus_dir)
    if doc_ids is not None:
        doc_ids = doc_ids.select(col("doc_id").alias("wanted_id"))
        doc_index = doc_index.join(
            doc_ids, col("doc_id").eqNullSafe(col("wanted_id")), "left_semi"
        )
    return (
        doc_index.join(
            spark.read.schema(_FILES_SCHEMA).parquet(
                filesystem.join(corpus_dir, "files")
            ),
            "file",
        )
        .withColumn("start", col("file_start") + col("offset"))
        .withColumn("stretch", col("start") - col("offset") % _IDS_PER_READ)
        # Index rows are small but expensive to process, so set the partition count to stop AQE coalescing by size.
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "stretch")
        .sortWithinPartitions("start")
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _read_document_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
        filesystem.join(corpus_dir, "documents")
    )


def _read_ids(reader: SeekableFrameReader, rows: pa.RecordBatch) -> pa.Array:
    id_bytes = rows["id_bytes"][0].as_py()
    token_ranges = zip(rows["offset"].to_pylist(), rows["n_tokens"].to_pylist())
    buffers = (
        reader.read(offset * id_bytes, count * id_bytes)
        for offset, count in token_ranges
    )
    return pa.array(
        [
            np.frombuffer(ids, f"<u{id_bytes}").astype(ID_TYPE).tobytes()
            for ids in buffers
        ],
        pa.binary(),
    )

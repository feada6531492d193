"""Pack documents into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: tokens, documents and attention cost (the sum of squared piece lengths,
assuming attention does not cross document boundaries). Pieces are assigned in descending length order to the
best-fitting sequence with enough capacity in all three dimensions (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics
for vector bin packing", 2011).

Pieces are hash-partitioned into groups of a few thousand, which are packed in parallel. Each group is a representative
sample of the length distribution, so partitioning costs about one partially filled sequence per group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattmill.llm.arrays import Batches, split_bytes, counts_to_run_ids, concat_ranges
from wattmill.llm.corpus import select_texts
from wattmill.llm.tokenizing import TextEncoder

_DOCUMENTS_PER_GROUP = 8192
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence capacity limits and the heuristic used to select the best-fitting sequence.

    `attention` is the attention budget as a multiple of the cost of one full-length piece. Values below 1 also reduce
    the maximum piece length.
    `weights` apply to tokens, documents and attention, each normalised by its capacity.
    `rule` is either "residual_norm", which minimises the weighted norm of the capacity left after placement, or
    "dot_product", which minimises the weighted dot product of the piece's demand and the remaining capacity.
    """

    tokens: int = 4096
    documents: int = 1024
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "residual_norm"

    def __post_init__(self):
        if self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"Unknown rule {self.rule!r}.")
        if self.capacity.min() < 1:
            raise ValueError(
                "A sequence must have room for at least one token of one document."
            )

    @property
    def capacity(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, int(self.attention * self.tokens**2)], float
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, int(np.sqrt(self.capacity[2])))


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    limits: PackingLimits = PackingLimits(),
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise and pack `docs`, returning one row per document piece with its position in a sequence.

    Columns: `doc_id`, `piece`, `start` (token offset in the document), `length`, `ids_crc32`, `sequence_id`, `offset`
    and the packed `ids`. If only the layout is needed, `with_ids=False` omits `ids` and avoids shuffling tokens.

    Only documents that do not fit in one sequence are split. Null or empty text yields one piece containing the end
    token id. Duplicate rows and rows with a null id are packed normally, length ties are broken by id, other columns
    are ignored, and empty input returns no rows.
    """
    pieces = split_into_pieces(docs, encoder, limits.longest_piece).withColumn(
        "ids_crc32", crc32("ids")
    )
    payload_cols = ["ids"] if with_ids else []
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    packed = place_pieces(
        pieces.select(*metadata_cols, *payload_cols),
        limits,
        docs.count() // _DOCUMENTS_PER_GROUP + 1,
    )
    return packed.select(*metadata_cols, "sequence_id", "offset", *payload_cols)


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, max_length: int
) -> DataFrame:
    """Tokenise each document and split it into pieces of `max_length` tokens. The last piece may be shorter."""

    def split_batches(batches: Batches) -> Batches:
        for batch, ids, offsets in encoder.encode(batches):
            n_pieces = -(-np.diff(offsets) // max_length)
            row_indices = counts_to_run_ids(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            bounds = np.append(
                offsets[row_indices] + piece_indices * max_length, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": np.diff(bounds),
                    "ids": split_bytes(ids, bounds),
                }
            )

    return select_texts(docs).mapInArrow(split_batches, _PIECES_SCHEMA)


def place_pieces(pieces: DataFrame, limits: PackingLimits, n_groups: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row. Each row's `length` must fit in one sequence.

    Rows are streamed, and each task tracks only the remaining capacity of the current group's sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns

    def pack_partition(batches: Batches) -> Batches:
        current_base_id = sequences = None
        for batch in batches:
            positions = np.empty((2, len(batch)), np.int64)
            base_ids = batch["sequence_id"].to_pylist()
            lengths = batch["length"].to_pylist()
            for row_idx, (base_id, length) in enumerate(zip(base_ids, lengths)):
                if base_id != current_base_id:
                    current_base_id = base_id
                    sequences = _SequenceCapacities(limits)
                seq_idx, offset = sequences.add(length)
                positions[:, row_idx] = base_id + seq_idx, offset
            yield batch.select(columns).append_column(
                "sequence_id", positions[0]
            ).append_column("offset", positions[1])

    group_id = pmod(xxhash64(*pieces.drop("ids").columns), lit(n_groups))
    return (
        pieces.withColumn("sequence_id", shiftleft(group_id, 32))
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", desc("length"), *columns)
        .mapInArrow(
            pack_partition,
            StructType(list(pieces.schema))
            .add("sequence_id", "long")
            .add("offset", "long"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence.

    Each row holds the concatenated token `ids`, and the `doc_ids` and `lengths` of the sequence's pieces.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", ids, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


class _SequenceCapacities:
    """Track the remaining capacity of one group's sequences, with one row per dimension and one column per sequence."""

    def __init__(self, limits: PackingLimits):
        self._limits = limits
        self._longest = limits.longest_piece
        self._capacity = limits.capacity
        self._weights = np.array(limits.weights) / self._capacity**2
        self._room = np.empty((3, 256))
        self._count = 0

    def add(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset within it."""
        if not 0 < length <= self._longest:
            raise ValueError(f"A piece of {length} tokens fits no sequence.")
        demand = np.array([length, 1, length * length], float)
        tokens, documents, attention = self._room[:, : self._count]
        feasible = (
            (tokens >= length) & (documents >= 1) & (attention >= length * length)
        ).nonzero()[0]
        idx = (
            feasible[self._misfit(self._room.take(feasible, 1), demand).argmin()]
            if len(feasible)
            else self._open()
        )
        offset = self._limits.tokens - int(self._room[0, idx])
        self._room[:, idx] -= demand
        return idx, offset

    def _misfit(self, remaining: np.ndarray, demand: np.ndarray) -> np.ndarray:
        if self._limits.rule == "dot_product":
            return np.einsum("i,ij->j", self._weights * demand, remaining)
        return np.einsum(
            "i,ij->j", self._weights, np.square(remaining - demand[:, None])
        )

    def _open(self) -> int:
        if self._count == self._room.shape[1]:
            self._room = np.hstack([self._room, np.empty_like(self._room)])
        self._room[:, self._count] = self._capacity
        self._count += 1
        return self._count - 1

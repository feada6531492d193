"""Rank-based byte-pair encoding: repeatedly merge the adjacent pair forming the lowest-ranked token, leftmost first."""

from __future__ import annotations

import heapq
from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa

from wattmill.llm.arrays import (
    split_bytes,
    flatten_bytes,
    counts_to_offsets,
    counts_to_run_ids,
    run_bounds,
)
from wattmill.llm.tokenizing import ID_TYPE

_NO_MERGE = 2**31 - 1
_LONG_PIECE_BYTES = 128
_MAX_KNOWN_BYTES = 2**26
_BYTES_PER_ENTRY = 150


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class PieceEncoder:
    """Encodes pre-tokens as packed ids, keeping the results in a size-limited cache."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_MERGE)]).T.copy()
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """Return the packed ids for each list of pre-tokens."""
        if self._size > _MAX_KNOWN_BYTES:
            self._known, self._size = {}, 0
        self._learn(set().union(*texts).difference(self._known))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in texts]

    def _learn(self, pieces: set[str]) -> None:
        short_pieces = {}
        for piece in pieces:
            raw = piece.encode()
            self._size += 3 * len(raw) + _BYTES_PER_ENTRY
            if raw in self._ranks:
                self._known[piece] = self._ranks[raw].to_bytes(
                    ID_TYPE.itemsize, "little"
                )
            elif len(raw) > _LONG_PIECE_BYTES:
                self._known[piece] = self._merge_long(raw)
            else:
                short_pieces[piece] = raw
        self._known.update(
            zip(
                short_pieces,
                self._merge_together(list(short_pieces.values())).to_numpy(False),
            )
        )

    def _merge_together(self, pieces: list[bytes]) -> pa.Array:
        """Encode pieces as a vectorized batch, applying the next merge to every unfinished piece in each iteration."""
        data, offsets = flatten_bytes(pa.array(pieces, pa.binary()))
        token_ids = self._byte_ids[data]
        piece_ids = counts_to_run_ids(np.diff(offsets))
        is_part_start = np.ones(len(token_ids), bool)
        parts = np.arange(len(token_ids))
        merge_ranks = self._merge_with_next(token_ids, piece_ids, parts, parts)
        while len(parts):
            bounds = run_bounds(piece_ids[parts])
            best_merges = np.minimum.reduceat(
                merge_ranks << 32 | np.arange(len(parts)), bounds[:-1]
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            left = best_merges[has_merge] & 0xFFFFFFFF
            token_ids[parts[left]] = merge_ranks[left]
            is_part_start[parts[left + 1]] = False
            changed = np.zeros(len(parts), bool)
            changed[left] = changed[left - 1] = True
            is_active = np.repeat(has_merge, np.diff(bounds)) & is_part_start[parts]
            parts = parts[is_active]
            merge_ranks = merge_ranks[is_active]
            changed = np.flatnonzero(changed[is_active])
            merge_ranks[changed] = self._merge_with_next(
                token_ids, piece_ids, parts, changed
            )
        return split_bytes(
            token_ids[is_part_start].astype(ID_TYPE),
            counts_to_offsets(is_part_start)[offsets],
        )

    def _merge_with_next(
        self,
        token_ids: np.ndarray,
        piece_ids: np.ndarray,
        parts: np.ndarray,
        indices: np.ndarray,
    ) -> np.ndarray:
        """Return the rank of the token formed by merging each part at `indices` with the next, or `_NO_MERGE`."""
        left = parts[indices]
        right = parts.take(indices + 1, mode="clip")
        pairs = token_ids[left] << 32 | token_ids[right]
        pair_indices = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[pair_indices] == pairs)
            & (piece_ids[left] == piece_ids[right])
            & (left != right)
        )
        return np.where(can_merge, self._merged[pair_indices], _NO_MERGE)

    def _merge_long(self, raw: bytes) -> bytes:
        """Apply the same merges using a heap, to avoid quadratic time on very long pieces."""
        ends = list(range(1, len(raw) + 1))
        starts = list(range(-1, len(raw)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(middle: int) -> None:
            if (
                0 < middle < len(raw)
                and (rank := self._ranks.get(raw[starts[middle] : ends[middle]]))
                is not None
            ):
                heapq.heappush(heap, (rank, starts[middle], middle, ends[middle]))

        for middle in range(len(raw)):
            push_candidate(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                push_candidate(start)
                push_candidate(end)
        return np.array(
            [self._ranks[raw[start:end]] for start, end in enumerate(ends) if end],
            ID_TYPE,
        ).tobytes()

"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any zstd tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from wattmill.llm.arrays import counts_to_offsets

# Seek table layout, as defined by the format specification.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = "<II"
_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_FOOTER = "<IBI"


class SeekableFrameWriter:
    """Writes a byte stream as frames of `frame_bytes` uncompressed bytes. Call `finish` to complete the file."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = b""
        self._entries: list[tuple[int, int, int]] = []

    def write(self, data: bytes) -> None:
        data = self._pending + data
        aligned_size = len(data) - len(data) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            self._write_frame(data[start : start + self._frame_bytes])
        self._pending = data[aligned_size:]

    def finish(self) -> None:
        if self._pending:
            self._write_frame(self._pending)
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        table = np.array(self._entries, _ENTRY).tobytes() + footer
        self._file.write(struct.pack(_HEADER, _TABLE_MAGIC, len(table)) + table)

    def _write_frame(self, data: bytes) -> None:
        frame = self._compressor.compress(data)
        self._file.write(frame)
        self._entries.append((len(frame), len(data), _checksum(data)))


class SeekableFrameReader:
    """Reads byte ranges, decompressing only the frames that contain them. Raises `OSError` on corrupt data."""

    def __init__(self, file: BinaryIO):
        self._file = file
        entries = self._seek_table()
        self._frame_starts = counts_to_offsets(entries["compressed"])
        self._plain_starts = counts_to_offsets(entries["plain"])
        self._checksums = entries["checksum"]
        self._decompressor = zstandard.ZstdDecompressor()
        self._held = -1, b""

    def read(self, start: int, size: int) -> bytes:
        if start + size > self._plain_starts[-1]:
            raise OSError("The file ends before the requested bytes.")
        frame_index = int(self._plain_starts.searchsorted(start, "right")) - 1
        offset = start - self._plain_starts[frame_index]
        parts = []
        while size:
            parts.append(self._frame(frame_index)[offset : offset + size])
            frame_index = frame_index + 1
            offset = 0
            size = size - len(parts[-1])
        return b"".join(parts)

    def _seek_table(self) -> np.ndarray:
        file_size = self._file.seek(0, 2)
        footer_start = file_size - struct.calcsize(_FOOTER)
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._bytes(footer_start, file_size)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise OSError("The file does not end in a seek table with checksums.")
        return np.frombuffer(
            self._bytes(footer_start - n_frames * _ENTRY.itemsize, footer_start), _ENTRY
        )

    def _frame(self, frame_index: int) -> bytes:
        if frame_index != self._held[0]:
            try:
                data = self._decompressor.decompress(
                    self._bytes(
                        *self._frame_starts[frame_index : frame_index + 2].tolist()
                    )
                )
            except zstandard.ZstdError as error:
                raise OSError(f"Frame {frame_index} is damaged.") from error
            if _checksum(data) != self._checksums[frame_index]:
                raise OSError(
                    f"Frame {frame_index} is damaged: its checksum does not match."
                )
            self._held = frame_index, data
        return self._held[1]

    def _bytes(self, start: int, end: int) -> bytes:
        if start < 0:
            raise OSError("The file is too short for its seek table.")
        self._file.seek(start)
        return self._file.read(end - start)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF

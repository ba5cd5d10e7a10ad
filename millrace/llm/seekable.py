"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table.

The seek table lists the frame sizes and is stored in a skippable frame, so any Zstandard tool can
also decompress the file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from version 0.1.0 of the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_ENTRY_WITH_CHECKSUM_FORMAT = "<II4x"
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []
        self.written_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        self._pending += record
        return len(self._entries), len(self._pending) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._sink.write(
            struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(
                struct.pack(_ENTRY_FORMAT, len(frame), len(self._pending))
            )
            self.written_bytes += len(frame)
            self._pending.clear()


class SeekableReader:
    """Provides random access to individual frames using the file's seek table."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, table_end)
            if table_end > 0
            else bytes(_FOOTER_BYTES)
        )
        self.frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        entry_format = (
            _ENTRY_WITH_CHECKSUM_FORMAT if flags & _CHECKSUM_FLAG else _ENTRY_FORMAT
        )
        table_bytes = self.frames * struct.calcsize(entry_format)
        if magic != _SEEKABLE_MAGIC or table_bytes > table_end:
            raise ValueError("the file does not end in a seek table")
        seek_table = source.read_at(table_bytes, table_end - table_bytes)
        compressed_sizes = (
            size for size, _ in struct.iter_unpack(entry_format, seek_table)
        )
        self._starts = list(accumulate(compressed_sizes, initial=0))

    def frame(self, index: int) -> bytes:
        """Return one decompressed frame without reading any other part of the file."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return self._decompressor.decompress(self._source.read_at(end - start, start))

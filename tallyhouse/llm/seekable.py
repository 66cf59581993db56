"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table.

The seek table is stored in a skippable frame, so any Zstandard tool can read the file as a stream.
"""

from __future__ import annotations

import io
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts for the frame header, seek table entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_CHECKSUMMED_ENTRY_FORMAT = "<II4x"
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Packs whole records into frames of about ``frame_bytes``; larger records get a frame each."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._close_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _close_frame(self) -> None:
        if self._open_frame:
            compressed = self._compressor.compress(self._open_frame)
            self._file.write(compressed)
            self._entries.append(
                struct.pack(_ENTRY_FORMAT, len(compressed), len(self._open_frame))
            )
            self._open_frame.clear()


class SeekableReader:
    """Provides random access to a file's frames through its seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, io.SEEK_END) - _FOOTER_BYTES
        footer = self._read(max(footer_offset, 0), _FOOTER_BYTES).rjust(
            _FOOTER_BYTES, b"\0"
        )
        num_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        entry_format = (
            _CHECKSUMMED_ENTRY_FORMAT if flags & _CHECKSUM_FLAG else _ENTRY_FORMAT
        )
        table_bytes = num_frames * struct.calcsize(entry_format)
        if magic != _SEEKABLE_MAGIC or table_bytes > footer_offset:
            raise ValueError(
                "The file does not end in a seek table; it may be cut short."
            )
        self._sizes = list(
            struct.iter_unpack(
                entry_format, self._read(footer_offset - table_bytes, table_bytes)
            )
        )
        self._starts = list(
            accumulate(
                (compressed_size for compressed_size, _ in self._sizes), initial=0
            )
        )

    def __len__(self) -> int:
        return len(self._sizes)

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        compressed_size, decompressed_size = self._sizes[index]
        return zstandard.decompress(
            self._read(self._starts[index], compressed_size), decompressed_size
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)

"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still decompress the file sequentially.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Seek table magic numbers and field layouts, as defined in the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
TABLE_HEADER = "<II"
TABLE_ENTRY = "<III"
TABLE_FOOTER = "<IBI"


class CorruptBundle(ValueError):
    """Raised when a file's contents do not match its seek table, index or digests."""


class SeekableWriter:
    """Packs records into frames of about ``frame_bytes`` before compression. No record spans two frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        self._end_frame()
        table = b"".join(self._entries) + struct.pack(
            TABLE_FOOTER, len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._stream.write(compressed)
            self._entries.append(
                struct.pack(
                    TABLE_ENTRY,
                    len(compressed),
                    len(self._frame),
                    _checksum(self._frame),
                )
            )
            self._frame = bytearray()


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - struct.calcsize(TABLE_FOOTER)
        if footer_offset < 0:
            raise CorruptBundle("the file is too short for a seek table")
        num_frames, flags, magic = struct.unpack(
            TABLE_FOOTER, file.read_at(struct.calcsize(TABLE_FOOTER), footer_offset)
        )
        table_bytes = num_frames * struct.calcsize(TABLE_ENTRY)
        if (magic, flags) != (
            SEEKABLE_MAGIC,
            HAS_CHECKSUMS,
        ) or table_bytes > footer_offset:
            raise CorruptBundle("the file does not end in a seek table with checksums")
        self._entries = list(
            struct.iter_unpack(
                TABLE_ENTRY, file.read_at(table_bytes, footer_offset - table_bytes)
            )
        )
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def frame(self, frame_index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[frame_index]
        try:
            frame = zstandard.decompress(
                self._file.read_at(compressed_size, self._starts[frame_index])
            )
        except zstandard.ZstdError as error:
            raise CorruptBundle(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (len(frame), _checksum(frame)) != (decompressed_size, checksum):
            raise CorruptBundle(f"frame {frame_index} does not match the seek table")
        return frame


def _checksum(frame: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(frame) & 0xFFFFFFFF

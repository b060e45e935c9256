"""Read and write independently compressed records in the Zstandard seekable format.

A file contains one frame per record, a skippable frame with the records' 64-bit keys, and a skippable
frame with the seek table (each frame's compressed size, decompressed size and checksum). Any Zstandard
decoder can decompress the file into the concatenated records.
"""

import struct
from array import array
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from stopgauge.errors import MalformedFileError
from stopgauge.llm.batches import lengths_to_offsets

# Magic numbers and struct layouts of the file format.
KEYS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUMS_FLAG = 0x80
HEADER, HEADER_SIZE = "<II", 8
ENTRY, ENTRY_SIZE = "<III", 12
FOOTER, FOOTER_SIZE = "<IBI", 9


class SeekableWriter:
    """Appends records to a stream. The file is readable once ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self.keys = array("q")

    def add(self, key: int, record: bytes) -> None:
        self._write_frame(self._compressor.compress(record), record)
        self.keys.append(key)

    def finish(self) -> None:
        key_bytes = np.asarray(self.keys, "<i8").tobytes()
        self._write_frame(
            _pack_skippable_frame(
                KEYS_MAGIC, key_bytes + xxhash.xxh64_digest(key_bytes)
            ),
            b"",
        )
        footer = struct.pack(FOOTER, len(self.keys) + 1, CHECKSUMS_FLAG, FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            ENTRY, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Random-access record reader. Raises ``MalformedFileError`` when it encounters corrupt data.

    ``keys`` and ``plain_offsets`` cover all records and are available without decompression.
    """

    def __init__(self, file: BinaryIO, name: str) -> None:
        self._file, self._name = file, name
        file.seek(0, 2)
        file_size = file.tell()
        self._require(file_size >= FOOTER_SIZE, "it is cut off")
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._read(file_size - FOOTER_SIZE, file_size)
        )
        table_start = file_size - FOOTER_SIZE - n_frames * ENTRY_SIZE
        has_seek_table = (
            (magic, flags) == (FOOTER_MAGIC, CHECKSUMS_FLAG)
            and n_frames > 0
            and table_start > 0
        )
        self._require(has_seek_table, "it does not end in a seek table")

        seek_table = np.frombuffer(
            self._read(table_start, file_size - FOOTER_SIZE), "<u4"
        ).reshape(-1, 3)
        self._offsets = lengths_to_offsets(seek_table[:, 0])
        self._checksums = seek_table[:, 2]
        self.plain_offsets = lengths_to_offsets(seek_table[:-1, 1])
        self._require(
            self._offsets[-1] + HEADER_SIZE == table_start, "its seek table is damaged"
        )

        keys_payload = self._read(self._offsets[-2] + HEADER_SIZE, self._offsets[-1])
        self._require(
            xxhash.xxh64_digest(keys_payload[:-8]) == keys_payload[-8:],
            "its keys are damaged",
        )
        self.keys = np.frombuffer(keys_payload[:-8], "<i8")

    def records(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the records at the given ascending indices. Adjacent frames are fetched in a single read."""
        decompressor = zstandard.ZstdDecompressor()
        for run in _split_consecutive_runs(indices):
            base_offset = self._offsets[run[0]]
            frames = memoryview(self._read(base_offset, self._offsets[run[-1] + 1]))
            for index in run:
                frame = frames[
                    self._offsets[index]
                    - base_offset : self._offsets[index + 1]
                    - base_offset
                ]
                yield self._decompress(decompressor, frame, index)

    def _decompress(
        self, decompressor: zstandard.ZstdDecompressor, frame: memoryview, index: int
    ) -> bytes:
        expected_size = self.plain_offsets[index + 1] - self.plain_offsets[index]
        try:
            self._require(
                zstandard.frame_content_size(frame) == expected_size,
                f"frame {index} has the wrong size",
            )
            record = decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise MalformedFileError(
                f"cannot read {self._name}: frame {index} is damaged"
            ) from error
        self._require(
            _checksum(record) == self._checksums[index],
            f"frame {index} fails its checksum",
        )
        return record

    def _read(self, start: int, end: int) -> bytes:
        self._file.seek(int(start))
        return self._file.read(int(end - start))

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise MalformedFileError(f"cannot read {self._name}: {message}")


def _split_consecutive_runs(indices: np.ndarray) -> Iterable[np.ndarray]:
    return (
        np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1)
        if len(indices)
        else ()
    )


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(HEADER, magic, len(payload)) + payload

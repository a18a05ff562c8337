"""The token file format: seekable zstandard with a document index.

A file contains, in order:

1. Independent zstandard frames, each with the token ids of one or more whole documents as
   little-endian unsigned integers of two or four bytes.
2. A skippable frame with the index: one byte for the token id width, then an ``INDEX_ENTRY_DTYPE``
   record per document, compressed with a checksum.
3. The seek table of the public zstandard seekable format: each frame's compressed size,
   decompressed size and the low 32 bits of the XXH64 of its content.

A reader decompresses only the frames it needs, and plain ``zstd -d`` outputs the token id stream.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from firsttry.llm.arrays import offsets
from firsttry.operators.in_task import register_pickle_by_value

# Magic numbers and flags of the zstandard frame and seekable formats.
INDEX_FRAME_MAGIC = 0x184D2A50
SEEK_FRAME_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

FRAME_HEADER_FORMAT = "<II"
FOOTER_FORMAT = "<IBI"
SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class TokenFileWriter:
    """Appends documents to a stream, flushing a frame once ``frame_bytes`` of ids are buffered."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_bytes: int):
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._open_frame = bytearray()
        self._frames, self._documents = [], []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append a document, which must have at least one token."""
        self._documents.append((doc_id or 0, doc_id is not None, len(token_ids)))
        self._open_frame += token_ids.astype(f"<u{self._id_bytes}").tobytes()
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()

    def finish(self) -> np.ndarray:
        """Write the index and the seek table, and return the index."""
        if self._open_frame:
            self._close_frame()
        index = np.array(self._documents, INDEX_ENTRY_DTYPE)
        compressed_index = self._compressor.compress(
            bytes([self._id_bytes]) + index.tobytes()
        )
        self._write_frame(
            _build_skippable_frame(INDEX_FRAME_MAGIC, compressed_index), b""
        )
        seek_table = np.array(self._frames, SEEK_ENTRY_DTYPE).tobytes()
        footer = struct.pack(
            FOOTER_FORMAT, len(self._frames), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(SEEK_FRAME_MAGIC, seek_table + footer)
        )
        return index

    def _close_frame(self) -> None:
        self._write_frame(self._compressor.compress(self._open_frame), self._open_frame)
        self._open_frame = bytearray()

    def _write_frame(self, compressed: bytes, uncompressed: bytes) -> None:
        self._stream.write(compressed)
        self._frames.append(
            (len(compressed), len(uncompressed), _checksum(uncompressed))
        )


class TokenFileReader:
    """Reads documents from a seekable stream by position. Raises ``ValueError`` on corrupt data."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_start = stream.seek(0, 2) - struct.calcsize(FOOTER_FORMAT)
        footer = self._read(footer_start, struct.calcsize(FOOTER_FORMAT))
        n_frames, flags, magic = struct.unpack(FOOTER_FORMAT, footer)
        if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table.")
        seek_table_size = n_frames * SEEK_ENTRY_DTYPE.itemsize
        seek_table = self._read(footer_start - seek_table_size, seek_table_size)
        self.frames = np.frombuffer(seek_table, SEEK_ENTRY_DTYPE)
        self._stored_starts = offsets(self.frames["stored"])
        self._plain_starts = offsets(self.frames["plain"])

        index = _decompress(
            self._stored(n_frames - 1)[struct.calcsize(FRAME_HEADER_FORMAT) :]
        )
        self._id_bytes = index[0]
        self.index = np.frombuffer(index, INDEX_ENTRY_DTYPE, offset=1)
        self.starts = offsets(self.index["n_tokens"])

    def documents(self, positions: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield the token ids for each given index position, reading only the frames needed."""
        byte_offsets = self.starts * self._id_bytes
        frame_indices = (
            np.searchsorted(self._plain_starts, byte_offsets, side="right") - 1
        )
        for frame_idx, frame_positions in groupby(positions, key=frame_indices.item):
            uncompressed = _decompress(self._stored(frame_idx))
            if _checksum(uncompressed) != self.frames["checksum"][frame_idx]:
                raise ValueError(f"Frame {frame_idx} does not match its checksum.")
            for position in frame_positions:
                offset = byte_offsets[position] - self._plain_starts[frame_idx]
                n_tokens = self.index["n_tokens"][position]
                yield np.frombuffer(
                    uncompressed, f"<u{self._id_bytes}", n_tokens, offset
                )

    def _stored(self, frame_idx: int) -> bytes:
        return self._read(
            int(self._stored_starts[frame_idx]), int(self.frames["stored"][frame_idx])
        )

    def _read(self, start: int, n_bytes: int) -> bytes:
        if start < 0:
            raise ValueError("The file is cut short.")
        self._stream.seek(start)
        return self._stream.read(n_bytes)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(FRAME_HEADER_FORMAT, magic, len(content)) + content


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) % 2**32


def _decompress(compressed: bytes) -> bytes:
    try:
        return zstandard.decompress(compressed)
    except zstandard.ZstdError as error:
        raise ValueError(f"A frame is damaged: {error}") from error


register_pickle_by_value(__name__)

"""Read and write token ID files in the Zstandard seekable format, with one frame per document.

    frame of document 0 | frame of document 1 | ... | document table | seek table

Each document frame stores token IDs as little-endian unsigned integers. Both tables are skippable frames, so
``zstd -d`` decompresses the file to a raw stream of IDs. The document table stores the ID width in bytes, followed by
a ``doc_id`` and a null flag per frame. The seek table stores each frame's compressed size, decompressed size and
checksum, followed by a footer with the frame count.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, flag and layouts of the Zstandard frame and seekable formats.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_SEEK_ENTRY = "<III"
_FOOTER = "<IBI"

_DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptFileError(OSError):
    """Raised when a token file is truncated or corrupted."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


class TokenFileWriter:
    """Appends documents to a stream, buffering only their table entries in memory."""

    def __init__(
        self, stream: pa.NativeFile, bytes_per_id: int, compression_level: int = 3
    ) -> None:
        self._stream = stream
        self._id_type = f"<u{bytes_per_id}"
        self._compressor = zstandard.ZstdCompressor(
            compression_level, write_checksum=True
        )
        self._documents = bytearray([bytes_per_id])
        self._entries = bytearray()

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        content = ids.astype(self._id_type).tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self._documents += np.array(
            (doc_id or 0, doc_id is None), _DOCUMENT_ENTRY
        ).tobytes()

    def finish(self) -> None:
        """Write the document table and the seek table."""
        self._write_frame(
            _pack_skippable_frame(
                _SKIPPABLE_MAGIC, self._compressor.compress(self._documents)
            ),
            b"",
        )
        n_frames = len(self._entries) // struct.calcsize(_SEEK_ENTRY)
        footer = struct.pack(_FOOTER, n_frames, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _SEEK_ENTRY, len(frame), len(content), _checksum(content)
        )


class TokenFileReader:
    """Provides random access to the documents in a token file. Only the document and seek tables are read on open.

    ``doc_ids``, ``lengths`` and ``starts`` hold each document's ID, token count and starting token offset.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._frame_bytes, decompressed_sizes, self._checksums = self._seek_table().T
        self._offsets = np.cumsum(self._frame_bytes) - self._frame_bytes
        doc_table = self._decompress(
            len(self._offsets) - 1, skip=struct.calcsize(_SKIPPABLE_HEADER)
        )
        documents = np.frombuffer(doc_table, _DOCUMENT_ENTRY, offset=1)
        self._id_type = f"<u{doc_table[0]}"
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.lengths = decompressed_sizes[:-1] // doc_table[0]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def ids(self, frame_index: int) -> np.ndarray:
        """Read the token IDs in one frame and verify its checksum and size."""
        content = self._decompress(frame_index)
        ids = np.frombuffer(content, self._id_type)
        if (
            _checksum(content) != self._checksums[frame_index]
            or len(ids) != self.lengths[frame_index]
        ):
            raise CorruptFileError(f"frame {frame_index} does not match the seek table")
        return ids

    def _decompress(self, frame_index: int, skip: int = 0) -> bytes:
        data = self._file.read_at(
            self._frame_bytes[frame_index] - skip, self._offsets[frame_index] + skip
        )
        try:
            return self._decompressor.decompress(data)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame_index}: {error}") from error

    def _seek_table(self) -> np.ndarray:
        footer_offset = self._file.size() - struct.calcsize(_FOOTER)
        if footer_offset < 0:
            raise CorruptFileError("the file is too short for a seek table")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._file.read_at(struct.calcsize(_FOOTER), footer_offset)
        )
        table_size = n_frames * struct.calcsize(_SEEK_ENTRY)
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        ) or not 0 < table_size <= footer_offset:
            raise CorruptFileError("the file does not end in a seek table")
        table_offset = footer_offset - table_size
        entries = (
            np.frombuffer(self._file.read_at(table_size, table_offset), "<u4")
            .reshape(n_frames, 3)
            .astype(np.int64)
        )
        if entries[:, 0].sum() + struct.calcsize(_SKIPPABLE_HEADER) != table_offset:
            raise CorruptFileError("the seek table does not add up to the file")
        return entries

"""A file format for token ids with random access to individual documents.

The file follows the Zstandard seekable format, so ``zstd -d`` decompresses it to raw token ids::

    one frame per document    token ids, as little-endian unsigned integers of 2 or 4 bytes
    a skippable frame         "TOK1", token id width, number of null doc ids, non-null doc ids
    the seek table            per frame: compressed size, raw size, low 32 bits of the raw XXH64
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from postpulse.llm.batches import sizes_to_offsets

# Magic numbers and flags for Zstandard skippable frames and the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_VERSION = b"TOK1"
_FRAME_HEADER = struct.Struct("<II")
_CATALOGUE_HEADER = struct.Struct("<4sII")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptShardError(ValueError):
    """Raised when a shard is truncated, malformed or fails checksum validation."""


class ShardWriter:
    """Writes a shard. Documents must be added in ascending id order, nulls first."""

    def __init__(self, file: BinaryIO, id_bytes: int) -> None:
        self._file, self._id_bytes = file, id_bytes
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._entries = bytearray()
        self.doc_ids = array("q")
        self.n_documents = self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        plain = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compress(plain), plain)
        if doc_id is not None:
            self.doc_ids.append(doc_id)
        self.n_documents += 1
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document catalogue and the seek table."""
        header = _CATALOGUE_HEADER.pack(
            _VERSION, self._id_bytes, self.n_documents - len(self.doc_ids)
        )
        catalogue = header + np.array(self.doc_ids, "<i8").tobytes()
        self._write_frame(
            _FRAME_HEADER.pack(_SKIPPABLE_MAGIC, len(catalogue)) + catalogue, b""
        )
        seek_table = self._entries + _FOOTER.pack(
            self.n_documents + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._file.write(
            _FRAME_HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write_frame(self, frame: bytes, plain: bytes) -> None:
        self._file.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(plain), _checksum(plain))


class ShardReader:
    """Loads a shard's seek table and catalogue, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        table_end = file.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(table_end, file.size()))
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise CorruptShardError("the file doesn't end in a seek table")
        seek_table = self._read(table_end - n_frames * _ENTRY.size, table_end)
        compressed_sizes, raw_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._offsets = sizes_to_offsets(compressed_sizes)

        catalogue = self._read(
            self._offsets[-2] + _FRAME_HEADER.size, self._offsets[-1]
        )
        version, self._id_bytes, self._unnamed = _CATALOGUE_HEADER.unpack_from(
            catalogue
        )
        if version != _VERSION:
            raise CorruptShardError("the file has no catalogue of documents")
        self._named = np.frombuffer(catalogue[_CATALOGUE_HEADER.size :], "<i8")
        nulls = pa.nulls(self._unnamed, pa.int64())
        self.doc_ids = pa.concat_arrays([nulls, pa.array(self._named)])
        self.token_counts = raw_sizes[:-1] // self._id_bytes

    def frames_of(self, doc_id: int) -> slice:
        """Return the slice of frames matching ``doc_id``, which may be empty."""
        bounds = (
            np.searchsorted(self._named, doc_id, side) for side in ("left", "right")
        )
        return slice(*(self._unnamed + int(bound) for bound in bounds))

    def read(self, frames: slice) -> list[np.ndarray]:
        """Fetch the token ids of consecutive frames in one read, verifying each checksum."""
        offsets = self._offsets[frames.start : frames.stop + 1]
        compressed = self._read(offsets[0], offsets[-1])
        bounds = (offsets - offsets[0]).tolist()
        try:
            decompressed = [
                self._decompress(compressed[start:end])
                for start, end in zip(bounds, bounds[1:])
            ]
        except zstandard.ZstdError as error:
            raise CorruptShardError("a frame can't be decompressed") from error
        if list(map(_checksum, decompressed)) != self._checksums[frames].tolist():
            raise CorruptShardError("a frame doesn't match its checksum")
        return [
            np.frombuffer(content, f"<u{self._id_bytes}") for content in decompressed
        ]

    def _read(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end <= self._file.size():
            raise CorruptShardError("the file is too short for its seek table")
        return self._file.read_at(int(end - start), int(start))


def _checksum(plain: bytes) -> int:
    return xxh64_intdigest(plain) & 0xFFFFFFFF

"""A block-based file format for token ids. Each block is transposed into separately compressed bit or byte planes.

The high bits of token ids vary far less than the low bits, so they compress better when stored separately.
All numbers are little-endian. A file contains, in order:

1. for each block of ``block_ids`` ids, one Zstandard frame per plane, least significant plane first;
2. one frame with the document table, as ``DOCUMENT_DTYPE`` records;
3. the chunk index: the 64-bit offset of every frame and of the index itself;
4. the trailer: the number of ids, the number of frames, the three ``Layout`` fields and ``MAGIC``.
"""

from __future__ import annotations

import io
import struct
from typing import BinaryIO, NamedTuple

import numpy as np
import zstandard

MAGIC = b"PLANES\x00\x01"
ID_TYPE = np.dtype("<u4")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_TRAILER_FORMAT = "<QQIBB8s"


class Layout(NamedTuple):
    """Block layout: ids per block, stored bits per id, and bits per plane (1 or 8)."""

    block_ids: int
    id_bits: int
    plane_bits: int

    @property
    def planes(self) -> int:
        return -(-self.id_bits // self.plane_bits)

    def split(self, ids: np.ndarray) -> list[np.ndarray]:
        if int(ids.max()) >> self.id_bits:
            raise ValueError(f"the id {ids.max()} does not fit in {self.id_bits} bits")
        byte_planes = np.ascontiguousarray(
            ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T[: -(-self.id_bits // 8)]
        )
        if self.plane_bits == 8:
            return list(byte_planes)
        return [
            np.packbits(byte_planes[bit // 8] & 1 << bit % 8, bitorder="little")
            for bit in range(self.id_bits)
        ]

    def join(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        byte_planes = np.zeros((-(-self.id_bits // 8), count), np.uint8)
        for bit, plane in zip(range(0, self.id_bits, self.plane_bits), planes):
            values = (
                plane
                if self.plane_bits == 8
                else np.unpackbits(plane, count=count, bitorder="little")
            )
            byte_planes[bit // 8] |= values * np.uint8(1 << bit % 8)
        return sum(
            row.astype(ID_TYPE) << 8 * byte for byte, row in enumerate(byte_planes)
        )


class PlaneWriter:
    """Append documents to a new file, buffering only the document table and the current partial block."""

    def __init__(self, file: BinaryIO, layout: Layout, compression_level: int = 1):
        self.file, self.layout = file, layout
        self.n_tokens = self.n_documents = 0
        self._compressor = zstandard.ZstdCompressor(
            compression_level, write_checksum=True
        )
        self._offsets = [0]
        self._documents = []
        self._waiting = np.empty(0, ID_TYPE)

    def _write_frame(self, data) -> None:
        self._offsets.append(
            self._offsets[-1] + self.file.write(self._compressor.compress(data))
        )

    def _write_blocks(self, min_ids: int) -> None:
        while len(self._waiting) >= min_ids:
            block, self._waiting = np.split(self._waiting, [self.layout.block_ids])
            for plane in self.layout.split(block):
                self._write_frame(plane)

    def append(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their concatenated token ids."""
        self._documents.append(documents.tobytes())
        self._waiting = np.concatenate([self._waiting, ids])
        self.n_documents += len(documents)
        self.n_tokens += len(ids)
        self._write_blocks(self.layout.block_ids)

    def finish(self) -> None:
        self._write_blocks(1)
        self._write_frame(b"".join(self._documents))
        self.file.write(np.array(self._offsets, "<u8").tobytes())
        self.file.write(
            struct.pack(
                _TRAILER_FORMAT,
                self.n_tokens,
                len(self._offsets) - 1,
                *self.layout,
                MAGIC,
            )
        )


class PlaneReader:
    """Read a file's ``documents`` table and any range of its ids, decompressing only the blocks in that range."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_start = file.seek(-struct.calcsize(_TRAILER_FORMAT), io.SEEK_END)
        self.n_tokens, n_frames, *layout, magic = struct.unpack(
            _TRAILER_FORMAT, file.read()
        )
        if magic != MAGIC:
            raise ValueError("this is not a complete token file")
        self.layout = Layout(*layout)
        file.seek(trailer_start - 8 * (n_frames + 1))
        self._offsets = np.frombuffer(file.read(8 * (n_frames + 1)), "<u8").tolist()
        self.documents = self._read_frame(n_frames - 1).view(DOCUMENT_DTYPE)

    def _read_frame(self, frame_idx: int) -> np.ndarray:
        self.file.seek(self._offsets[frame_idx])
        frame = self.file.read(self._offsets[frame_idx + 1] - self._offsets[frame_idx])
        return np.frombuffer(self._decompressor.decompress(frame), np.uint8)

    def _read_block(self, block_idx: int) -> np.ndarray:
        block_size = self.layout.block_ids
        n_planes = self.layout.planes
        frames = [
            self._read_frame(block_idx * n_planes + plane) for plane in range(n_planes)
        ]
        return self.layout.join(
            frames, min(block_size, self.n_tokens - block_idx * block_size)
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        first_block, offset = divmod(start, self.layout.block_ids)
        blocks = [
            self._read_block(block_idx)
            for block_idx in range(first_block, -(-end // self.layout.block_ids))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[
            offset : offset + end - start
        ]

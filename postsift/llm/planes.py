"""Byte-plane and bit-plane compression of token ids.

Adjacent ids have little in common, but their high bits are similar. Each block of ids is therefore
transposed into planes: the first holds the lowest byte (or bit) of every id, the second the next
lowest, and so on. Zstandard compresses each plane separately, with its own statistics. All-zero
planes above the block's largest id are omitted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

# Ids are returned as little-endian uint32, the format that training data loaders memory-map.
ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PlaneCodec:
    """Compresses blocks of ``block_ids`` ids as ``plane_bits``-bit planes at zstandard ``level``."""

    block_ids: int = 2**14
    plane_bits: int = 8
    level: int = 1

    def __post_init__(self):
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                f"block_ids must be positive, and plane_bits 1 or 8: {self}"
            )

    def compress(self, ids: np.ndarray) -> list[list[bytes]]:
        """Return each block's compressed planes, lowest first. Only the last block may be partial."""
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        blocks = (
            ids[start : start + self.block_ids]
            for start in range(0, len(ids), self.block_ids)
        )
        return [
            [compressor.compress(plane) for plane in self._planes(block)]
            for block in blocks
        ]

    def decompress(
        self, blocks: Sequence[Sequence[bytes]], start: int, stop: int
    ) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, reading only the blocks in that range.

        Raises ``zstandard.ZstdError`` if a corrupt plane fails its checksum.
        """
        decompressor = zstandard.ZstdDecompressor()
        first_block, offset = divmod(start, self.block_ids)
        selected_blocks = blocks[first_block : -(-stop // self.block_ids)]
        ids = np.zeros((len(selected_blocks), self.block_ids), ID_DTYPE)
        for block, planes in zip(ids, selected_blocks):
            for plane_idx, plane in enumerate(planes):
                values = np.frombuffer(decompressor.decompress(plane), np.uint8)
                if self.plane_bits == 1:
                    values = np.unpackbits(values)[: self.block_ids]
                block[: len(values)] |= (
                    values.astype(ID_DTYPE) << plane_idx * self.plane_bits
                )
        return ids.ravel()[offset : offset + stop - start]

    def _planes(self, block: np.ndarray) -> list[np.ndarray]:
        shifts = range(0, int(block.max()).bit_length(), self.plane_bits)
        planes = ((block >> shift).astype(np.uint8) for shift in shifts)
        return [
            np.packbits(plane & 1) if self.plane_bits == 1 else plane
            for plane in planes
        ]

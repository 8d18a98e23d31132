"""Bitmaps that know how many ones stand before any position."""

from __future__ import annotations

import numpy as np


class RankedBits:
    """Blocks of 64 bits and, for each, the number of ones in all blocks before it."""

    def __init__(self, blocks: np.ndarray, before: np.ndarray) -> None:
        self.blocks, self.before = blocks, before

    @classmethod
    def of(cls, ones: np.ndarray) -> RankedBits:
        """The bitmap of a boolean array of less than 2**32 entries."""
        packed = np.zeros(len(ones) // 64 * 8 + 8, dtype=np.uint8)
        packed[: (len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
        blocks = packed.view(np.uint64)
        before = np.zeros(len(blocks), dtype=np.uint32)
        np.cumsum(np.bitwise_count(blocks[:-1]), out=before[1:])
        return cls(blocks, before)

    def rank(self, ends: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        block = ends >> 6
        below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block].astype(np.int64) + np.bitwise_count(self.blocks[block] & below)

    def at(self, places: np.ndarray) -> np.ndarray:
        """Whether there is a one at each position."""
        return (self.blocks[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

"""Minimal perfect hashing of 128-bit keys using a cascade of bit arrays (Limasset et al., 2017).

Each key sets a bit in the first level where it has no collision. Its slot is that bit's rank (the number
of set bits before it). This uses about 3.3 bits per key, and the keys themselves are not stored.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwatch.llm.kernels.words import mix64

_BITS_PER_KEY_AND_LEVEL = 2


@dataclass(frozen=True, eq=False)
class PerfectHash:
    """Maps n distinct keys, each given as two 64-bit halves, to the slots 0 to n - 1."""

    level_widths: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys. The result is independent of key order."""
        levels = []
        while len(high):
            width = -(-len(high) * _BITS_PER_KEY_AND_LEVEL // 64) * 64
            positions = _slot_indices(high, low, len(levels), width)
            levels.append(np.bincount(positions, minlength=width) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.array([len(level) for level in levels], np.int64), bits.view("<u8")
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        unresolved = np.arange(len(high))
        offset = 0
        for level, width in enumerate(self.level_widths.tolist()):
            word, bit = np.divmod(
                offset + _slot_indices(high[unresolved], low[unresolved], level, width),
                64,
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.bits[word] & bit_mask != 0
            rank = self._set_before[word] + np.bitwise_count(
                self.bits[word] & (bit_mask - np.uint64(1))
            )
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
            offset = offset + width
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        counts = np.bitwise_count(self.bits).astype(np.int64)
        return np.cumsum(counts) - counts


def _slot_indices(
    high: np.ndarray, low: np.ndarray, level: int, width: int
) -> np.ndarray:
    hashes = mix64(high.view(np.uint64) + mix64(low.view(np.uint64) + np.uint64(level)))
    return (hashes % np.uint64(width)).astype(np.int64)

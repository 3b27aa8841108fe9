"""A minimal perfect hash: n known 64-bit keys get the positions 0 to n - 1 without a gap.

Keys are hashed into a row of bits somewhat longer than the number of keys.  A key that is alone at
its bit sets it; the others go on to a further, shorter row.  A key's position is the number of set
bits before its own.  That takes a few bits a key, and whole arrays are built and looked up at once.
"""

from __future__ import annotations

import numpy as np

from eventide.llm.words import mix


class PerfectHash:
    """``keys`` holds the key at every position, so that other keys are recognised."""

    def __init__(self, keys: np.ndarray, spare: float = 1.5):
        keys = np.unique(keys).astype(np.int64)
        self.levels, self.keys, rest, done = [], np.empty_like(keys), keys, 0
        while len(rest):
            size = -(-int(spare * len(rest) + 1) // 64) * 64
            place = self._place(rest, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            before = done + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            self.levels.append((size, bits, before))
            settled = alone[place]
            order = np.argsort(place[settled])
            self.keys[done:done + len(order)] = rest[settled][order]
            done, rest = done + len(order), rest[~settled]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(mix(keys.view(np.uint64)) + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each of ``keys``, -1 for keys that are not in the table."""
        keys = np.ascontiguousarray(keys, np.int64)
        found, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            place = self._place(keys[rest], level, size)
            word, bit = bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[rest[hit]] = (before[place >> 6] + lower)[hit]
            rest = rest[~hit]
        known = found >= 0
        found[known] = np.where(self.keys[found[known]] == keys[known], found[known], -1)
        return found

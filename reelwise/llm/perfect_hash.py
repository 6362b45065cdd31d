"""Minimal perfect hashing for 128-bit keys.

Follows Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Each level is a bit vector with a bit set wherever exactly one key hashes to it. Colliding keys are
rehashed at the next level. A key's slot is the rank of its bit (the number of set bits before it).
This takes about 3.3 bits per key, and the keys themselves are not stored.
"""

from typing import NamedTuple

import numpy as np

from reelwise.llm.arrays import RankedBits, mix64

_CELLS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """Maps ``n`` distinct keys, the rows of an ``n`` by 2 array of uint64, onto 0 to ``n - 1``."""

    level_sizes: list[int]
    marks: RankedBits

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = _CELLS_PER_KEY * len(keys)
            cells = _hash_to_cells(keys, len(levels), size)
            levels.append(np.bincount(cells, minlength=size) == 1)
            keys = keys[~levels[-1][cells]]
        bit_vector = RankedBits.pack(np.concatenate([np.empty(0, bool), *levels]))
        return cls([len(level) for level in levels], bit_vector)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the build set maps to -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            if not len(pending):
                break
            cells = level_offset + _hash_to_cells(keys[pending], level, size)
            is_set = self.marks.get(cells)
            slots[pending[is_set]] = self.marks.rank(cells[is_set])
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(np.int64)

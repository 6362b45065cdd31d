"""An FM-index over one shard of text, using word ids as symbols.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000).
"""

import numpy as np

from reelwise.llm.arrays import RankedBits
from reelwise.llm.suffix_sorting import suffix_ranks


class WaveletTree:
    """Supports rank queries over a symbol sequence, stored as one bit vector per tree level.

    Each level stably partitions the symbols by one bit, least significant first, so they are sorted
    after the last level. Descending from a position along the path of symbol ``c`` therefore gives
    the number of smaller symbols plus the occurrences of ``c`` before that position.
    """

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self._levels = []
        for bit in range(bits):
            is_one = symbols & (1 << bit) != 0
            zeros = symbols.compress(~is_one)
            ones = symbols.compress(is_one)
            self._levels.append((RankedBits.pack(is_one), len(zeros)))
            symbols = np.concatenate([zeros, ones])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping of each position, for the given symbol or the one stored there."""
        for bit, (level, num_zeros) in enumerate(self._levels):
            is_one = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ones_before = level.rank(positions)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """Finds phrases in a sequence of positive symbols without storing it or its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        bits = max(1, int(text.max()).bit_length())
        prefix_length = 63 // bits
        keys = np.zeros(len(text), np.int64)
        for offset in range(prefix_length):
            keys <<= bits
            keys[: len(text[offset:])] |= text[offset:]
        ranks = suffix_ranks(keys, prefix_length)

        bwt = np.empty_like(text)
        bwt[ranks] = np.roll(text, 1)
        self._tree = WaveletTree(bwt, bits)
        self._size, self._largest = len(text), text.max()

        is_sampled = np.zeros(len(text), bool)
        is_sampled[ranks[::sample_interval]] = True
        self._sampled = RankedBits.pack(is_sampled)
        self._samples = np.argsort(ranks[::sample_interval]) * sample_interval

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each phrase in ``symbols``, by backward search."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        pending, match_length = np.flatnonzero(lengths), 0
        while len(pending):
            match_length += 1
            symbol = symbols[starts[pending] + lengths[pending] - match_length]
            bounds = np.stack([low[pending], high[pending]]) * (symbol <= self._largest)
            low[pending], high[pending] = self._tree.descend(bounds, symbol)
            pending = pending[
                (low[pending] < high[pending]) & (lengths[pending] > match_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by stepping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._tree.descend(rows[~is_sampled])
            steps += 1
        return positions

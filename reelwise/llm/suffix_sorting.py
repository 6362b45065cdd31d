"""Suffix sorting for a single shard of text.

``SuffixSorter`` follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
"""

from collections.abc import Iterator

import numpy as np

from reelwise.llm.arrays import is_run_start

# A difference cover: every residue modulo the period is the difference of two of its members.
PERIOD = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)

_SAMPLES_PER_BUCKET = 32


def suffix_ranks(keys: np.ndarray, prefix_length: int) -> np.ndarray:
    """Compute the rank of every suffix by prefix doubling.

    ``keys[i]`` is the sort key of suffix ``i`` up to the start of suffix ``i + prefix_length``.
    """
    size = len(keys)
    ranks = np.empty(size, np.int64)
    positions = np.arange(size)
    tied = np.argsort(keys)
    keys = keys[tied]
    while len(tied):
        ranks[tied], is_tied = _find_tie_groups(keys, positions)
        tied = tied[is_tied]
        positions = positions[is_tied]
        next_starts = tied + prefix_length
        # If two tied suffixes both reach the end of the input, the shorter one sorts first.
        secondary_keys = np.where(
            next_starts < size,
            size + ranks.take(next_starts, mode="clip"),
            size - 1 - tied,
        )
        keys = ranks[tied] * 2 * size + secondary_keys
        order = np.argsort(keys)
        tied = tied[order]
        keys = keys[order]
        prefix_length = 2 * prefix_length
    return ranks


class SuffixSorter:
    """Sorts suffixes of ``data``, reading at most ``PERIOD`` bytes of each.

    Only suffixes that start on the difference cover, about one in seven, are ranked up front. Any
    two suffixes land on the cover at a common shift below one period, where those ranks break ties.
    """

    def __init__(self, data: bytes) -> None:
        self._heads = np.ndarray(
            len(data), f"S{PERIOD}", data + bytes(PERIOD), strides=(1,)
        )
        residues = np.arange(PERIOD)
        reaches_cover = np.isin((residues[:, None] + residues) % PERIOD, COVER)
        self._shift = (reaches_cover[:, None] & reaches_cover).argmax(axis=2)
        self._place_in_cover = np.searchsorted(COVER, residues)

        sample = (np.arange(0, len(data) + PERIOD, PERIOD)[:, None] + COVER).ravel()
        valid_starts = sample[sample < len(data)]
        ranks = suffix_ranks(self._heads[valid_starts], len(COVER))
        self._sample_ranks = np.concatenate(
            [ranks, -1 - np.arange(len(sample) - len(valid_starts))]
        )

    def buckets(self, starts: np.ndarray, size: int = 1 << 15) -> Iterator[np.ndarray]:
        """Yield the suffix array of the suffixes at ``starts``, in buckets of about ``size``."""
        n_buckets = len(starts) // size + 1
        n_samples = min(len(starts), n_buckets * _SAMPLES_PER_BUCKET)
        sample = self.sort(
            np.random.default_rng(0).choice(starts, n_samples, replace=False)
        )
        splitters = sample[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
        bucket_ids = np.empty(len(starts), np.min_scalar_type(n_buckets))
        for offset in range(0, len(starts), size):
            bucket_ids[offset : offset + size] = self._bucket_of(
                starts[offset : offset + size], splitters
            )
        for bucket_id in range(len(splitters) + 1):
            yield self.sort(starts[bucket_ids == bucket_id])

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all tie groups at once by cover rank."""
        prefixes = self._heads[starts]
        order = np.argsort(prefixes)
        starts, keys, positions = starts[order], prefixes[order], np.arange(len(starts))
        rng = np.random.default_rng(0)
        while len(positions):
            groups, is_tied = _find_tie_groups(keys, positions)
            groups = groups[is_tied]
            positions = positions[is_tied]
            group_starts = np.flatnonzero(is_run_start(groups))
            group_sizes = np.diff(group_starts, append=len(positions))
            tied = starts[positions]
            pivots = np.repeat(
                tied[group_starts + rng.integers(group_sizes)], group_sizes
            )
            keys = 3 * groups + np.sign(self._compare_tied(tied, pivots))
            order = np.argsort(keys)
            starts[positions], keys = tied[order], keys[order]
        return starts

    def _bucket_of(self, starts: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each suffix's bucket id: the number of sorted ``splitters`` that precede it."""
        prefixes = self._heads[starts]
        bounds = self._heads[splitters]
        low = np.searchsorted(bounds, prefixes, "left")
        high = np.searchsorted(bounds, prefixes, "right")
        while len(tied := np.flatnonzero(low < high)):
            middle = (low[tied] + high[tied]) // 2
            is_after = self._compare_tied(starts[tied], splitters[middle]) > 0
            low[tied[is_after]], high[tied[~is_after]] = (
                middle[is_after] + 1,
                middle[~is_after],
            )
        return low

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first ``PERIOD`` bytes match; negative where ``left`` is smaller."""
        shift = self._shift[left % PERIOD, right % PERIOD]
        return self._sample_rank(left + shift) - self._sample_rank(right + shift)

    def _sample_rank(self, starts: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(starts, PERIOD)
        return self._sample_ranks[periods * len(COVER) + self._place_in_cover[residues]]


def _find_tie_groups(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's first position and whether it is tied. Both inputs must be sorted."""
    is_first = is_run_start(keys)
    return np.maximum.accumulate(positions * is_first), ~(
        is_first & np.roll(is_first, -1)
    )

"""Split texts into fragments by minimizer so that identical windows share a grouping key.

A window's anchor (its minimizer) is the minimum hash over its substrings of a fixed, shorter
length, so identical windows have the same anchor. Adjacent windows usually do too. A fragment is
the span covered by a run of windows with the same anchor. Each window belongs to exactly one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelwise.llm.arrays import mix64, is_run_start, find_segment_indices

# Small enough to fit in the CPU cache. Also caps the fragment size.
_WINDOWS_PER_BLOCK = 1 << 15


class Fragments(NamedTuple):
    """Per-fragment arrays. ``recurs`` flags anchors repeated nearby, even in the same fragment."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def split_into_fragments(
    data: bytes, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Fragments:
    """Split the texts delimited by ``offsets`` into fragments, given window and anchor sizes."""
    empty = Fragments(*(np.empty(0, dtype) for dtype in (int, int, np.int64, bool)))
    blocks = _iter_fragment_blocks(
        np.frombuffer(data, np.uint8), offsets, window_size, anchor_size
    )
    return Fragments(*map(np.concatenate, zip(empty, *blocks, strict=True)))


def _iter_fragment_blocks(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[Fragments]:
    num_candidates = window_size - anchor_size + 1
    # A run also ends where windows start or stop crossing a text boundary.
    boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    for block_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BLOCK):
        hashes = _substring_hashes(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + window_size - 1],
            anchor_size,
        )
        anchors = _sliding_reduce(np.minimum, hashes, num_candidates)
        is_start = is_run_start(anchors)
        low, high = np.searchsorted(
            boundaries, [block_start, block_start + len(anchors)]
        )
        is_start[boundaries[low:high] - block_start] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(anchors)) + window_size - 1
        in_bounds = (
            block_start + starts + sizes
            <= offsets[find_segment_indices(offsets, block_start + starts) + 1]
        )
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]

        is_anchor = hashes == _sliding_reduce(
            np.maximum, np.pad(anchors, num_candidates - 1), num_candidates
        )
        sorted_anchors = np.sort(hashes[is_anchor])
        run_anchors = anchors[starts]
        recurs = (
            np.searchsorted(sorted_anchors, run_anchors, "right")
            - np.searchsorted(sorted_anchors, run_anchors)
            > 1
        )
        yield Fragments(
            block_start + starts, sizes, mix64(run_anchors).view(np.int64), recurs
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left >> 29
        combined ^= left
        combined *= 0x9E3779B97F4A7C15
        combined += right
        return combined

    return _sliding_reduce(
        combine_hashes, mix64(np.arange(1, 257, dtype=np.uint64)).take(data), length
    )


def _sliding_reduce(combine, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining halves that may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values

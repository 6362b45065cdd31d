"""Plan sequence packing from a length histogram.

Implements the histogram packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Runtime and plan size depend on the window, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout of ordered (``length``, ``copies``) pairs, shared by ``repeats`` sequences."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(
    histogram: np.ndarray, depth: int = 3, classes: int = 256
) -> list[PackingPattern]:
    """Return packing patterns that cover every piece. ``histogram[n]`` is the number of pieces with
    ``n`` tokens, up to the window size.

    Lengths are rounded up into at most ``classes`` buckets. Non-negative least squares finds how
    often to repeat each combination of up to ``depth`` buckets that fills the window. The counts
    are rounded, and any remaining pieces are packed greedily by their exact lengths.
    """
    window = len(histogram) - 1
    bucket_width = -(-window // classes)
    capacity = window // bucket_width
    bucket_counts = (
        histogram[1 : capacity * bucket_width + 1]
        .reshape(capacity, bucket_width)
        .sum(axis=1)
    )
    combinations = np.array(list(iter_integer_partitions(capacity, depth, capacity)))
    repeats = np.rint(solve_repeats(combinations, bucket_counts)).astype(np.int64)

    remaining, patterns = histogram.tolist(), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        sizes = [size * bucket_width for size in combinations[index].tolist() if size]
        length_ranges = [range(size, size - bucket_width, -1) for size in sizes]
        patterns += _allocate_pieces(remaining, length_ranges, int(repeats[index]))
    return _pack_greedily(remaining, patterns)


def iter_integer_partitions(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing ``depth``-tuples of 0 to ``max_part`` that sum to ``total``."""
    if depth == 1:
        yield (total,)
        return
    for first in range(-(-total // depth), min(total, max_part) + 1):
        for rest in iter_integer_partitions(total - first, depth - 1, first):
            yield (first, *rest)


def solve_repeats(combinations: np.ndarray, bucket_counts: np.ndarray) -> np.ndarray:
    """Solve for non-negative repeats that best fit ``bucket_counts[b - 1]`` for each bucket ``b``.

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are
    buckets, so the rounding error is small. Bucket 0 represents an empty slot.
    """
    scale = max(bucket_counts.max(), 1)
    target = bucket_counts / scale
    selected = np.empty(0, int)
    weights = np.empty(0)
    matrix = np.empty((0, len(bucket_counts)))
    for _ in range(10 * len(bucket_counts)):
        gains = np.concatenate([[0], target - weights @ matrix])[combinations.T].sum(
            axis=0
        )
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] < 1e-8:
            break
        selected = np.append(selected, best)
        weights = np.append(weights, 0)
        matrix = np.vstack(
            [
                matrix,
                np.bincount(combinations[best], minlength=len(bucket_counts) + 1)[1:],
            ]
        )
        while (
            solution := np.linalg.solve(matrix @ matrix.T, matrix @ target)
        ).min() < 0:
            # Step towards the unconstrained solution until a weight reaches zero, then drop it.
            negative_indices = np.flatnonzero(solution < 0)
            step_sizes = weights[negative_indices] / (
                weights[negative_indices] - solution[negative_indices]
            )
            weights = np.maximum(weights + step_sizes.min() * (solution - weights), 0)
            keep_mask = (
                np.arange(len(selected)) != negative_indices[step_sizes.argmin()]
            )
            selected = selected[keep_mask]
            weights = weights[keep_mask]
            matrix = matrix[keep_mask]
        weights = solution
    repeats = np.zeros(len(combinations))
    repeats[selected] = weights * scale
    return repeats


def _allocate_pieces(
    remaining: list[int], length_ranges: list[range], repeats: int
) -> Iterator[PackingPattern]:
    """Allocate one piece per length range up to ``repeats`` times, decrementing ``remaining``."""
    while repeats:
        copies: dict[int, int] = {}
        for lengths in length_ranges:
            length = next((n for n in lengths if remaining[n] > copies.get(n, 0)), None)
            if length is None:
                return
            copies[length] = copies.get(length, 0) + 1
        n_sequences = min(
            repeats, *(remaining[length] // count for length, count in copies.items())
        )
        for length, count in copies.items():
            remaining[length] -= n_sequences * count
        repeats -= n_sequences
        yield PackingPattern(tuple(copies.items()), n_sequences)


def _pack_greedily(
    remaining: list[int], patterns: list[PackingPattern]
) -> list[PackingPattern]:
    """Pack the remaining pieces using best-fit decreasing."""
    window = len(remaining) - 1

    def get_free_space(pattern: PackingPattern) -> int:
        return window - sum(length * copies for length, copies in pattern.contents)

    patterns = sorted(patterns, key=get_free_space)
    for length in range(window, 0, -1):
        count = remaining[length]
        while count:
            index = bisect_left(patterns, length, key=get_free_space)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern((), count)
            )
            copies = min(get_free_space(best_fit) // length, count)
            n_sequences = min(best_fit.repeats, count // copies)
            insort(
                patterns,
                PackingPattern((*best_fit.contents, (length, copies)), n_sequences),
                key=get_free_space,
            )
            if best_fit.contents and n_sequences < best_fit.repeats:
                insort(
                    patterns,
                    PackingPattern(best_fit.contents, best_fit.repeats - n_sequences),
                    key=get_free_space,
                )
            count -= n_sequences * copies
    return patterns

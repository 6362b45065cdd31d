"""Shingle sets and their HyperMinHash sketches.

See Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). The top bits of a shingle's hash
select a bucket. Each bucket's register stores its minimum hash as a 16-bit floating-point number:
the leading-zero count and the bits that follow the first set bit.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelwise.llm.arrays import mix64, is_run_start
from reelwise.llm.batches import WHITE_SPACE, split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER = np.dtype("<u2")

# Number of hash bits that a double can represent exactly.
_VALUE_BITS = 53
# Register collision probability for unrelated sets of equal size, times 2 ** MANTISSA_BITS.
_COLLISION_RATE = 0.16992


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(texts, WHITE_SPACE)
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )
    # Zero-pad each text so that short texts still form a full shingle.
    padding = shingle_words - 1
    padded = np.insert(
        vocab_hashes[words.ids], np.repeat(words.offsets[1:], padding), 0
    )
    hashes = np.zeros(max(0, len(padded) - padding), np.uint64)
    for offset in range(shingle_words):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])

    sets = []
    for row, (first, last) in enumerate(pairwise(words.offsets.tolist())):
        start = first + row * padding
        count = max(last - first - padding, min(last - first, 1))
        sorted_hashes = np.sort(hashes[start : start + count])
        sets.append(sorted_hashes[is_run_start(sorted_hashes)])
    return sets


def is_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    """Return whether the Jaccard similarity of two sets is at least ``min_percent`` percent."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * intersection_size >= min_percent * (
        len(left) + len(right) - intersection_size
    )


def compute_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of registers per set. An empty set produces all zeros."""
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    slots = np.repeat(np.arange(len(sets)) * BUCKETS, sizes) + buckets
    min_indices = np.flatnonzero(is_run_start(slots))
    values = hashes[min_indices] << BUCKET_BITS >> (64 - _VALUE_BITS)
    fractions, bit_lengths = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int64)

    registers = np.zeros(len(sets) * BUCKETS, REGISTER)
    registers[slots[min_indices]] = (
        _VALUE_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return _densify(registers, np.repeat(sizes > 0, BUCKETS)).reshape(-1, BUCKETS)


def estimate_similarity(
    equal_registers: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from the count of equal registers, correcting for collisions."""
    balance = (
        4.0
        * left_sizes
        * right_sizes
        / np.square(left_sizes + right_sizes, dtype=float)
    )
    collision_prob = _COLLISION_RATE * balance / (1 << MANTISSA_BITS)
    return (equal_registers / BUCKETS - collision_prob) / (1 - collision_prob)


def _densify(registers: np.ndarray, has_shingles: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe sequence.

    Without this, small sets would match in every LSH band that is empty in both.
    """
    probes = np.argsort(
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, -1)
    )
    densified = registers.copy()
    empty = np.flatnonzero((registers == 0) & has_shingles)
    for offsets in probes.T - np.arange(BUCKETS):
        if not len(empty):
            break
        densified[empty] = probed_values = registers[
            empty + offsets[empty & (BUCKETS - 1)]
        ]
        empty = empty[probed_values == 0]
    return densified

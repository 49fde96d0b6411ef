"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The top bits of a shingle's hash select a bucket. Each bucket's register encodes its minimum hash as a small
floating-point number: five bits for the leading-zero count and ten for the mantissa. Empty buckets are densified
by copying another bucket's register, so that LSH banding also works on short texts. The sixteenth bit flags these.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from formsift.functions.scrambling import GOLDEN_GAMMA, mix
from formsift.llm.arrays import enumerate_lists, sizes_to_offsets, is_run_start
from formsift.llm.hashing import word_hashes

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_ZEROS = 31
DENSIFIED_FLAG = 1 << 15

# An empty bucket (column) copies the non-empty bucket (row) with the lowest entry, whose low bits hold the row index.
_DENSIFICATION_PRIORITIES = (
    mix(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    .astype(np.uint32)
    .reshape(BUCKETS, BUCKETS)
)
_DENSIFICATION_PRIORITIES = (
    _DENSIFICATION_PRIORITIES << BUCKET_BITS
    | np.arange(BUCKETS, dtype=np.uint32)[:, None]
)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles of ``width`` lowercased words, with per-text offsets.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words, word_offsets = word_hashes(texts)
    n_words = np.diff(word_offsets)
    n_shingles = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    text_indices, positions = enumerate_lists(n_shingles)
    padded = np.insert(words, np.repeat(word_offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    hashes = mix(
        rolling_hashes[word_offsets[text_indices] + text_indices * width + positions]
    )
    for start, end in pairwise(sizes_to_offsets(n_shingles).tolist()):
        hashes[start:end].sort()
    is_distinct = is_run_start(hashes) | (positions == 0)
    return hashes[is_distinct], sizes_to_offsets(
        np.bincount(text_indices[is_distinct], minlength=len(n_shingles))
    )


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of 16-bit registers for each set returned by ``shingle_sets``."""
    set_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    register_indices = set_indices * BUCKETS + (hashes >> 64 - BUCKET_BITS).view(
        np.int64
    )
    is_bucket_min = is_run_start(register_indices)
    fractions, exponents = np.frexp(
        ((hashes[is_bucket_min] << BUCKET_BITS >> 11) | 1) / 2.0**53
    )
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full((len(offsets) - 1, BUCKETS), DENSIFIED_FLAG, "<u2")
    registers.ravel()[register_indices[is_bucket_min]] = (
        np.minimum(-exponents, MAX_ZEROS) << MANTISSA_BITS | mantissas
    )

    is_empty = registers == DENSIFIED_FLAG
    for row in np.flatnonzero(is_empty.any(axis=1) & ~is_empty.all(axis=1)):
        source_buckets = (
            _DENSIFICATION_PRIORITIES[~is_empty[row]].min(axis=0)[is_empty[row]]
            % BUCKETS
        )
        registers[row, is_empty[row]] |= registers[row, source_buckets]
    return registers


def _collision_curve(loads: np.ndarray) -> np.ndarray:
    """Compute the factor of the register collision probability that depends on both sets' shingles per bucket."""
    scaled = loads[:, None] * 0.5 ** np.arange(1, MAX_ZEROS + 2)
    return (scaled * (np.exp(-scaled) - np.exp(-2 * scaled))).sum(axis=1)


_LOADS = np.geomspace(1 / BUCKETS, 1 << 24, 257)
_COLLISION_CURVE = _collision_curve(_LOADS)


def expected_collisions(size: int | np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes."""
    total = np.add(size, other_sizes, dtype=np.float64)
    curve = np.interp(total / BUCKETS, _LOADS, _COLLISION_CURVE)
    return (
        2.0 ** (BUCKET_BITS - MANTISSA_BITS)
        * (size / total)
        * (other_sizes / total)
        * curve
    )


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to several others, corrected for collisions. All sets must be non-empty."""
    is_filled = registers < DENSIFIED_FLAG
    n_matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    n_occupied = np.count_nonzero(
        (other_registers < DENSIFIED_FLAG) | is_filled, axis=1
    )
    return (n_matches - expected_collisions(size, other_sizes)) / n_occupied

"""Split texts into overlapping segments so that identical windows always fall in segments with the same seed.

A window is a fixed-length substring. Its seed is its minimizer, the smallest hash of the shorter substrings
inside it, and so depends only on its bytes. A segment is a run of consecutive windows that share a seed.
"""

from typing import NamedTuple

import numpy as np

from formsift.llm.arrays import split_ranges, is_run_start
from formsift.llm.hashing import window_hashes

# Only highly repetitive text has longer runs than this. They are split to keep segments small.
MAX_WINDOWS = 255


class Segments(NamedTuple):
    """Per-segment arrays: text index, range of window start offsets, seed, and whether the seed recurs nearby."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    seeds: np.ndarray
    recurs: np.ndarray


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = reducer(values[:-step], values[step:])
        span = span + step
    return values


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_length: int, seed_length: int
) -> Segments:
    """Split texts so that each window is in exactly one segment. All texts must be at least ``window_length`` bytes."""
    hashes = window_hashes(data, seed_length)
    hashes_per_window = window_length - seed_length + 1
    seeds = _sliding_reduce(np.minimum, hashes, hashes_per_window)
    is_boundary = is_run_start(seeds)
    is_boundary[offsets[:-1]] = True
    starts = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(seeds)), offsets[text_indices + 1] - window_length + 1
    )
    run_indices, starts, ends = split_ranges(starts, ends, MAX_WINDOWS)

    # Two windows in a segment can only be equal if its seed is selected as the minimizer at two successive positions.
    minimizers = hashes[
        hashes
        == _sliding_reduce(
            np.maximum, np.pad(seeds, hashes_per_window - 1), hashes_per_window
        )
    ]
    recurs = np.isin(seeds[starts], minimizers[~is_run_start(minimizers)])
    return Segments(
        text_indices[run_indices], starts, ends, seeds[starts].view(np.int64), recurs
    )

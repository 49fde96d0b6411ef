"""Per-shard suffix array construction using the difference cover (DC3) algorithm of Kärkkäinen and Sanders (2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from formsift.llm.arrays import expand_ranges, is_run_start


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative keys. Several times faster than ``np.argsort`` when a key and its index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def _dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based dense ranks of the keys and the indices that sort them."""
    order = _argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start(keys[order]))
    return ranks, order


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of a sequence of positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    base = int(symbols.max()) + 1
    padded = np.append(symbols, [0, 0, 0])
    pairs = padded[:-1] * base + padded[1:]
    if base**2 * max(base, size + 1) >> 63:
        pairs, _ = _dense_ranks(pairs)

    # Sort the triples at positions 1 and 2 modulo 3. If there are ties, recurse on the sequence of their ranks.
    # The first half of that sequence ends in a padded triple, which acts as a sentinel and stops comparisons there.
    sample = np.append(np.arange(1, size + 1, 3), np.arange(2, size, 3))
    triple_ranks, order = _dense_ranks(pairs[sample] * base + padded[sample + 2])
    sample = sample[
        order if triple_ranks[order[-1]] == len(sample) else suffix_array(triple_ranks)
    ]
    sample = sample[sample < size]
    ranks = np.zeros(size + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Merge in the non-sample suffixes. For any two suffixes, a shift of one or two symbols puts both in the sample.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return padded[starts] * (size + 1) + ranks[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * (size + 1) + ranks[starts + 2]

    non_sample = _argsort(one_symbol_key(np.arange(0, size, 3))) * 3
    is_mod1 = sample % 3 == 1
    insert_indices = np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample)
    )
    insert_indices += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample)
    )
    return np.insert(sample, insert_indices, non_sample)


def first_occurrences(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted positions where each distinct substring of ``length`` bytes first occurs in the texts.

    Every text must be at least ``length`` bytes long. Substrings never cross text boundaries.
    """
    text_indices = np.arange(len(offsets) - 1)
    separated = np.insert(data.astype(np.int64) + 1, offsets[1:], 257 + text_indices)
    positions = np.full(len(separated), -1)
    starts = offsets[:-1]
    ends = offsets[1:] - length + 1
    positions[expand_ranges(starts + text_indices, ends + text_indices)] = (
        expand_ranges(starts, ends)
    )
    positions = positions[suffix_array(separated)]
    positions = positions[positions >= 0]

    # Suffixes that share a prefix are now adjacent.
    prefixes = sliding_window_view(data, length)[positions].view(f"S{length}").ravel()
    return np.sort(
        np.minimum.reduceat(positions, np.flatnonzero(is_run_start(prefixes)))
    )

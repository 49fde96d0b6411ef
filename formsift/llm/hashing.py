"""Vectorized 64-bit hashing of words and byte windows for batches of text within a task."""

import numpy as np
import pyarrow as pa

from formsift.functions.scrambling import GOLDEN_GAMMA, mix
from formsift.llm.arrays import byte_view, sizes_to_offsets, slice_by_size, split_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` bytes."""
    chunk_size = min(width, 8)
    chunk_hashes = mix(_uint64_windows(data) & _LOW_BYTE_MASKS[chunk_size])
    hashes = np.zeros(max(len(data) - width + 1, 0), np.uint64)
    for shift in (*range(0, width - chunk_size, chunk_size), width - chunk_size):
        hashes *= GOLDEN_GAMMA
        hashes += chunk_hashes[shift : shift + len(hashes)]
    return hashes


def is_space(characters: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace: space, or tab through carriage return."""
    return (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))


def word_hashes(
    texts: pa.Array | pa.ChunkedArray, lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and their per-text offsets. ``lower`` lowercases ASCII letters before hashing."""
    data, offsets = byte_view(texts)
    if lower:
        data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    windows = _uint64_windows(data)
    hashes = np.empty(len(starts), np.uint64)
    for word_slice in slice_by_size(ends - starts):
        word_indices, chunk_starts, chunk_ends = split_ranges(
            starts[word_slice], ends[word_slice], 8
        )
        prefix_lengths = (chunk_ends - starts[word_slice][word_indices]).view(np.uint64)
        chunk_hashes = mix(
            (windows[chunk_starts] & _LOW_BYTE_MASKS[chunk_ends - chunk_starts])
            + prefix_lengths * GOLDEN_GAMMA
        )
        last_chunks = (
            sizes_to_offsets(ends[word_slice] - starts[word_slice] + 7 >> 3)[1:] - 1
        )
        hashes[word_slice] = np.diff(
            np.cumsum(chunk_hashes)[last_chunks], prepend=np.uint64(0)
        )
    return hashes, np.searchsorted(starts, offsets)

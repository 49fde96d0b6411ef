"""Lists of varying length inside a task, held as flat values and the offsets at which each list starts and ends."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# How much text a task works on at a time. Working arrays take a few dozen times as much.
BATCH_BYTES = 1 << 18


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of lists of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value in lists of these sizes, the number of its list and its place in it."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions in some ranges, one range after the other."""
    sizes = ends - starts
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges into parts of at most ``limit``: each part's range, start and end. Empty ranges have no parts."""
    owners, places = enumerate_lists(np.maximum(ends - starts + limit - 1, 0) // limit)
    part_starts = starts[owners] + places * limit
    return owners, part_starts, np.minimum(part_starts + limit, ends[owners])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def slice_by_size(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Slices of consecutive items that stay within ``limit``, not counting their last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column. A null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column that holds the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes in the column ``text``."""
    for batch in batches:
        for rows in slice_by_size(np.diff(byte_view(batch["text"])[1]), limit):
            yield batch[rows]
        # A worker serves many tasks, and Arrow would hold on to the most that any of them has needed.
        pa.default_memory_pool().release_unused()


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Lists of counts as a binary column, in seven bits per byte. The eighth bit marks a count's first byte."""
    sizes = np.ones(len(counts), np.int64)
    for bits in range(7, int(counts.max(initial=0)).bit_length(), 7):
        sizes += counts >= 1 << bits
    owners, places = enumerate_lists(sizes)
    digits = (counts[owners] >> 7 * places).astype(np.uint8) & 127
    firsts = sizes_to_offsets(sizes)
    digits[firsts[:-1]] |= 128
    return to_binary_array(digits, firsts[offsets])


def unpack_counts(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """All counts in a column that ``pack_counts`` made."""
    digits, _ = byte_view(packed)
    is_first = digits > 127
    counts = (digits[is_first] & 127).astype(np.int64)
    later = np.flatnonzero(~is_first)
    owners = later - np.arange(len(later)) - 1
    _, places = enumerate_lists(np.diff(run_offsets(owners)))
    np.add.at(counts, owners, digits[later].astype(np.int64) << 7 * (places + 1))
    return counts

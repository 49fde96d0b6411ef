"""Conversions between Arrow batches and NumPy matrices, for use inside tasks."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Rows are made dense only this many at a time, so that the matrix stays in the processor's cache.
CHUNK_ROWS = 512

# A dense product is the faster one for a column that at least one row in this many lists.
_DENSE_SHARE = 64

# The entries of the other columns are multiplied this many at a time.
_SCATTER_CHUNK_ROWS = 256


def iter_chunks(rows: Rows, size: int = CHUNK_ROWS) -> Iterator[Rows]:
    """Consecutive slices of ``size`` rows, without copying."""
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def to_coo_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, column and value of every listed entry of some sparse vectors. A gap is NaN."""
    indices, values = vectors.flatten()
    rows = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
    return (
        rows,
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(zero_copy_only=False),
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n_rows + 1) * width, pa.int32()), matrix.ravel()
    )


def to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Arrays of one length as rows, with zeros for an empty one."""
    matrix = np.zeros((len(arrays), width))
    matrix[arrays.value_lengths().to_numpy() > 0] = (
        arrays.flatten().to_numpy().reshape(-1, width)
    )
    return matrix


def pack_arrays(arrays: Mapping[str, np.ndarray]) -> pa.Buffer:
    """Named arrays of any lengths as one compressed value."""
    packed = pa.record_batch(
        {name: to_list_array(array.reshape(1, -1)) for name, array in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, packed.schema, options=options) as stream:
        stream.write_batch(packed)
    return sink.getvalue()


def unpack_arrays(source: pa.Buffer | pa.NativeFile) -> dict[str, np.ndarray]:
    """What ``pack_arrays`` was given, each array flat."""
    packed = pa.ipc.open_stream(
        source, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {
        name: packed[name].flatten().to_numpy(zero_copy_only=False)
        for name in packed.column_names
    }


class SparseMatrix(NamedTuple):
    """The row, column and value of each listed entry, in order of rows. Products cost nothing for the others."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The product with a dense matrix. Not even a row's last digits depend on the other rows."""
        product = np.zeros((self.n_rows, matrix.shape[1]))
        sizes = np.bincount(self.rows, minlength=self.n_rows)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            entries = starts[sizes == size, None] + np.arange(size)
            product[sizes == size] = (
                self.values[entries][:, None] @ matrix[self.columns[entries]]
            )[:, 0]
        return product

    def add_transposed_times(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Add the product of the transpose with a dense matrix to ``total``."""
        order = np.argsort(self.columns, kind="stable")
        listed, numbers = np.unique(self.columns[order], return_inverse=True)
        total[listed] += SparseMatrix(
            len(listed), numbers, self.rows[order], self.values[order]
        ).times(matrix)

    def for_sums(self) -> "SplitMatrix":
        """A form with faster products, in which a row's last digits may depend on the other rows."""
        is_common = np.bincount(self.columns) * _DENSE_SHARE >= max(1, self.n_rows)
        common = np.flatnonzero(is_common)
        in_dense = is_common[self.columns]
        cells = self.rows * len(common) + (np.cumsum(is_common) - 1)[self.columns]
        dense = np.bincount(
            cells[in_dense], self.values[in_dense], self.n_rows * len(common)
        )
        rare = np.flatnonzero(~in_dense)
        return SplitMatrix(
            common,
            dense.reshape(self.n_rows, len(common)),
            *(field[rare] for field in self[1:])
        )


def _scatter_add_rows(
    total: np.ndarray,
    at: np.ndarray,
    matrix: np.ndarray,
    taken: np.ndarray,
    factors: np.ndarray,
) -> None:
    """Add ``matrix[taken] * factors`` to the rows ``at`` of a contiguous matrix, also where these repeat."""
    # An unpickled array has a copy of its type, for which ``add.at`` is many times slower. A view has the original.
    width = total.shape[1]
    flat = total.reshape(-1).view(np.float64)
    for own in (
        slice(first, first + _SCATTER_CHUNK_ROWS)
        for first in range(0, len(at), _SCATTER_CHUNK_ROWS)
    ):
        terms = matrix.take(taken[own], 0)
        terms *= factors[own, None]
        np.add.at(
            flat,
            (at[own, None] * width + np.arange(width)).ravel(),
            terms.ravel().view(np.float64),
        )


class SplitMatrix(NamedTuple):
    """The ``common`` columns of a sparse matrix as a ``dense`` one, and the listed entries of the others."""

    common: np.ndarray
    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The product with a dense matrix."""
        product = self.dense @ matrix[self.common]
        _scatter_add_rows(product, self.rows, matrix, self.columns, self.values)
        return product

    def add_transposed_times(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Add the product of the transpose with a dense matrix to ``total``."""
        total[self.common] += self.dense.T @ matrix
        _scatter_add_rows(total, self.columns, matrix, self.rows, self.values)


InputMatrix = SparseMatrix | SplitMatrix

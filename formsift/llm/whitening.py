"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance matrix is never built. The centred vectors X are materialized once as matrix blocks, and each pass
computes X^T X Q for a broadcast matrix Q with few columns. Compute and network I/O therefore scale linearly rather than
quadratically with the number of dimensions, and the input vectors are never shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.numbers import finite_or_null
from formsift.llm.eigenvectors import Eigenpairs, leading_eigenpairs
from formsift.llm.joins import materialize
from formsift.models.shards import PARTIALS_SCHEMA, tree_sum, make_partial_row, shared
from formsift.operators.matrices import to_list_array
from formsift.sources.outputs import Version
from formsift.sources.tables import create_small_table

# Minimum bytes of the matrix per task, to limit scheduling overhead across dozens of passes.
_TASK_BYTES = 4 << 20

_COMPONENTS_SCHEMA = (
    "component int, variance double, residual double, direction array<double>"
)
_CENTRE_SCHEMA = (
    "n_rows bigint, total_variance double, n_passes int, mean array<double>"
)


def filter_valid_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Keep rows whose vector is finite and has the most common length among finite vectors. Ties go to the longer."""
    finite_df = df.filter(
        (F.size(column) > 0) & F.forall(column, lambda x: finite_or_null(x).isNotNull())
    )
    length_counts = finite_df.groupBy(F.size(column).alias("length")).count()
    return finite_df.filter(
        F.size(column)
        == length_counts.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def _sum_over_batches(
    df: DataFrame, n_tasks: int, size: int, batch_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch of a single-column DataFrame and sum the results."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield make_partial_row(
            sum(
                (batch_fn(batch[0]).ravel() for batch in batches if len(batch)),
                np.zeros(size),
            )
        )

    return tree_sum(df.mapInArrow(sum_partition, PARTIALS_SCHEMA), n_tasks, size)


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``n_rows`` vectors: their mean, total variance and leading covariance eigenpairs."""

    n_rows: int
    mean: np.ndarray
    total_variance: float
    components: Eigenpairs

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        count: int,
        column: str = "embedding",
        tolerance: float = 2e-14,
        max_passes: int = 2_000,
    ) -> "Whitening":
        """Fit up to ``count`` components on the rows that pass ``filter_valid_vectors``, using population covariance.

        Vectors are not deduplicated, and other columns are ignored regardless of name. Zero-variance directions
        cannot be whitened, so n distinct vectors yield at most n - 1 components and an empty input yields none.
        Repeated eigenvalues get an arbitrary orthonormal basis. Each component's largest entry is positive.
        """
        if count < 1:
            raise ValueError(f"at least one component must be asked for, not {count}")
        vectors_df = filter_valid_vectors(df.select(column), column)
        n_rows, n_dims = vectors_df.agg(
            F.count("*"), F.zeroifnull(F.max(F.size(column)))
        ).first()
        empty_pairs = Eigenpairs(np.zeros(0), np.zeros((n_dims, 0)), np.zeros(0), 0)
        if not n_rows:
            return cls(0, np.zeros(0), 0.0, empty_pairs)

        # Subtract one of the vectors before summing, so that constant dimensions are centred to exactly 0.
        pivot, n_tasks = (
            np.array(vectors_df.first()[0], np.float64),
            vectors_df.rdd.getNumPartitions(),
        )
        mean = (
            pivot
            + _sum_over_batches(
                vectors_df,
                n_tasks,
                n_dims,
                lambda batch: (_matrix(batch) - pivot).sum(axis=0),
            )
            / n_rows
        )

        def centre_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for centred in (
                _matrix(batch[0]) - mean for batch in batches if len(batch)
            ):
                for block in np.array_split(
                    centred, min(len(centred), math.ceil(centred.nbytes / (16 << 10)))
                ):
                    yield pa.record_batch(
                        {
                            "block": [block.tobytes()],
                            "squares": [np.square(block).sum()],
                        }
                    )

        materialized = materialize(
            vectors_df.mapInArrow(centre_batches, "block binary, squares double"),
            squares=F.sum("squares"),
        )
        blocks_df = materialized.table.select("block").coalesce(
            math.ceil(materialized.n_bytes / _TASK_BYTES)
        )
        total_var, n_tasks = (
            materialized.totals["squares"] / n_rows,
            blocks_df.rdd.getNumPartitions(),
        )

        def apply_covariance(basis: np.ndarray) -> np.ndarray:
            with shared(df.sparkSession, basis) as broadcast_basis:

                def multiply_blocks(blocks: pa.Array) -> np.ndarray:
                    centred = np.frombuffer(b"".join(blocks.to_pylist())).reshape(
                        -1, n_dims
                    )
                    return centred.T @ (centred @ broadcast_basis.value)

                return (
                    _sum_over_batches(
                        blocks_df, n_tasks, basis.size, multiply_blocks
                    ).reshape(basis.shape)
                    / n_rows
                )

        eigenpairs = (
            leading_eigenpairs(
                apply_covariance, n_dims, count, total_var, tolerance, max_passes
            )
            if total_var
            else empty_pairs
        )
        return cls(n_rows, mean, total_var, eigenpairs)

    @classmethod
    def load(cls, version: Version) -> "Whitening":
        """Load a whitening model written by ``save``."""
        n_rows, total_var, n_passes, mean = version.read(
            "centre", _CENTRE_SCHEMA
        ).first()
        components = (
            version.read("components", _COMPONENTS_SCHEMA)
            .toArrow()
            .sort_by("component")
        )
        directions = (
            np.array(components["direction"].to_pylist())
            .reshape(len(components), len(mean))
            .T
        )
        eigenpairs = Eigenpairs(
            components["variance"].to_numpy(),
            directions,
            components["residual"].to_numpy(),
            n_passes,
        )
        return cls(n_rows, np.array(mean), total_var, eigenpairs)

    def save(self, version: Version) -> None:
        """Write the ``centre`` and ``components`` tables so the same transform can be applied to new vectors."""
        eigenvalues, eigenvectors, residuals, n_passes = self.components
        centre_row = (self.n_rows, self.total_variance, n_passes, self.mean)
        component_rows = zip(
            range(1, len(eigenvalues) + 1), eigenvalues, residuals, eigenvectors.T
        )
        version.write(
            "centre", create_small_table(version.spark, [centre_row], _CENTRE_SCHEMA)
        )
        version.write(
            "components",
            create_small_table(version.spark, component_rows, _COMPONENTS_SCHEMA),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.components.values / (self.total_variance or 1)

    def whitened(self, column: Column | str) -> Column:
        """Whiten a vector column to one entry per component. Vectors that are non-finite or the wrong length give null."""
        mean = self.mean
        projection = self.components.vectors / np.sqrt(self.components.values)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            matching_rows = np.flatnonzero(
                vectors.value_lengths().fill_null(-1).to_numpy() == len(mean)
            )
            values = (
                vectors.take(matching_rows)
                .flatten()
                .cast(pa.float64(), safe=False)
                .to_numpy(zero_copy_only=False)
            )
            centred = values.reshape(len(matching_rows), len(mean)) - mean
            is_finite = np.isfinite(centred).all(axis=1)
            indices = np.full(len(vectors), -1)
            indices[matching_rows[is_finite]] = np.arange(is_finite.sum())
            # Multiply each row as a separate matrix, so that rounding does not depend on the other rows in the batch.
            return to_list_array((centred[is_finite, None] @ projection)[:, 0]).take(
                pa.array(indices, mask=indices < 0)
            )

        return project(column)

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        n_components = len(self.components.values)
        if not n_components:
            return 0.0
        whitened_df = df.select(self.whitened(column))

        def sum_moments(vectors: pa.Array) -> np.ndarray:
            matrix = vectors.flatten().to_numpy().reshape(-1, n_components)
            augmented = np.column_stack([matrix, np.ones(len(matrix))])
            return augmented.T @ augmented

        sums = _sum_over_batches(
            whitened_df,
            whitened_df.rdd.getNumPartitions(),
            (n_components + 1) ** 2,
            sum_moments,
        ).reshape(n_components + 1, -1)
        means = sums / max(sums[-1, -1], 1)
        return float(
            np.abs(
                means[:-1, :-1]
                - np.outer(means[-1, :-1], means[-1, :-1])
                - np.eye(n_components)
            ).max()
        )

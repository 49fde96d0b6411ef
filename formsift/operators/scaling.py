"""Median imputation and standardization (zero mean, unit variance) of feature vectors."""

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal
from formsift.functions.numbers import finite_or_null
from formsift.operators.features import feature_histogram, filter_finite_values
from formsift.operators.matrices import (
    SparseMatrix,
    to_list_array,
    iter_chunks,
    to_coo_entries,
)
from formsift.operators.sizing import arrow_at_most
from formsift.operators.statistics import exact_quantiles
from formsift.sources.outputs import Version

# Capped because every task holds the scaler's per-feature statistics in memory.
MAX_FEATURES = 100_000

# Network inputs are clipped to this bound to keep logits finite. It is far beyond the point where softmax saturates.
INPUT_BOUND = 1e200

# Capped because each correlation task holds an n_features x n_features Gram matrix in memory.
MAX_CORRELATED_FEATURES = 5_000

# Approximate number of dense vector entries that a write task holds in memory at a time.
_WRITTEN_ENTRIES = 5_000_000


def _collect_feature_arrays(
    df: DataFrame, n_features: int, *defaults: float
) -> np.ndarray:
    """Collect each column after ``feature_index`` into an array indexed by feature, using ``defaults`` where absent."""
    indices, *columns = arrow_at_most(df, n_features, "features").columns
    arrays = np.tile(np.array(defaults, float)[:, None], n_features)
    arrays[:, indices.to_numpy()] = [column.to_numpy() for column in columns]
    return arrays


@dataclass(frozen=True)
class Scaler:
    """Per-feature null count and median, plus the mean and population standard deviation after imputation.

    Values that overflow a double are not counted as null and do contribute to the median. They are replaced by the
    median in the moments and the scaled vectors, so that a single extreme answer cannot corrupt every row.
    """

    n_null: np.ndarray
    fill_value: np.ndarray
    mean: np.ndarray
    std: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, n_features: int) -> "Scaler":
        """Fit on the sparse ``features`` column, which is scanned once to build a histogram for all statistics."""
        if n_features > MAX_FEATURES:
            raise ValueError(f"more than {MAX_FEATURES:,} features to scale")
        n_rows = df.count()
        if n_rows == 0:
            return cls(np.zeros(n_features, np.int64), *np.zeros((3, n_features)))
        histogram = feature_histogram(df, n_rows)
        value = F.col("value")
        null_count = F.sum(F.when(value.isNull(), F.col("n_rows")))
        finite_value = finite_or_null(value)
        stats_df = (
            histogram.gathered()
            .groupBy("feature_index")
            .agg(null_count, F.min(finite_value), F.max(finite_value))
        )
        n_null, mins, maxs = np.nan_to_num(
            _collect_feature_arrays(stats_df, n_features, 0, 0, 0)
        )
        medians_df = exact_quantiles(
            replace(histogram, table=histogram.table.dropna()), ["feature_index"], [0.5]
        )
        (median,) = _collect_feature_arrays(
            medians_df.select("feature_index", F.get("quantiles", 0)), n_features, 0
        )
        median = np.nan_to_num(median).clip(mins, maxs)

        # Take moments about the median: imputed values contribute nothing and a constant feature gives exactly 0.
        # The mean is within one standard deviation of the median, so the subtraction below is numerically stable.
        scale = np.where(maxs > mins, maxs - mins, 1.0)
        median_col, scale_col = (
            nested_literal(array.tolist(), "array<double>")[F.col("feature_index")]
            for array in (median, scale)
        )
        offset = (value - median_col) / scale_col
        weight = F.col("n_rows") / n_rows
        # Sort so that the floating-point sums do not depend on row order or partitioning.
        by_feature = (
            filter_finite_values(histogram)
            .gathered()
            .sortWithinPartitions("value", "n_rows")
            .groupBy("feature_index")
        )
        moments_df = by_feature.agg(
            F.sum(weight * offset), F.sum(weight * offset * offset)
        )
        first_moment, second_moment = _collect_feature_arrays(
            moments_df, n_features, 0, 0
        )
        std = scale * np.sqrt(np.maximum(second_moment - first_moment**2, 0))
        return cls(n_null.astype(np.int64), median, median + scale * first_moment, std)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaler":
        """Load a scaler from the output of ``to_table``."""
        columns = arrow_at_most(df, MAX_FEATURES, "features").sort_by("feature_index")
        return cls(*(columns[field.name].to_numpy() for field in fields(cls)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature_index`` with the fitted statistics and the ``divisor``."""
        stats = {field.name: getattr(self, field.name) for field in fields(self)}
        columns = {
            "feature_index": np.arange(self.size),
            **stats,
            "divisor": self.divisor,
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.mean)

    @cached_property
    def divisor(self) -> np.ndarray:
        """The standard deviation, or 1 for a constant feature."""
        return np.where(self.std > 0, self.std, 1.0)

    @cached_property
    def _centred(self) -> np.ndarray:
        """The indices of features whose absolute mean exceeds their standard deviation.

        These are centred directly: they are non-zero in most rows, and applying ``shift`` later would lose precision.
        """
        return np.flatnonzero(np.abs(self.mean) > self.std)

    @cached_property
    def shift(self) -> np.ndarray:
        """The offset to add to each row of ``sparse`` to get the standardized row."""
        shift = -self.mean / self.divisor
        shift[self._centred] = 0
        return shift

    def sparse(self, vectors: pa.StructArray) -> SparseMatrix:
        """Return ``matrix`` minus ``shift``, clipped to ``INPUT_BOUND``. This roughly preserves the input's sparsity."""
        centred, (rows, columns, values) = self._centred, to_coo_entries(vectors)
        values = np.where(np.isfinite(values), values, self.fill_value[columns])
        is_centred = np.abs(self.mean[columns]) > self.std[columns]
        dense_block = np.zeros((len(vectors), len(centred)))
        dense_block[rows[is_centred], np.searchsorted(centred, columns[is_centred])] = (
            values[is_centred]
        )
        is_sparse = ~is_centred & (values != 0)
        rows = np.append(
            np.repeat(np.arange(len(vectors)), len(centred)), rows[is_sparse]
        )
        columns = np.append(np.tile(centred, len(vectors)), columns[is_sparse])
        values = (
            np.append(dense_block - self.mean[centred], values[is_sparse])
            / self.divisor[columns]
        )
        order = np.argsort(rows, kind="stable")
        return SparseMatrix(
            len(vectors),
            rows[order],
            columns[order],
            values[order].clip(-INPUT_BOUND, INPUT_BOUND),
        )

    def matrix(self, vectors: pa.StructArray) -> np.ndarray:
        """Convert sparse vectors to an imputed, standardized dense matrix."""
        divisor = self.divisor
        rows, columns, values = to_coo_entries(vectors)
        values = np.where(np.isfinite(values), values, self.fill_value[columns])
        matrix = np.tile((0 - self.mean) / divisor, (len(vectors), 1))
        matrix[rows, columns] = (values - self.mean[columns]) / divisor[columns]
        return matrix


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the sparse ``features`` column with a dense array of imputed, standardized values."""

    @F.arrow_udf("array<double>")
    def scale_vectors(vectors: pa.Array) -> pa.Array:
        return to_list_array(scaler.matrix(vectors))

    return df.withColumn("features", scale_vectors("features"))


def write_standardized(
    version: Version, name: str, df: DataFrame, scaler: Scaler
) -> DataFrame:
    """Write a standardized copy of a stored table (see ``standardize``) and return it read back from its files."""

    def scale_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch, _WRITTEN_ENTRIES // scaler.size)
        ):
            dense = to_list_array(scaler.matrix(chunk["features"]))
            yield chunk.set_column(
                chunk.schema.get_field_index("features"), "features", dense
            )

    return version.write_converted(
        name, df, scale_batches, standardize(df, scaler).schema.toNullable()
    )


def compute_correlations(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute the Pearson ``correlation`` of each feature pair, ``index_a`` < ``index_b``; null if either is constant.

    ``scaler`` must be fitted on the same rows. Each task pre-aggregates the products of its standardized vectors,
    so only one value per pair and task is shuffled.
    """
    if scaler.size > MAX_CORRELATED_FEATURES:
        raise ValueError(f"more than {MAX_CORRELATED_FEATURES:,} features to correlate")

    def sum_pairwise_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((scaler.size, scaler.size))
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["features"])
        ):
            scaled = scaler.matrix(chunk)
            gram_matrix += scaled.T @ scaled
        index_a, index_b = np.triu_indices(scaler.size, 1)
        yield pa.record_batch(
            {
                "index_a": index_a,
                "index_b": index_b,
                "product": gram_matrix[index_a, index_b],
            }
        )

    index_a = F.col("index_a")
    index_b = F.col("index_b")
    higher_indices = F.explode(F.sequence(index_a + 1, F.lit(scaler.size - 1))).alias(
        "index_b"
    )
    pairs_df = (
        df.sparkSession.range(scaler.size - 1)
        .toDF("index_a")
        .select(index_a, higher_indices, F.lit(0.0).alias("product"))
    )
    products_df = pairs_df.union(
        df.select("features").mapInArrow(
            sum_pairwise_products, "index_a long, index_b long, product double"
        )
    )
    has_variance = nested_literal((scaler.std > 0).tolist(), "array<boolean>")
    mean_product = F.greatest(
        F.least(F.sum("product") / max(df.count(), 1), F.lit(1.0)), F.lit(-1.0)
    )
    correlation = F.when(
        has_variance[index_a.cast("int")] & has_variance[index_b.cast("int")],
        mean_product,
    )
    return products_df.groupBy(index_a, index_b).agg(correlation.alias("correlation"))

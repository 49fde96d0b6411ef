"""Column expressions for dense vectors (arrays) and sparse vectors.

A sparse vector is a ``struct<indices: array<int>, values: array<double>>`` with ascending indices.
Omitted entries are 0, and a stored null is a missing value. Feature vectors have about 3% density, so
they are shuffled, stored and sent to Python in sparse form, and converted to dense only for output.
"""

from collections.abc import Callable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formsift.functions.numbers import finite_or_null

# Scores within this tolerance of the best score count as tied, so summation order cannot change a prediction.
TIE_TOLERANCE = 1e-9


def sparse_vector(indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices and their values."""
    return F.struct(indices.alias("indices"), values.alias("values"))


def to_sparse(dense: Column) -> Column:
    """Convert an array of doubles to a sparse vector."""
    indices = F.array_compact(
        F.transform(dense, lambda value, index: F.when(~value.eqNullSafe(0.0), index))
    )
    return sparse_vector(indices, F.filter(dense, lambda value: ~value.eqNullSafe(0.0)))


def to_ml_vector(vector: Column, size: int) -> Column:
    """Convert a sparse vector to a Spark ML vector, using NaN for missing values.

    Spark has no built-in function to create sparse ML vectors. Its JSON parser can, without Python or densifying.
    """
    values = F.transform(
        vector["values"], lambda value: F.coalesce(value, F.lit(float("nan")))
    )
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": vector["indices"],
        "values": values,
    }
    vector_json = F.to_json(
        F.struct(
            F.struct(*(field.alias(name) for name, field in fields.items())).alias(
                "vector"
            )
        )
    )
    return F.from_json(
        vector_json, StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
    )["vector"]


def from_ml_vector(vector: Column) -> Column:
    """Convert a dense or sparse Spark ML vector to a sparse vector, treating NaN as a missing value."""
    fields = F.unwrap_udt(vector)
    values = F.transform(fields["values"], lambda value: F.when(~F.isnan(value), value))
    return F.when(
        fields["type"] == 0, sparse_vector(fields["indices"], values)
    ).otherwise(to_sparse(values))


def ml_vector_size(vector: Column) -> Column:
    """Return the size of a Spark ML vector, including implicit zeros."""
    fields = F.unwrap_udt(vector)
    return F.coalesce(fields["size"], F.array_size(fields["values"]))


def _scatter(
    indices: Column, value_at: Callable[[Column], Column], zero: Column, size: int
) -> Column:
    """Scatter values into an array built from runs of zeros, which is much cheaper than one expression per entry."""

    def zeros_between(prev_index: Column, next_index: Column) -> Column:
        return F.array_repeat(zero, next_index - F.coalesce(prev_index + 1, F.lit(0)))

    def build_segment(index: Column, i: Column) -> Column:
        return F.array(
            zeros_between(F.get(indices, i - 1), index), F.array(value_at(i))
        )

    trailing_zeros = zeros_between(F.array_max(indices), F.lit(size))
    return F.flatten(
        F.concat(
            F.flatten(F.transform(indices, build_segment)), F.array(trailing_zeros)
        )
    )


def to_dense(vector: Column, size: int) -> Column:
    """Convert a sparse vector to an array of ``size`` doubles."""
    return _scatter(vector["indices"], lambda i: vector["values"][i], F.lit(0.0), size)


def multi_hot(indices: Column, size: int) -> Column:
    """Multi-hot encode ascending ``indices`` as an array of ``size`` integers."""
    return _scatter(indices, lambda _: F.lit(1), F.lit(0), size)


def map_values(vector: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each stored value of a sparse vector."""
    return sparse_vector(vector["indices"], F.transform(vector["values"], func))


def entries(vector: Column) -> Column:
    """Explode a sparse vector into one row per stored entry, with columns ``feature_index`` and ``value``."""
    return F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
        "feature_index", "value"
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode ``index`` as an array of ``size`` doubles. A null index returns null."""
    zero = F.lit(0.0)
    return F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1.0)),
        F.array_repeat(zero, size - 1 - index),
    )


def is_finite_vector(values: Column, size: int) -> Column:
    """Return whether the array has exactly ``size`` entries and none is null, NaN or infinite."""
    return F.array_size(values).eqNullSafe(size) & F.forall(
        values, lambda value: finite_or_null(value).isNotNull()
    )


def softmax(logits: Column) -> Column:
    """Compute the softmax of finite logits, subtracting the maximum first to avoid overflow."""

    def shifted_softmax(max_logit: Column) -> Column:
        weights = F.transform(logits, lambda logit: F.exp(logit - max_logit))
        return F.aggregate(
            weights,
            F.lit(0.0),
            lambda total, weight: total + weight,
            lambda total: F.transform(weights, lambda weight: weight / total),
        )

    return F.transform(F.array(F.array_max(logits)), shifted_softmax)[0]


def argmax(values: Column, tolerance: float = 0.0) -> Column:
    """Return the zero-based index of the first entry within ``tolerance`` of the maximum."""
    max_value = F.array_max(values)
    if tolerance:
        max_value = F.get(
            F.filter(values, lambda value: max_value - value <= tolerance), 0
        )
    return (F.array_position(values, max_value) - 1).cast("int")

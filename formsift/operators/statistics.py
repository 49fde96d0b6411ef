"""Value counts, exact quantiles and box plot statistics.

Exact statistics are computed from a histogram with one row per group and distinct value, so a very
frequent value costs no more than a rare one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal
from formsift.operators.sizing import ONE_TASK_ROWS, MeasuredTable, measure
from formsift.sources.outputs import materialize

QUARTILES = (0.25, 0.5, 0.75)

# The fences of a box plot lie this many interquartile ranges beyond the quartiles.
WHISKER_IQR_FACTOR = 1.5

# Histograms above this row count are compressed to roughly this many rows per group.
CONDENSED_ROWS = ONE_TASK_ROWS


def stack(
    rows: DataFrame,
    values: Mapping[str, Column],
    name: str,
    value_name: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``values`` to one row per input row and entry, with the entry's key in the column ``name``."""
    stack_args = [arg for key, column in values.items() for arg in (F.lit(key), column)]
    return rows.select(
        *keep, F.stack(F.lit(len(values)), *stack_args).alias(name, value_name)
    )


def value_counts(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows for each group and non-null value as ``n_rows``."""
    return (
        rows.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("n_rows"))
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their rank in ``place``. Each task shuffles only its local top ``k``."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)


def _compress_histogram(
    histogram: MeasuredTable, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Collapse each value range that contains no requested quantile into one row, preserving those quantiles."""
    ranges_df = histogram.table.repartitionByRange(
        histogram.n_rows * len(probabilities) // CONDENSED_ROWS + 1, *by, "value"
    )
    ranges_df = materialize(ranges_df.withColumn("_range", F.spark_partition_id()))
    totals_df = ranges_df.groupBy(*by, "_range").agg(
        F.min("value").alias("value"), F.sum("n_rows").alias("n_rows")
    )

    window = Window.partitionBy(*by)
    totals_df = totals_df.withColumns(
        {
            "_end": F.sum("n_rows").over(window.orderBy("_range")),
            "_last": F.sum("n_rows").over(window) - 1,
        }
    )
    start = F.col("_end") - F.col("n_rows")
    end = F.col("_end")
    last_rank = F.col("_last")
    has_quantile = F.exists(
        nested_literal(probabilities, "array<double>"),
        lambda p: (p * last_rank).between(start - 1, end),
    )
    uncompressed_df = ranges_df.join(
        totals_df.filter(has_quantile), [*by, "_range"], "left_semi"
    )
    return uncompressed_df.select(*by, "value", "n_rows").union(
        totals_df.filter(~has_quantile).select(*by, "value", "n_rows")
    )


def exact_quantiles(
    histogram: MeasuredTable, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute ``n_values`` and linearly interpolated ``quantiles`` per group from ``value`` and ``n_rows``.

    Spark's ``percentile`` holds a group's distinct values in one task, so a large histogram is compressed first.
    """
    histogram_df = (
        histogram.gathered()
        if histogram.n_rows <= CONDENSED_ROWS
        else _compress_histogram(histogram, by, probabilities)
    )
    return histogram_df.groupBy(*by).agg(
        F.sum("n_rows").alias("n_values"),
        F.percentile("value", list(probabilities), F.col("n_rows")).alias("quantiles"),
    )


def box_stats(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute a column's quartiles, whiskers and outlier count per group, ignoring null values and null group keys."""
    by = list(by)
    histogram = measure(
        value_counts(rows.select(*by, F.col(column).alias("value")), "value", by)
    )
    q1, median, q3 = (F.col("quantiles")[i] for i in range(3))
    fence_distance = WHISKER_IQR_FACTOR * (q3 - q1)
    value = F.col("value")
    is_outlier = (value < q1 - fence_distance) | (value > q3 + fence_distance)
    return (
        histogram.table.join(exact_quantiles(histogram, by, QUARTILES), by)
        .groupBy(*by, "n_values", "quantiles")
        .agg(
            q1.alias("lower_quartile"),
            median.alias("median"),
            q3.alias("upper_quartile"),
            F.least(F.min(F.when(~is_outlier, value)), q1).alias("low_whisker"),
            F.greatest(F.max(F.when(~is_outlier, value)), q3).alias("high_whisker"),
            F.sum(F.when(is_outlier, F.col("n_rows")).otherwise(0)).alias("n_outliers"),
        )
        .drop("quantiles")
    )

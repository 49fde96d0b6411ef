"""Add values from each row's neighbour in key order, without an unpartitioned window."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal

# Use this many times sqrt(n) ranges for n rows, so both the range size and the boundary list grow sublinearly.
_RANGES_PER_ROOT = 8


def _find_range_index(key: Column, upper_bounds: list[int]) -> Column:
    """Count the upper bounds below ``key`` using binary search."""
    bounds_array = nested_literal(upper_bounds, "array<bigint>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))],
        "array<int>",
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) < key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def with_next(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``key``; the smallest key wraps around to the largest.

    Rows are shuffled once into key ranges whose upper bounds are sampled by hash. The last row of each
    range is also replicated to the following range. Keys must be unique bigints.
    """
    keys = df.select("key")
    n_rows, max_key = keys.agg(F.count("*"), F.max("key")).first()
    sampled_keys = (
        keys.orderBy(F.xxhash64("key"))
        .limit(min(n_rows // 32, _RANGES_PER_ROOT * math.isqrt(n_rows)))
        .collect()
    )
    upper_bounds = sorted({max_key or 0, *(row.key for row in sampled_keys)})

    range_index = F.col("home")
    original = F.struct(range_index.alias("range"), F.lit(True).alias("at_home"))
    replica = F.struct(
        ((range_index + 1) % len(upper_bounds)).alias("range"),
        F.lit(False).alias("at_home"),
    )
    is_last = nested_literal(upper_bounds, "array<bigint>")[range_index] == F.col("key")
    assigned = df.withColumn("home", _find_range_index(F.col("key"), upper_bounds))
    assigned = assigned.select(
        "*",
        F.inline(
            F.when(is_last, F.array(original, replica)).otherwise(F.array(original))
        ),
    )
    range_window = Window.partitionBy("range").orderBy("at_home", "key")
    lagged = assigned.withColumns(
        {f"next_{name}": F.lag(name).over(range_window) for name in columns}
    )
    return lagged.filter("at_home").drop("home", "range", "at_home")

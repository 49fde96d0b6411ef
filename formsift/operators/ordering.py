"""Assign globally ordered row numbers without shuffling the data into a single partition."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal
from formsift.operators.sizing import MeasuredTable, measure

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def add_row_numbers(
    table: DataFrame, order: Sequence[str], name: str, **aggregates: Column
) -> MeasuredTable:
    """Add consecutive zero-based row numbers as column ``name``, sorted by the unique key ``order``.

    Rows are range-partitioned, sorted and materialized with their index within the partition. Only one
    count per partition is collected. ``aggregates`` are forwarded to ``measure``.
    """
    sorted_df = table.repartitionByRange(*order).sortWithinPartitions(*order)
    measured = measure(
        sorted_df.withColumn(name, F.monotonically_increasing_id()), **aggregates
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    local_index = F.col(name) % (1 << _ROW_BITS)
    partition_sizes = dict(measured.table.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    return replace(
        measured,
        table=measured.table.withColumn(
            name, nested_literal(offsets, "array<bigint>")[partition_id] + local_index
        ),
    )

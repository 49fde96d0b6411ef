"""Size checks for collects and broadcasts, and a skew-safe join that handles hot keys."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from formsift.sources.outputs import materialize

# Maximum in-memory size of a broadcast table.
SMALL_TABLE_BYTES = 64 << 20

# Up to this row count, processing a table in a single task is faster than shuffling it.
ONE_TASK_ROWS = 200_000

# A key is hot if it accounts for more than 1 / COMMON_KEYS of the rows, so there are fewer than COMMON_KEYS hot keys.
# The threshold is raised if their lookup rows would exceed HOT_KEY_BYTES.
COMMON_KEYS = 100_000
HOT_KEY_BYTES = 64 << 20

# Number of salt buckets that each key's rows are spread across in a shuffle join.
SALT_BUCKETS = 1024


def collect_at_most(table: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a table that is expected to be small. Raise instead of truncating if it exceeds ``limit`` rows."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {what}")
    return rows


def arrow_at_most(table: DataFrame, limit: int, what: str) -> pa.Table:
    """Collect to an Arrow table with the same size check as ``collect_at_most``. Used for model parameters."""
    rows = table.limit(limit + 1).toArrow()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {what}")
    return rows


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized table with its size and any aggregates observed while it was written."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= SMALL_TABLE_BYTES

    def gathered(self) -> DataFrame:
        """Return the table, coalesced to one partition if it has few rows so that grouping avoids a shuffle."""
        return self.table.coalesce(1) if self.n_rows <= ONE_TASK_ROWS else self.table


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 16
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, StringType
    ):
        return (
            F.zeroifnull(
                F.octet_length(F.array_join(field.name, ""))
                + F.array_size(field.name) * 16
            )
            + 24
        )
    if isinstance(field.dataType, ArrayType):
        return F.coalesce(F.array_size(field.name), F.lit(0)) * 8 + 24
    return F.lit(8)


def _total_bytes(table: DataFrame) -> Column:
    return F.zeroifnull(
        F.sum(reduce(operator.add, map(_estimate_field_bytes, table.schema.fields)))
    )


def measure(table: DataFrame, **totals: Column) -> MeasuredTable:
    """Materialize a table of scalars and scalar arrays, computing its size and ``totals`` in the same pass."""
    observation = Observation()
    metrics = {"n_rows": F.count("*"), "n_bytes": _total_bytes(table), **totals}
    materialized_df = materialize(
        table.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    observed = observation.get
    return MeasuredTable(
        materialized_df,
        observed["n_rows"],
        observed["n_bytes"],
        {name: observed[name] for name in totals},
    )


def skew_safe_left_join(
    rows: DataFrame, lookup: MeasuredTable, on: Sequence[str], frequency_col: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup table on join keys that may be heavily skewed.

    A small lookup table is broadcast in full. Otherwise only the hot keys, identified by ``frequency_col``, are
    broadcast, so most rows avoid a shuffle. The remaining rows are salted with a hash of their columns, and each
    lookup row is replicated only to the salts in use for its key. Lookup rows sharing a key must have the same frequency.
    """
    on = list(on)
    if lookup.is_small:
        return rows.join(F.broadcast(lookup.table), on, "left")
    threshold = (lookup.table.agg(F.sum(frequency_col)).first()[0] or 0) / COMMON_KEYS
    while (hot_df := lookup.table.filter(F.col(frequency_col) > threshold)).agg(
        _total_bytes(hot_df)
    ).first()[0] > HOT_KEY_BYTES:
        threshold *= 4
    joined_df = rows.join(F.broadcast(hot_df), on, "left")
    is_resolved = reduce(
        operator.or_,
        (F.col(key).isNull() for key in on),
        F.col(frequency_col).isNotNull(),
    )

    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(SALT_BUCKETS))
    unmatched_df = materialize(
        joined_df.filter(~is_resolved).select(*rows.columns, salt.alias("_salt"))
    )
    salted_lookup_df = (
        unmatched_df.select(*on, "_salt")
        .distinct()
        .join(lookup.table.hint("merge"), on)
    )
    return joined_df.filter(is_resolved).unionByName(
        unmatched_df.join(salted_lookup_df.hint("merge"), [*on, "_salt"], "left").drop(
            "_salt"
        )
    )

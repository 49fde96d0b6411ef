"""Materialization of intermediate tables on shared storage, and skew-tolerant joins against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.operators.sizing import MeasuredTable, measure
from formsift.session import with_defaults

# A table is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = 16 << 20

# A hot key is salted into at most MAX_SALTS groups, targeting ROWS_PER_SALT rows each. Only the MAX_HOT_KEYS
# most frequent keys are salted, so no other key can account for more than 1 / MAX_HOT_KEYS of the rows.
ROWS_PER_SALT = 128
MAX_SALTS = 4096
MAX_HOT_KEYS = 20_000


def materialize(table: DataFrame, **totals: Column) -> MeasuredTable:
    """Write a table to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with with_defaults(
        table.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        return measure(table, **totals)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting hot keys to spread them across tasks.

    ``counts`` optionally supplies precomputed row counts per key in a ``count`` column. Only hashes of the hot keys
    are broadcast, at 16 bytes per key regardless of length. A hash collision only causes an extra key to be salted.
    """
    on = list(on)
    counts = rows.groupBy(*on).count() if counts is None else counts
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    hot_keys_df = counts.filter(F.col("count") > ROWS_PER_SALT).select(
        key_hash.alias("_hash"), "count"
    )
    required_salts = F.least(F.ceil(F.max("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys_df = F.broadcast(
        hot_keys_df.orderBy(F.desc("count"), "_hash")
        .limit(MAX_HOT_KEYS)
        .groupBy("_hash")
        .agg(required_salts.alias("_salt"))
    )
    n_salts = F.coalesce("_salt", F.lit(1))

    def with_salt(table: DataFrame, salt: Column) -> DataFrame:
        return (
            table.withColumn("_hash", key_hash)
            .join(hot_keys_df, "_hash", "left")
            .withColumn("_salt", salt)
            .drop("_hash")
        )

    salted_df = with_salt(rows, F.pmod(F.xxhash64(*rows.columns), n_salts))
    replicated_df = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def join_unique(
    rows: DataFrame, lookup: MeasuredTable, on: str, how: str = "inner"
) -> DataFrame:
    """Join on a key with few rows per value. A small lookup table is broadcast to avoid shuffling ``rows``."""
    can_broadcast = lookup.n_bytes <= BROADCAST_BYTES
    return rows.join(
        F.broadcast(lookup.table) if can_broadcast else lookup.table.hint("merge"),
        on,
        how,
    )


def join_skewed(
    rows: DataFrame, lookup: MeasuredTable, on: str, how: str = "inner"
) -> DataFrame:
    """Join on a possibly skewed key. ``lookup`` may supply each key's frequency in ``rows`` as a ``count`` column."""
    if lookup.n_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup.table), on, how)
    return salted_join(
        rows,
        lookup.table,
        [on],
        how,
        lookup.table if "count" in lookup.table.columns else None,
    )

"""Partition training rows into shards and aggregate the per-shard results."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal
from formsift.operators.sizing import SMALL_TABLE_BYTES
from formsift.operators.splits import random_draw

# Approximate row limit per shard. A task holds its whole shard in memory in sparse form.
MAX_SHARD_ROWS = 250_000

# Smaller shards are not worth the task overhead and would give a network too few steps per epoch.
MIN_SHARD_ROWS = 3_000

# Schema of the partial results: one vector of doubles per task.
PARTIALS_SCHEMA = "task int, vector binary"

# Maximum number of vectors summed at one node of the reduction tree. Long vectors use a lower fan-in.
FAN_IN = 32

# Deserializes a task's output into a vector of doubles.
VectorDecoder = Callable[[pa.Buffer], np.ndarray]


def shard_count(n_rows: int) -> int:
    """Return the shard count, which doubles as rows quadruple until shards reach ``MAX_SHARD_ROWS``.

    The count is independent of cluster size, so results are reproducible.
    """
    n_doublings = (n_rows // MIN_SHARD_ROWS).bit_length() // 2
    return max(1 << n_doublings, math.ceil(n_rows / MAX_SHARD_ROWS))


def _shard_id(key: str, n_shards: int) -> Column:
    return F.pmod(random_draw("shards", key), F.lit(n_shards)).cast("int")


def min_shard_size(rows: DataFrame, key: str, n_shards: int) -> int:
    """Return the row count of the smallest of ``n_shards`` shards."""
    n_nonempty, min_size = (
        rows.groupBy(_shard_id(key, n_shards))
        .count()
        .agg(F.count("*"), F.min("count"))
        .first()
    )
    return min_size if n_nonempty == n_shards else 0


@contextmanager
def sharded(rows: DataFrame, key: str, n_shards: int) -> Iterator[DataFrame]:
    """Repartition the rows into one random shard per partition, cached until the context exits.

    Shard assignment and row order depend only on the unique key. This makes training reproducible,
    and a shard is recomputed identically after executor loss.
    """
    sharded_df = (
        rows.repartitionById(n_shards, _shard_id(key, n_shards))
        .sortWithinPartitions(key)
        .persist()
    )
    try:
        sharded_df.count()
        yield sharded_df
    finally:
        sharded_df.unpersist()


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy the broadcast when the context exits."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def make_partial_row(vector: np.ndarray, **extra_columns: pa.Array) -> pa.RecordBatch:
    """Build the current task's ``PARTIALS_SCHEMA`` row, with any extra columns appended."""
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    return pa.record_batch(
        {"task": partition_id, "vector": [vector.tobytes()], **extra_columns}
    )


def _sum_partials(
    partials: pa.Table, size: int, decode: VectorDecoder = np.frombuffer
) -> np.ndarray:
    vectors = partials.sort_by("task")["vector"]
    return sum((decode(vector.as_buffer()) for vector in vectors), np.zeros(size))


def fan_in_for(size: int) -> int:
    """Return the tree reduction fan-in for vectors of the given size."""
    return min(FAN_IN, max(2, SMALL_TABLE_BYTES // (8 * size)))


def tree_sum_local(vectors: Sequence[np.ndarray], fan_in: int) -> np.ndarray:
    """Sum in-memory vectors in the same order as ``tree_sum``, so the results match exactly."""
    while len(vectors) > 1:
        vectors = [
            sum(vectors[i + 1 : i + fan_in], vectors[i])
            for i in range(0, len(vectors), fan_in)
        ]
    return vectors[0]


def tree_sum(partials_df: DataFrame, n_tasks: int, size: int) -> np.ndarray:
    """Sum the per-task vectors using a tree reduction with a deterministic order."""

    def sum_group(group_key: tuple, partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "task": pa.array([group_key[0].as_py()], pa.int32()),
                "vector": [_sum_partials(partials, size).tobytes()],
            }
        )

    partials_df = partials_df.select("task", "vector")
    fan_in = fan_in_for(size)
    while n_tasks > fan_in:
        grouped = partials_df.withColumn(
            "group", F.floor(F.col("task") / fan_in)
        ).groupBy("group")
        partials_df = grouped.applyInArrow(sum_group, PARTIALS_SCHEMA)
        n_tasks = math.ceil(n_tasks / fan_in)
    return _sum_partials(partials_df.toArrow(), size)


def _make_group_reducer(decode: VectorDecoder) -> Callable[[tuple, pa.Table], pa.Table]:
    def sum_group(group_key: tuple, partials: pa.Table) -> pa.Table:
        key, task = (pa.array([part.as_py()], pa.int32()) for part in group_key)
        total = _sum_partials(
            partials, len(decode(partials["vector"][0].as_buffer())), decode
        )
        return pa.table({"task": task, "vector": [total.tobytes()], "key": key})

    return sum_group


def tree_sum_by_key(
    partials_df: DataFrame,
    n_tasks: int,
    fan_ins: Mapping[int, int],
    decode: VectorDecoder = np.frombuffer,
) -> dict[int, np.ndarray]:
    """Compute a ``tree_sum`` per small integer ``key``, each with its own fan-in, in a single job.

    One vector per key is collected. Tasks may use any encoding that ``decode`` supports, but sums are always
    serialized as doubles.
    """
    fan_in = nested_literal(
        [fan_ins.get(key) for key in range(max(fan_ins) + 1)], "array<int>"
    )[F.col("key")]
    # The rows are few but hold many megabytes, and summing them is the main cost, so Spark must not coalesce partitions.
    parallelism = partials_df.sparkSession.sparkContext.defaultParallelism
    min_fan_in = min(fan_ins.values())
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / min_fan_in)
        grouped = partials_df.withColumn("group", F.floor(F.col("task") / fan_in))
        grouped = grouped.repartition(
            min(parallelism, n_tasks * len(fan_ins)), "key", "group"
        ).groupBy("key", "group")
        partials_df, decode = (
            grouped.applyInArrow(
                _make_group_reducer(decode), f"{PARTIALS_SCHEMA}, key int"
            ),
            np.frombuffer,
        )
    sums = partials_df.toArrow()
    return {
        key.as_py(): decode(vector.as_buffer())
        for key, vector in zip(sums["key"], sums["vector"])
    }

"""Exact-size random splits that depend only on the seed and each row's unique key.

Rows are ordered by a random draw, which is a seeded hash of the key. An exact-size split only needs
the draw thresholds between the splits, and these are found with a few small histograms of the draws.
Assigning the split is then a projection, so the rows are never sorted or shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.functions.literals import nested_literal, index_to_name
from formsift.operators.labels import MAX_CLASSES, filter_labelled
from formsift.operators.sizing import collect_at_most

SEED = 42
SPLITS = ("train", "validation", "test")

# Number of low bits of the draw dropped by each successive histogram. Each pass adds up to 11 bits of resolution.
_SHIFTS = (53, 42, 31, 20, 10, 0)
_BUCKETS = 1 << 11

# Approximate maximum number of rows that one task sorts per bucket in ``assign_batches``.
_BUCKET_ROWS = 1_000_000

Seed = int | str


def random_draw(seed: Seed | Column, *key: str) -> Column:
    """Return a uniformly distributed 64-bit value for each row, reproducible on any cluster."""
    return F.xxhash64(seed if isinstance(seed, Column) else F.lit(str(seed)), *key)


def seed_hashes(spark: SparkSession, seeds: Sequence[str]) -> list[int]:
    """Hash each seed so that ``scrambling.xxhash64`` can reproduce the draws of bigint keys inside a task."""
    hashes_df = spark.createDataFrame(pa.table({"seed": seeds})).select(
        random_draw(F.col("seed"))
    )
    return [row[0] for row in hashes_df.collect()]


class _RandomOrder:
    """A seeded random ordering of the rows within each stratum."""

    def __init__(self, rows: DataFrame, key: str, seed: Seed | Column, stratum: Column):
        self._rows = rows
        self._key = key
        self._stratum = stratum
        self._draw = random_draw(seed, key)
        self._coarse = self._histogram(rows, _SHIFTS[0], MAX_CLASSES)
        self.sizes = {
            name: sum(count for _, count in buckets)
            for name, buckets in self._coarse.items()
        }

    def cuts(
        self, split_sizes: Mapping[str, Sequence[int]]
    ) -> dict[str, list[int | None]]:
        """Return the draw threshold that ends each split in each stratum, or None if no rows remain after it."""
        ranks = {name: list(accumulate(sizes)) for name, sizes in split_sizes.items()}
        thresholds = self._draws_at(
            {
                (name, rank)
                for name in ranks
                for rank in ranks[name]
                if rank < self.sizes[name]
            }
        )
        return {
            name: [thresholds.get((name, rank)) for rank in ranks[name]]
            for name in ranks
        }

    def parts(self, split_sizes: Mapping[str, Sequence[int]]) -> Column:
        """Return each row's zero-based split index, given the sizes per stratum. Remaining rows form a final split."""
        thresholds = self._by_stratum(self.cuts(split_sizes))
        n_thresholds = max(map(len, split_sizes.values()), default=0)
        return sum(
            (
                F.when(self._draw >= thresholds[i], 1).otherwise(0)
                for i in range(n_thresholds)
            ),
            F.lit(0),
        )

    def _by_stratum(self, values: Mapping[str, list]) -> Column:
        return nested_literal(values, "map<string,array<bigint>>")[self._stratum]

    def _histogram(
        self, rows: DataFrame, shift: int, n_ranges: int
    ) -> dict[str, list[tuple[int, int]]]:
        counts_df = rows.groupBy(
            self._stratum.alias("stratum"),
            F.shiftright(self._draw, shift).alias("bucket"),
        ).count()
        buckets = defaultdict(list)
        for name, bucket, count in sorted(
            collect_at_most(counts_df, n_ranges * _BUCKETS, "buckets: too many classes")
        ):
            buckets[name].append((bucket, count))
        return buckets

    def _draws_at(self, targets: set[tuple[str, int]]) -> dict[tuple[str, int], int]:
        """For each (stratum, rank) pair, find a threshold with exactly ``rank`` of the stratum's draws below it.

        The bucket containing a rank is refined with finer histograms until the rank is the first in its bucket.
        """
        thresholds = {}
        pending = {
            (name, rank): _locate_rank(self._coarse[name], rank)
            for name, rank in targets
        }
        for shift, next_shift in pairwise((*_SHIFTS, None)):
            thresholds |= {
                target: bucket << shift
                for target, (bucket, rank) in pending.items()
                if rank == 0
            }
            pending = {
                target: location
                for target, location in pending.items()
                if target not in thresholds
            }
            if not pending or next_shift is None:
                break
            pending_buckets = defaultdict(list)
            for (name, _), (bucket, _) in pending.items():
                pending_buckets[name].append(bucket)
            in_pending_bucket = F.array_contains(
                self._by_stratum(pending_buckets), F.shiftright(self._draw, shift)
            )
            refined = self._histogram(
                self._rows.filter(in_pending_bucket), next_shift, len(pending)
            )
            for target, (bucket, rank) in pending.items():
                pending[target] = _locate_rank(
                    [
                        entry
                        for entry in refined[target[0]]
                        if entry[0] >> (shift - next_shift) == bucket
                    ],
                    rank,
                )
        if pending:
            raise ValueError(
                f"cannot split at an exact size, because {self._key} is not unique"
            )
        return thresholds


def _locate_rank(buckets: Sequence[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the bucket containing ``rank`` and the rank within that bucket."""
    for bucket, count in buckets:
        if rank < count:
            return bucket, rank
        rank -= count
    raise ValueError("the rows changed while they were being split")


def _allocate_proportionally(n_rows: int, sizes: Mapping[str, int]) -> dict[str, int]:
    """Allocate ``n_rows`` in proportion to ``sizes`` by the largest remainder method. Ties go to the smaller label."""
    total = sum(sizes.values())
    allocation = {label: n_rows * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_rows * sizes[label] % total), label)
    )
    for label in by_remainder[: n_rows - sum(allocation.values())]:
        allocation[label] += 1
    return allocation


def _validate_ratios(*ratios: float) -> None:
    if not (min(ratios) >= 0 and math.fsum(ratios) <= 1):
        raise ValueError(
            f"ratios must not be negative or sum to more than 1, but are {ratios}"
        )


def split_three_way(
    rows: DataFrame,
    key: str,
    train_ratio: float = 0.7,
    validation_ratio: float = 0.15,
    seed: Seed = SEED,
) -> DataFrame:
    """Add a ``split`` column. Train and validation each get floor(N * ratio) rows, and test gets the rest."""
    _validate_ratios(train_ratio, validation_ratio)
    order = _RandomOrder(rows, key, seed, F.lit("all"))
    sizes = {
        name: (int(n * train_ratio), int(n * validation_ratio))
        for name, n in order.sizes.items()
    }
    return rows.withColumn("split", index_to_name(SPLITS, order.parts(sizes)))


def three_way_thresholds(
    rows: DataFrame,
    key: str,
    train_ratio: float,
    validation_ratio: float,
    seeds: Sequence[str],
) -> dict[str, list[int]]:
    """Compute the draw thresholds of ``split_three_way`` for multiple seeds, with no extra passes per seed."""
    _validate_ratios(train_ratio, validation_ratio)
    seeded_df = rows.select(
        key,
        F.explode(nested_literal(sorted(set(seeds)), "array<string>")).alias("_seed"),
    )
    order = _RandomOrder(seeded_df, key, F.col("_seed"), F.col("_seed"))
    thresholds = order.cuts(
        {
            seed: (int(n * train_ratio), int(n * validation_ratio))
            for seed, n in order.sizes.items()
        }
    )
    return {
        seed: [
            threshold for threshold in thresholds.get(seed, ()) if threshold is not None
        ]
        for seed in seeds
    }


def split_holdout(
    rows: DataFrame, key: str, test_ratio: float = 0.2, seed: Seed = SEED
) -> DataFrame:
    """Add a ``split`` column. Test gets ceil(N * test_ratio) rows, and train gets the rest."""
    _validate_ratios(test_ratio)
    order = _RandomOrder(rows, key, seed, F.lit("all"))
    sizes = {name: [n - math.ceil(n * test_ratio)] for name, n in order.sizes.items()}
    return rows.withColumn(
        "split", index_to_name(("train", "test"), order.parts(sizes))
    )


def split_stratified(
    rows: DataFrame, key: str, holdout_ratio: float = 0.3, seed: Seed = SEED
) -> DataFrame:
    """Return the labelled rows with a ``split`` stratified by label. Validation and test each get half the holdout."""
    _validate_ratios(holdout_ratio)
    rows = filter_labelled(rows)
    order = _RandomOrder(rows, key, seed, F.col("label"))
    n_holdout = math.ceil(sum(order.sizes.values()) * holdout_ratio)
    holdout_sizes = _allocate_proportionally(n_holdout, order.sizes)
    test_sizes = (
        _allocate_proportionally(math.ceil(n_holdout / 2), holdout_sizes)
        if n_holdout
        else holdout_sizes
    )
    sizes = {
        label: (n - holdout_sizes[label], holdout_sizes[label] - test_sizes[label])
        for label, n in order.sizes.items()
    }
    return rows.withColumn("split", index_to_name(SPLITS, order.parts(sizes)))


def stratified_folds(
    rows: DataFrame, key: str, n_folds: int = 5, seed: Seed = SEED
) -> DataFrame:
    """Return the labelled rows with a ``fold`` column. Fold sizes differ by at most 1, per class and overall."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
    rows = filter_labelled(rows)
    order = _RandomOrder(rows, key, f"folds {seed}", F.col("label"))
    sizes, n_assigned = {}, 0
    for label, n in order.sizes.items():
        # Distribute each class's remainder round-robin, continuing from the fold where the previous class stopped.
        sizes[label] = [
            n // n_folds + ((fold - n_assigned) % n_folds < n % n_folds)
            for fold in range(n_folds - 1)
        ]
        n_assigned += n
    return rows.withColumn("fold", order.parts(sizes))


def filter_by_split(rows: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to any of the given splits."""
    return rows.filter(F.col("split").isin(*splits))


def assign_batches(
    rows: DataFrame, key: str, batch_size: int = 64, epochs: int = 1, seed: Seed = SEED
) -> DataFrame:
    """Repeat each row once per ``epoch`` and assign it a ``batch``, using a new random order for each epoch.

    ``batch`` is null for rows in an incomplete final batch. A row's rank is the row count of all preceding
    draw buckets plus its rank within its own bucket.
    """
    if batch_size < 1 or epochs < 1:
        raise ValueError("the batch size and the number of epochs must be positive")
    n_rows = rows.count()
    bucket_bits = max(8, (n_rows // _BUCKET_ROWS).bit_length())
    bucketed_df = (
        rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
        .withColumn("_draw", random_draw(seed, "epoch", key))
        .withColumn("_bucket", F.shiftright("_draw", 64 - bucket_bits))
    )
    bucket_keys = ["epoch", "_bucket"]
    bucket_offset = F.sum("count").over(
        Window.partitionBy("epoch").orderBy("_bucket")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, bucket_offset.alias("_start"))
    )
    ranked_df = bucketed_df.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy(bucket_keys).orderBy("_draw", key)) - 1,
    )
    batch = F.expr(f"(_start + _place) div {batch_size:d}")
    full_batch = F.when(batch < n_rows // batch_size, batch)
    return ranked_df.join(offsets_df, bucket_keys).select(
        "epoch", *rows.columns, full_batch.alias("batch")
    )

"""Distributed neural network training.

Mini-batch gradient descent updates the weights every few dozen rows, far too often to run a Spark job per step.
Instead, rows are randomly partitioned into shards. Each shard runs mini-batch gradient descent from the same weights,
and the results are averaged and redistributed after every epoch (iterative parameter mixing: McDonald, Hall and Mann,
"Distributed Training Strategies for the Structured Perceptron", 2010). Only weights are transferred between epochs.

On a cluster with a fixed number of task slots, all epochs run in one barrier stage (see ``resident``). Otherwise, or
after a task failure in that stage, each epoch runs as a separate job. Both modes produce the same weights.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, nullcontext
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.models.network import Network, NetworkModel
from formsift.models.passes import examples
from formsift.models.resident import barrier_slots, resident_epochs
from formsift.models.shards import (
    MIN_SHARD_ROWS,
    PARTIALS_SCHEMA,
    tree_sum,
    make_partial_row,
    shard_count,
    sharded,
    shared,
    min_shard_size,
)
from formsift.models.slots import own_slots
from formsift.models.steps import Descent, Hyperparameters, Shard, average_shard_results
from formsift.operators.labels import filter_labelled
from formsift.operators.resuming import fingerprint
from formsift.operators.scaling import Scaler
from formsift.operators.splits import SEED, Seed
from formsift.sources.outputs import Output, read_file, write_file

# Hyperparameter search grid for the network.
NETWORK_GRID = {
    "hidden": (50, 100, 200),
    "rate": (0.0001, 0.001, 0.01),
    "epochs": (50, 100, 200),
    "batch_size": (16, 32, 64),
}

HYPERPARAMETER_SCHEMA = "hidden int, rate double, epochs int, batch_size int"


@dataclass(frozen=True)
class TrainingSet:
    """Sharded rows with a ``label`` and sparse ``features``, plus the scaler and label order used to encode them."""

    rows: DataFrame
    key: str
    n_shards: int
    scaler: Scaler
    labels: Sequence[str]

    def narrowed_to(self, rows: DataFrame) -> "TrainingSet":
        """Return a subset with the same sharding. ``rows`` must derive from ``self.rows`` by projections and filters."""
        return replace(self, rows=rows)

    def descent(self, params: Hyperparameters, seed: Seed) -> Descent:
        """Build the gradient descent configuration for this training set's features and labels."""
        return Descent.of(self.scaler.size, len(self.labels), params, seed)

    def model(self, network: Network) -> NetworkModel:
        """Bundle a network with the scaler and labels it was trained with."""
        return NetworkModel(network, self.scaler, self.labels)


@contextmanager
def training_set(
    rows: DataFrame,
    key: str,
    scaler: Scaler,
    labels: Sequence[str],
    n_shards: int | None = None,
) -> Iterator[TrainingSet]:
    """Shuffle the labelled rows into shards once, for reuse across training runs."""
    rows = filter_labelled(rows)
    n_shards = n_shards or shard_count(rows.count())
    with sharded(rows, key, n_shards) as shards:
        yield TrainingSet(shards, key, n_shards, scaler, labels)


def initialize_network(
    data: TrainingSet, params: Hyperparameters, seed: Seed = SEED
) -> Network:
    """Return the randomly initialized network for the given seed."""
    return data.descent(params, seed).start()


def _train_shards(
    shards: DataFrame, scaler: Scaler, descent: Descent, weights: Broadcast, epoch: int
) -> DataFrame:
    """Run one training epoch on each shard."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(
            TaskContext.get().partitionId(), pa.concat_batches(list(batches)), scaler
        )
        result, losses = shard.train(descent, weights.value, epoch)
        yield make_partial_row(result, losses=pa.array([losses]))

    return shards.mapInArrow(
        train_partition, f"{PARTIALS_SCHEMA}, losses array<double>"
    )


@contextmanager
def _shards_with_full_batches(
    data: TrainingSet, batch_size: int
) -> Iterator[tuple[DataFrame, int, int]]:
    """Merge shards until each has a full batch, then yield the examples, shard count and smallest shard size."""
    n_shards = data.n_shards
    while (min_size := min_shard_size(data.rows, data.key, n_shards)) < batch_size:
        n_shards //= 2
        if not n_shards:
            raise ValueError(
                "no batch is full: there are too few training rows for this batch size"
            )
    with (
        nullcontext(data.rows)
        if n_shards == data.n_shards
        else sharded(data.rows, data.key, n_shards)
    ) as shards:
        yield examples(shards, data.labels), n_shards, min_size


@contextmanager
def _cache_and_log_losses(
    results: DataFrame, log: Output, epoch: int
) -> Iterator[None]:
    """Write per-shard losses and cache the results until the context exits, so the epoch is not recomputed."""
    try:
        with log.new_version(epoch) as version:
            version.write(
                "losses",
                results.persist().select(F.lit(epoch).alias("epoch"), "task", "losses"),
            )
        yield
    finally:
        results.unpersist()


class EpochResult(NamedTuple):
    """The model after an epoch and that epoch's mean batch loss."""

    number: int
    model: NetworkModel
    mean_loss: float


def _run_epochs(
    data: TrainingSet,
    network: Network,
    last_epoch: int,
    params: Hyperparameters,
    seed: Seed,
    log: Output | None = None,
) -> Iterator[EpochResult]:
    """Run the shared training loop, resuming after ``last_epoch`` and averaging the shard weights once per epoch."""
    spark, descent = data.rows.sparkSession, data.descent(params, seed)

    def finish_epoch(total: np.ndarray) -> EpochResult:
        nonlocal network, last_epoch
        weights, mean_loss = average_shard_results(total)
        network, last_epoch = Network(descent.shape, weights), last_epoch + 1
        return EpochResult(last_epoch, data.model(network), mean_loss)

    with _shards_with_full_batches(data, params.batch_size) as (
        shards,
        n_shards,
        min_size,
    ):
        epochs, slots = range(last_epoch + 1, params.epochs + 1), barrier_slots(spark)
        # Running several shards per task requires a shuffle, which is worthwhile when shards are expensive to decode.
        if (
            len(epochs) > 1
            and slots
            and (n_shards <= slots or min_size >= MIN_SHARD_ROWS)
        ):
            slots = (
                own_slots(spark, n_shards, slots)
                if min_size >= MIN_SHARD_ROWS
                else slots
            )
            with log.new_version(last_epoch) if log else nullcontext() as version:
                losses_path = version and f"{version.path}/losses"
                totals = resident_epochs(
                    shards,
                    n_shards,
                    data.scaler,
                    descent,
                    network.weights,
                    epochs,
                    losses_path,
                    slots,
                )
                with closing(totals):
                    yield from map(finish_epoch, totals)
        while last_epoch < params.epochs:
            with shared(spark, network.weights.astype(np.float32)) as weights:
                results = _train_shards(
                    shards, data.scaler, descent, weights, last_epoch + 1
                )
                with (
                    _cache_and_log_losses(results, log, last_epoch + 1)
                    if log
                    else nullcontext()
                ):
                    total = tree_sum(results, n_shards, descent.shape.size + 2)
            yield finish_epoch(total)


def fit_epoch_by_epoch(
    data: TrainingSet,
    params: Hyperparameters = Hyperparameters(),
    seed: Seed = SEED,
    log: Output | None = None,
) -> Iterator[EpochResult]:
    """Train a new network with mini-batch gradient descent on mean cross-entropy, yielding each epoch's result.

    Every epoch reshuffles each shard and drops its last batch if incomplete.
    Pass a new directory as ``log`` to record per-batch losses for ``read_batch_losses``.
    """
    return _run_epochs(
        data, initialize_network(data, params, seed), 0, params, seed, log
    )


def read_batch_losses(log: Output) -> DataFrame:
    """Read the ``loss`` for each ``epoch``, ``shard`` and ``batch`` from a training log."""
    shard_losses = log.read_all("losses", "epoch int, task int, losses array<double>")
    # Deduplicate: an epoch is retried after a task failure, so the other shards log it twice.
    shard_losses = shard_losses.dropDuplicates(["epoch", "task"])
    return shard_losses.select("epoch", "task", F.posexplode("losses")).toDF(
        "epoch", "shard", "batch", "loss"
    )


def fit_network(
    data: TrainingSet, params: Hyperparameters = Hyperparameters(), seed: Seed = SEED
) -> NetworkModel:
    """Run ``fit_epoch_by_epoch`` to completion and return the final model."""
    return deque(fit_epoch_by_epoch(data, params, seed), maxlen=1).pop().model


def fit_with_checkpoints(
    data: TrainingSet,
    output: Output,
    params: Hyperparameters = Hyperparameters(),
    seed: Seed = SEED,
) -> NetworkModel:
    """Train like ``fit_network``, checkpointing after every epoch and resuming from the latest complete checkpoint.

    Shuffling is determined by the seed and epoch number, so the weights are the only state that needs saving.
    """
    spark = output.spark
    network = initialize_network(data, params, seed)
    last_epoch = 0
    data_config = (
        data.n_shards,
        list(data.labels),
        data.scaler.mean.astype(np.float32).tolist(),
    )
    checkpoint_dir = output / fingerprint(
        data.rows, params._replace(epochs=0), seed, *data_config
    )
    if checkpoints := [
        version
        for version in checkpoint_dir.versions()
        if version.number <= params.epochs
    ]:
        weights = np.frombuffer(
            read_file(spark, f"{checkpoints[-1].path}/weights"), "<f8"
        )
        network = network._replace(weights=weights)
        last_epoch = checkpoints[-1].number
    for epoch in _run_epochs(data, network, last_epoch, params, seed):
        network = epoch.model.network
        with checkpoint_dir.new_version(epoch.number) as version:
            write_file(
                spark,
                f"{version.path}/weights",
                network.weights.astype("<f8").tobytes(),
            )
    return data.model(network)

"""Tests that all training strategies apply the same gradient steps.

The strategies are in-memory shards, one job per epoch, networks trained in groups, and one task per trial.
"""

import numpy as np
import pyarrow as pa
import pytest

from formsift.functions.scrambling import xxhash64
from formsift.models import shards
from formsift.models.steps import Descent, Hyperparameters, Shard, average_shard_results
from formsift.operators.scaling import Scaler
from formsift.operators.splits import random_draw, seed_hashes, split_three_way
from formsift.sources.tables import create_small_table
from tests import dense_network

FAST_TRAINING_CONFIG = Hyperparameters(hidden=16, rate=0.1, epochs=4, batch_size=16)
SPLIT_RATIOS = (0.6, 0.2)


@pytest.mark.parametrize(
    "setting",
    [
        Hyperparameters(7, 0.05, 1, 5),
        Hyperparameters(500, 0.05, 1, 65),
        Hyperparameters(7, 0.05, 1, 1_100),
    ],
)
def test_sparse_steps_match_dense_reference(setting):
    rng = np.random.default_rng(0)
    raw = rng.normal(1, 1, (1_203, 40)) * (
        rng.random((1_203, 40)) < np.geomspace(0.003, 1, 40)
    )
    raw[:, :3], raw[7, 3:] = (
        np.column_stack(
            [np.zeros(1_203), np.full(1_203, 4), rng.normal(1e6, 1, 1_203)]
        ),
        0,
    )
    scaler = Scaler(np.zeros(40), np.zeros(40), raw.mean(0), raw.std(0))
    targets = rng.integers(3, size=1_203)
    vectors = pa.array(
        [{"indices": np.flatnonzero(row), "values": row[row != 0]} for row in raw]
    )
    descent = Descent.of(40, 3, setting, 1)
    examples = pa.record_batch({"features": vectors, "target": targets})
    result, losses = Shard(2, examples, scaler).train(
        descent, descent.start().weights, epoch=1
    )

    tensors = descent.shape.views(descent.start().weights)
    scaled = (raw - scaler.mean) / scaler.divisor
    order = descent.generator(1, 2).permutation(1_203)[
        : 1_203 - 1_203 % setting.batch_size
    ]
    for batch, actual_loss in zip(
        order.reshape(-1, setting.batch_size), losses, strict=True
    ):
        tensors, expected_loss = dense_network.apply_gradient_step(
            tensors, scaled[batch], targets[batch], setting.rate
        )
        assert actual_loss == pytest.approx(expected_loss, rel=1e-4)
    for name, tensor in descent.shape.views(average_shard_results(result)[0]).items():
        np.testing.assert_allclose(tensor, tensors[name], atol=2e-5)


def test_numpy_random_draws_match_spark(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63)]
    seeds = ["42", "é (1, 2)"]
    spark_draws_df = create_small_table(spark, zip(keys), "key bigint").select(
        *(random_draw(seed, "key") for seed in seeds)
    )
    numpy_draws = [xxhash64(np.array(keys), seed) for seed in seed_hashes(spark, seeds)]
    assert np.array_equal(np.transpose(spark_draws_df.collect()), numpy_draws)

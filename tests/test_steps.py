"""Tests that sparse gradient steps skip most zero multiplications and match a dense reference network."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from formsift.models import steps
from formsift.models.steps import Descent, Hyperparameters, Shard, average_shard_results
from formsift.operators.scaling import Scaler
from tests import dense_network

N_ROWS, WIDTH = 330, 200


def make_shard_with_densities(densities):
    """Return a shard with the given fraction of nonzero rows per feature, and its scaled dense matrix."""
    rng = np.random.default_rng(0)
    raw = rng.normal(0, 1, (N_ROWS, WIDTH)) * (rng.random((N_ROWS, WIDTH)) < densities)
    scaler = Scaler(np.zeros(WIDTH), np.zeros(WIDTH), raw.mean(0), raw.std(0))
    vectors = pa.array(
        [{"indices": np.flatnonzero(row), "values": row[row != 0]} for row in raw]
    )
    examples = pa.record_batch(
        {"features": vectors, "target": rng.integers(3, size=N_ROWS)}
    )
    return Shard(0, examples, scaler), (raw - scaler.mean) / scaler.divisor


def test_sparse_step_uses_far_fewer_terms_than_full_batch_matmul():
    shard, _ = make_shard_with_densities(0.015)
    for blocks, (columns, shared_inputs, singleton_rows, _) in shard._batches(
        np.arange(320).reshape(-1, 64), 16
    ):
        n_terms = (
            sum(inputs.size for _, inputs in blocks)
            + shared_inputs.size
            + len(singleton_rows)
        )
        assert n_terms < 0.5 * 2 * 64 * len(columns)


@pytest.mark.parametrize(
    "shares",
    [0, 0.015, 1, np.geomspace(0.003, 1, WIDTH)],
    ids=["none", "rare", "all", "mixed"],
)
@pytest.mark.parametrize(
    "hidden, batch_size, chunk_cells",
    [(9, 64, 2_000), (9, 64, 1), (1, 16, 10**6), (5, 1, 10**6)],
)
def test_blockwise_steps_match_dense_reference(
    monkeypatch, shares, hidden, batch_size, chunk_cells
):
    monkeypatch.setattr(steps, "_CHUNK_CELLS", chunk_cells)
    (shard, scaled), descent = make_shard_with_densities(shares), Descent.of(
        WIDTH, 3, Hyperparameters(hidden, 0.01, 1, batch_size), 1
    )
    result, losses = shard.train(descent, descent.start().weights, epoch=1)

    tensors = descent.shape.views(descent.start().weights)
    order = descent.generator(1, 0).permutation(N_ROWS)[: N_ROWS - N_ROWS % batch_size]
    for batch, actual_loss in zip(order.reshape(-1, batch_size), losses, strict=True):
        tensors, expected_loss = dense_network.apply_gradient_step(
            tensors, scaled[batch], shard.targets[batch], 0.01
        )
        assert actual_loss == pytest.approx(expected_loss, rel=1e-4)
    for name, tensor in descent.shape.views(average_shard_results(result)[0]).items():
        np.testing.assert_allclose(tensor, tensors[name], atol=5e-6)


def test_output_layer_updates_in_place_with_zero_gradient_for_inactive_units():
    rng = np.random.default_rng(0)
    batch_size = 64
    n_hidden = 200
    output_weights, pre_activations = (
        rng.normal(0, 0.1, shape).astype(np.float32)
        for shape in (3 * n_hidden + 3, (batch_size, n_hidden))
    )
    pre_activations[:, 0], targets = 0, rng.integers(3, size=batch_size)
    # With an identity input matrix, the first layer's weights equal the pre-activations and share their gradients.
    first_layer = {"w1": pre_activations.T.astype(float), "b1": np.zeros((n_hidden, 1))}
    second_layer = {
        "w2": output_weights[:-3].reshape(3, -1),
        "b2": output_weights[-3:, None],
    }
    expected, _ = dense_network.apply_gradient_step(
        first_layer | second_layer, np.eye(batch_size), targets, 0.5
    )

    step = steps._make_output_layer_step(output_weights, pre_activations, 0.5)
    one_hot_targets = np.eye(3, dtype=np.float32).take(targets, 1)
    probabilities = np.empty_like(one_hot_targets)
    tracemalloc.start()
    try:
        gradients, (_, peak_bytes) = (
            step(one_hot_targets, probabilities),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < pre_activations.size
    np.testing.assert_allclose(
        gradients, (first_layer["w1"] - expected["w1"]).T, atol=1e-8
    )
    np.testing.assert_allclose(
        output_weights, np.append(expected["w2"], expected["b2"]), atol=1e-7
    )


@pytest.mark.parametrize(
    "shares",
    [0, 0.015, 1, np.geomspace(0.003, 1, WIDTH)],
    ids=["none", "rare", "all", "mixed"],
)
@pytest.mark.parametrize("hidden, batch_size", [(50, 16), (5, 7), (200, 32), (8, 21)])
def test_small_batch_matrix_is_built_once(monkeypatch, shares, hidden, batch_size):
    built_row_counts = []
    build_matrix = steps._ChunkLayout._matrix
    monkeypatch.setattr(
        steps._ChunkLayout,
        "_matrix",
        lambda *args: built_row_counts.append(len(args[1].common))
        or build_matrix(*args),
    )
    monkeypatch.setattr(steps, "_CHUNK_ROWS", 128)
    (shard, scaled), descent = make_shard_with_densities(shares), Descent.of(
        WIDTH, 3, Hyperparameters(hidden, 0.01, 1, batch_size), 1
    )
    result, _ = shard.train(descent, descent.start().weights, epoch=1)

    tensors = descent.shape.views(descent.start().weights)
    order = descent.generator(1, 0).permutation(N_ROWS)[: N_ROWS - N_ROWS % batch_size]
    for batch in order.reshape(-1, batch_size):
        tensors, _ = dense_network.apply_gradient_step(
            tensors, scaled[batch], shard.targets[batch], 0.01
        )
    for name, tensor in descent.shape.views(average_shard_results(result)[0]).items():
        np.testing.assert_allclose(tensor, tensors[name], atol=5e-6)
    assert sum(built_row_counts) == len(order)

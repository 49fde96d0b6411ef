"""Check that the batched matrix multiplication used in full network passes matches row-by-row results."""

import numpy as np
import pyarrow as pa
import pytest

from formsift.models.network import FoldedNetwork, Network, NetworkShape
from formsift.operators.scaling import Scaler
from tests import dense_network


@pytest.mark.parametrize(
    "width, share, n_common",
    [(40, 0.2, 40), (900, 0.001, 0), (900, [0.5, 0.001] * 450, 450)],
)
def test_gradient_matches_reference_for_dense_and_sparse_columns(
    width, share, n_common
):
    rng = np.random.default_rng(0)
    features = rng.normal(1, 1, (300, width)) * (rng.random((300, width)) < share)
    scaler = Scaler(np.zeros(width), np.zeros(width), features.mean(0), features.std(0))
    targets = rng.integers(3, size=300)
    vectors = pa.array(
        [{"indices": np.flatnonzero(row), "values": row[row != 0]} for row in features]
    )
    assert len(scaler.sparse(vectors).for_sums().common) == n_common

    shape, weights = network = Network.random(NetworkShape(width, 7, 3), rng)
    folded_network = FoldedNetwork(network, scaler)
    folded_network.backpropagate(vectors, targets)
    expected, _ = dense_network.apply_gradient_step(
        shape.views(weights), (features - scaler.mean) / scaler.divisor, targets, 1.0
    )
    for name, tensor in shape.views(weights - folded_network.gradient() / 300).items():
        np.testing.assert_allclose(tensor, expected[name], atol=1e-13)

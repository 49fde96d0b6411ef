import numpy as np
import pytest

from formsift.models import shards, training
from formsift.models.network import Network, NetworkModel, NetworkShape
from formsift.models.training import Hyperparameters
from formsift.operators.features import assemble_features
from formsift.operators.metrics import accuracy
from formsift.operators.scaling import Scaler
from formsift.sources.tables import read_table, create_small_table
from tests.comparing import collect_sorted_rows

FAST_TRAINING_CONFIG = Hyperparameters(hidden=16, rate=0.1, epochs=4, batch_size=16)


def rows_to_tensors(rows):
    """Convert (tensor, row, column, value) rows into matrices keyed by tensor name."""
    rows = sorted(map(tuple, rows))
    shapes = {name: (row + 1, column + 1) for name, row, column, _ in rows}
    return {
        name: np.reshape([row[3] for row in rows if row[0] == name], shape)
        for name, shape in shapes.items()
    }


@pytest.fixture
def job_per_epoch(monkeypatch):
    """Simulate a cluster with fewer task slots than shards."""
    monkeypatch.setattr(training, "barrier_slots", lambda _: 0)


def make_unscaled_model(weights):
    return NetworkModel(
        Network(NetworkShape(2, 2, 2), np.array(weights, float)),
        Scaler(*np.zeros((4, 2))),
        ["a", "b"],
    )


def make_labeled_points(spark, *rows):
    return assemble_features(
        create_small_table(spark, rows, "label string, x double, y double"),
        keep=["label"],
    )


def test_probabilities_stay_finite_for_extreme_inputs(spark):
    large_weight_model = make_unscaled_model([0, 0, 0, 0, 50, 0, 0, 50, 50, 0, 0, 50])
    predictions_df = large_weight_model.predict(
        make_labeled_points(
            spark, ("1", 1e308, 3), ("2", -1e308, 1e4), ("3", float("inf"), None)
        )
    )
    assert collect_sorted_rows(predictions_df) == [
        ("1", [1, 0], "a"),
        ("2", [0, 1], "b"),
        ("3", [0.5, 0.5], "a"),
    ]


@pytest.mark.parametrize(
    "damage",
    ["in_index < 434", "tensor <> 'b2'", "NOT (tensor = 'w2' AND in_index = 7)"],
)
def test_rejects_network_with_wrong_shape(spark, small_data, damage):
    with pytest.raises(ValueError, match="does not fit 435 features"):
        Network.from_table(
            read_table(spark, small_data, "network_weights").filter(damage), 435, 3
        )


def test_initial_weights_scale_inversely_with_fan_in():
    network = Network.random(NetworkShape(400, 2000, 3), np.random.default_rng(0))
    tensors = network.shape.views(network.weights)
    assert [tensors[name].std() for name in ("w1", "b1", "w2")] == pytest.approx(
        [2 / 400, 2 / 400, 2 / 2000], rel=0.05
    )


def test_shard_size_stays_bounded_as_row_count_grows():
    assert [shards.shard_count(n_rows) for n_rows in (0, 1_644, 12_000, 120_000)] == [
        1,
        1,
        2,
        8,
    ]
    assert 10**12 / shards.shard_count(10**12) <= shards.MAX_SHARD_ROWS

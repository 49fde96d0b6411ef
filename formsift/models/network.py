"""Weights, gradients and scoring for a neural network with one hidden ReLU layer and a softmax output."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.operators.labels import load_labels, save_labels
from formsift.operators.matrices import InputMatrix, to_list_array, iter_chunks
from formsift.operators.metrics import PROBABILITY_FLOOR, predict_from_logits
from formsift.operators.scaling import Scaler
from formsift.operators.sizing import arrow_at_most
from formsift.sources.outputs import Version
from formsift.sources.tables import SCHEMAS

# Key columns that uniquely identify a weight in a table.
WEIGHT_KEY = ("tensor", "out_index", "in_index")

# The size is capped because every task holds the whole network in memory.
MAX_WEIGHTS = 8_000_000


def softmax_losses(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class probabilities and cross-entropy loss of each row."""
    probs = np.exp(logits - logits.max(axis=1, keepdims=True))
    probs /= probs.sum(axis=1, keepdims=True)
    return probs, -np.log(
        np.maximum(probs[np.arange(len(targets)), targets], PROBABILITY_FLOOR)
    )


class NetworkShape(NamedTuple):
    """The number of units in each layer."""

    inputs: int
    hidden: int
    outputs: int

    @property
    def tensors(self) -> dict[str, tuple[int, int]]:
        """The shape of each tensor, in the order they are stored in the flat weight vector."""
        n_inputs, n_hidden, n_outputs = self
        return {
            "b1": (n_hidden, 1),
            "b2": (n_outputs, 1),
            "w1": (n_hidden, n_inputs),
            "w2": (n_outputs, n_hidden),
        }

    @property
    def size(self) -> int:
        """The number of weights and biases."""
        return sum(n_rows * n_cols for n_rows, n_cols in self.tensors.values())

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return a zero-copy view of each tensor in a flat vector."""
        views, offset = {}, 0
        for name, (n_rows, n_cols) in self.tensors.items():
            views[name] = flat[offset : offset + n_rows * n_cols].reshape(
                n_rows, n_cols
            )
            offset += n_rows * n_cols
        return views

    def weight_keys(self) -> pa.Table:
        """Return the ``WEIGHT_KEY`` of each entry of a flat vector. The keys are already sorted."""
        names = pa.concat_arrays(
            [
                pa.repeat(name, n_rows * n_cols)
                for name, (n_rows, n_cols) in self.tensors.items()
            ]
        )
        indices = np.hstack(
            [
                np.indices(shape, np.int64).reshape(2, -1)
                for shape in self.tensors.values()
            ]
        )
        return pa.table(dict(zip(WEIGHT_KEY, (names, *indices))))

    def to_table(self, spark: SparkSession, **vectors: np.ndarray) -> DataFrame:
        """Return one row per weight, with its ``WEIGHT_KEY`` and a column for each flat vector."""
        arrays = {
            name: [tensor.ravel() for tensor in self.views(flat).values()]
            for name, flat in vectors.items()
        }
        widths = [n_cols for _, n_cols in self.tensors.values()]
        tensors_df = spark.createDataFrame(
            pa.table({"tensor": list(self.tensors), "width": widths, **arrays})
        ).coalesce(1)
        exploded_df = tensors_df.select(
            "tensor", "width", F.posexplode(F.arrays_zip(*vectors)).alias("at", "entry")
        )
        return exploded_df.selectExpr(
            "tensor", "at div width AS out_index", "at % width AS in_index", "entry.*"
        )


class PassResult(NamedTuple):
    """Per-row loss, prediction correctness, and loss gradient with respect to the hidden pre-activations."""

    losses: np.ndarray
    correct: np.ndarray
    slopes: np.ndarray


class Network(NamedTuple):
    """All weights and biases in one flat vector, which is easy to broadcast, update and average."""

    shape: NetworkShape
    weights: np.ndarray

    @classmethod
    def random(cls, shape: NetworkShape, rng: np.random.Generator) -> "Network":
        """Initialize weights and biases from a normal distribution with mean 0 and standard deviation 2 / fan-in."""
        if shape.size > MAX_WEIGHTS:
            raise ValueError(f"more than {MAX_WEIGHTS:,} weights")
        weights = rng.standard_normal(shape.size)
        for name, tensor in shape.views(weights).items():
            tensor *= 2 / (shape.inputs if name.endswith("1") else shape.hidden)
        return cls(shape, weights)

    @classmethod
    def from_table(cls, df: DataFrame, inputs: int, outputs: int) -> "Network":
        """Load a table with exactly one row per weight. Raise ``ValueError`` if the input or output size differs."""
        rows = arrow_at_most(df, MAX_WEIGHTS, "weights").sort_by(
            [(column, "ascending") for column in WEIGHT_KEY]
        )
        shape = NetworkShape(inputs, rows["tensor"].to_pylist().count("b1"), outputs)
        expected_keys = shape.weight_keys()
        if not all(rows[column].equals(expected_keys[column]) for column in WEIGHT_KEY):
            raise ValueError(
                f"the network does not fit {inputs} features and {outputs} classes: with {shape.hidden} hidden units "
                f"it needs each entry of {shape.tensors} once, {shape.size:,} in all, and has {len(rows):,} rows"
            )
        return cls(shape, rows["weight"].to_numpy())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight, using the ``network_weights`` schema."""
        return self.shape.to_table(spark, weight=self.weights)

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and logits for a dense matrix with one scaled row per form."""
        tensors = self.shape.views(self.weights)
        hidden = inputs @ tensors["w1"].T
        hidden += tensors["b1"].T
        np.maximum(hidden, 0, out=hidden)
        return hidden, hidden @ tensors["w2"].T + tensors["b2"].T


class FoldedNetwork:
    """A network for sparse rows, whose cost scales with the number of stored entries rather than features.

    The scaler's shift is folded into the hidden bias and applied to the gradient only once, at the end.
    ``extra_preacts`` is the contribution of inputs stored elsewhere, and is added to the hidden pre-activations.
    """

    def __init__(self, network: Network, scaler: Scaler):
        b1, self._b2, w1, self._w2 = network.shape.views(network.weights).values()
        self._w1 = np.ascontiguousarray(w1.T)
        self._b1 = b1[:, 0] + w1 @ scaler.shift
        self._scaler = scaler
        self._sums = [
            np.zeros(tensor.shape)
            for tensor in (self._b1, self._b2[:, 0], self._w1, self._w2)
        ]

    def layers(
        self, inputs: InputMatrix, extra_preacts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and logits for a chunk of rows prepared by the scaler."""
        hidden = inputs.times(self._w1)
        hidden += self._b1
        if extra_preacts is not None:
            hidden += extra_preacts
        np.maximum(hidden, 0, out=hidden)
        # Multiply each row as a separate matrix, so that rounding does not depend on the other rows in the batch.
        return hidden, (hidden[:, None] @ self._w2.T)[:, 0] + self._b2.T

    def logits(
        self, vectors: pa.StructArray, extra_preacts: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute logits for unscaled sparse vectors, one chunk at a time."""
        logits = np.empty((len(vectors), len(self._b2)))
        start = 0
        for chunk in iter_chunks(vectors):
            row_slice = slice(start, start := start + len(chunk))
            logits[row_slice] = self.layers(
                self._scaler.sparse(chunk),
                None if extra_preacts is None else extra_preacts[row_slice],
            )[1]
        return logits

    def _backwards(
        self, inputs: InputMatrix, targets: np.ndarray, extra_preacts: np.ndarray | None
    ) -> tuple:
        hidden, logits = self.layers(inputs, extra_preacts)
        logit_grad, losses = softmax_losses(logits, targets)
        logit_grad[np.arange(len(targets)), targets] -= 1
        return (
            hidden,
            logit_grad,
            PassResult(
                losses,
                logits.argmax(axis=1) == targets,
                (logit_grad @ self._w2) * (hidden > 0),
            ),
        )

    def slopes(
        self,
        inputs: InputMatrix,
        targets: np.ndarray,
        extra_preacts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the same pre-activation gradients as ``backpropagate``, without accumulating into ``gradient``."""
        return self._backwards(inputs, targets, extra_preacts)[-1].slopes

    def backpropagate(
        self,
        vectors: pa.StructArray,
        targets: np.ndarray,
        extra_preacts: np.ndarray | None = None,
    ) -> PassResult:
        """Run the forward and backward passes on a chunk of rows and accumulate into ``gradient``."""
        inputs = self._scaler.sparse(vectors).for_sums()
        hidden, logit_grad, result = self._backwards(inputs, targets, extra_preacts)
        b1_grad, b2_grad, w1_grad, w2_grad = self._sums
        b1_grad += result.slopes.sum(axis=0)
        b2_grad += logit_grad.sum(axis=0)
        w2_grad += logit_grad.T @ hidden
        inputs.add_transposed_times(result.slopes, w1_grad)
        return result

    def listed_sums(self) -> np.ndarray:
        """Return the input to ``gradient_from_sums``. Unseen features leave runs of zeros, which compress in a shuffle."""
        return np.concatenate([tensor.ravel() for tensor in self._sums])

    def gradient(self) -> np.ndarray:
        """Return the gradient of the cross-entropy summed over all rows so far, ordered like the network's weights."""
        return gradient_from_sums(
            self.listed_sums(),
            NetworkShape(*self._w1.shape, len(self._b2)),
            self._scaler,
        )


def gradient_from_sums(
    grad_sums: np.ndarray, shape: NetworkShape, scaler: Scaler
) -> np.ndarray:
    """Compute the gradient from one folded network's ``listed_sums``, or from their total over several networks."""
    b1_grad, b2_grad, w1_grad, w2_grad = shape.views(grad_sums).values()
    w1_grad = w1_grad.reshape(shape.inputs, shape.hidden).T + np.outer(
        b1_grad, scaler.shift
    )
    return np.concatenate(
        [tensor.ravel() for tensor in (b1_grad, b2_grad, w1_grad, w2_grad)]
    )


@dataclass(frozen=True)
class NetworkModel:
    """A network with its feature scaler and class labels."""

    network: Network
    scaler: Scaler
    labels: Sequence[str]

    @classmethod
    def from_weights(
        cls, weights_df: DataFrame, scaler: Scaler, labels: Sequence[str]
    ) -> "NetworkModel":
        """Build a model from a weights table, whose dimensions must match the scaler and labels."""
        return cls(
            Network.from_table(weights_df, scaler.size, len(labels)), scaler, labels
        )

    @classmethod
    def load(cls, version: Version) -> "NetworkModel":
        """Load a model written by ``save``."""
        weights_df = version.read("network_weights", SCHEMAS["network_weights"])
        return cls.from_weights(
            weights_df, Scaler.from_table(version.read("scaler")), load_labels(version)
        )

    def save(self, version: Version) -> None:
        """Write the ``network_weights``, ``scaler`` and ``labels`` tables."""
        version.write("network_weights", self.network.to_table(version.spark))
        version.write("scaler", self.scaler.to_table(version.spark))
        save_labels(version, self.labels)

    def predict(self, df: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame, replacing sparse ``features`` with ``probabilities`` and ``predicted``."""
        folded_network = FoldedNetwork(self.network, self.scaler)

        @F.arrow_udf("array<double>")
        def compute_logits(vectors: pa.Array) -> pa.Array:
            return to_list_array(folded_network.logits(vectors))

        scored_df = predict_from_logits(
            df.withColumn("logits", compute_logits("features")), self.labels
        )
        return scored_df.drop("features", "logits", "predicted_index")

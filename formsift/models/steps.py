"""One epoch of mini-batch gradient descent on a single shard, in float32. Shared by all training paths.

A scaled row is a sparse row s plus the scaler's ``shift`` z. Each first-layer update is a linear combination of the
batch's rows, so over an epoch z contributes z times a single vector u, which is also the total bias update. With
a = s @ z + (z @ z + 1) / 2, the pre-activation is s @ V + a * u + c, and a step updates V along s, u along 1 and c along a.
Appending a and 1 to each row as two extra features lets a step update only the weights of features present in its batch.

Most of those features occur in only one or two rows, so a dense matrix of the whole batch would be almost all zeros.
Pre-activations are therefore computed in sub-batches, and a singleton feature (one that occurs in a single row) gets its
gradient from that row alone. This needs separate forward and backward layouts. For small batches that overhead outweighs
the savings, so they use a single dense matrix.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formsift.models.network import Network, NetworkShape
from formsift.operators.metrics import PROBABILITY_FLOOR
from formsift.operators.scaling import Scaler
from formsift.operators.splits import Seed

# Batch layouts are built in chunks, limited to this many rows and this many cells (see ``_ChunkLayout``).
_CHUNK_ROWS = 4096
_CHUNK_CELLS = 1 << 20

# Sub-batch size for computing hidden pre-activations, used when it divides the batch size.
_PART_ROWS = 16

# Batches up to this size use one matrix for both the forward and backward passes. Above ``_PART_ROWS``, the hidden size
# must be a multiple of four: OpenBLAS rounds leftover units differently by feature position, which would change the weights.
_WHOLE_ROWS = 32

# A feature is stored as a dense column if it occurs in more than one in this many of a shard's rows.
_DENSE_INPUT_RATIO = 6

# Batch size for classifying a shard's rows.
_JUDGED_ROWS = 64

# Minimum weight magnitude assumed by the rounding error bound, so that it also covers underflow.
_MIN_MAGNITUDE = 1e-10

# An error bound below this value guarantees that no sum has overflowed.
_MAX_ERROR_BOUND = 1e20


class Hyperparameters(NamedTuple):
    """Tunable training parameters. The defaults are the values currently in use."""

    hidden: int = 200
    rate: float = 0.01
    epochs: int = 200
    batch_size: int = 64


class Descent(NamedTuple):
    """The configuration that, together with the data, fully determines a training run."""

    shape: NetworkShape
    setting: Hyperparameters
    seed: Seed

    @classmethod
    def of(
        cls, n_inputs: int, n_classes: int, hyperparams: Hyperparameters, seed: Seed
    ) -> "Descent":
        """Create a training configuration, taking the hidden layer size from the hyperparameters."""
        if min(hyperparams) <= 0:
            raise ValueError(f"every parameter must be positive: {hyperparams}")
        return cls(
            NetworkShape(n_inputs, hyperparams.hidden, n_classes), hyperparams, seed
        )

    def generator(self, *seed_parts: Seed) -> np.random.Generator:
        """Return a random number generator determined only by the seed and ``seed_parts``."""
        return np.random.default_rng(
            int.from_bytes(
                hashlib.sha256(repr((self.seed, *seed_parts)).encode()).digest()
            )
        )

    def start(self) -> Network:
        """Return the randomly initialized network that training starts from."""
        return Network.random(self.shape, self.generator("start"))


def average_shard_results(total: np.ndarray) -> tuple[np.ndarray, float]:
    """Return an epoch's averaged weights and mean loss, given the sum of its shard results."""
    if not np.isfinite(total).all():
        raise ArithmeticError("the training diverged; try a lower rate")
    return total[:-2] / total[-1], float(total[-2] / total[-1])


def encode_shard_result(result: np.ndarray) -> np.ndarray:
    """Serialize a shard's epoch result in half the bytes. This is lossless because the weights are trained in float32."""
    weights = (result[:-2] / max(result[-1], 1)).astype(np.float32)
    return np.append(result[-2:].view(np.uint8), weights.view(np.uint8))


def decode_shard_result(content: pa.Buffer) -> np.ndarray:
    """Deserialize a result produced by ``encode_shard_result``."""
    totals = np.frombuffer(content, count=2)
    weights = np.frombuffer(content, np.float32, offset=16)
    return np.append(np.multiply(weights, totals[-1], dtype=np.float64), totals)


class _Chunk(NamedTuple):
    """A chunk of rows, with the shard's frequent features in a dense matrix and the rest in sparse COO format."""

    common: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _aligned_zeros(n_rows: int, length: int) -> np.ndarray:
    """Allocate a zero matrix aligned to a CPU cache line, for faster SIMD loads."""
    buffer = np.zeros(n_rows * length + 16, np.float32)
    return buffer[-buffer.ctypes.data % 64 // 4 :][: n_rows * length].reshape(
        n_rows, length
    )


def _split_at_offsets(array: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    ends = ends.tolist()
    return [array[start:end] for start, end in zip([0, *ends], ends)]


class _ChunkLayout:
    """Packs chunks of ``n_rows`` into one matrix per group of ``size`` rows. A *cell* is a (group, feature) pair."""

    def __init__(self, n_rows: int, size: int, width: int, dense_columns: np.ndarray):
        group_ids, self._in_group = np.divmod(np.arange(n_rows), size)
        self._size = size
        self._width = width
        self._starts = group_ids * width
        self._ends, self._common = (
            self._starts[::size] + width,
            self._starts[::size, None] + dense_columns,
        )
        self._is_common, self._places = np.zeros(self._ends[-1], bool), np.empty(
            self._ends[-1], np.intp
        )
        self._is_common[self._common] = True

    def _with_common(self, cells: np.ndarray) -> np.ndarray:
        is_active = self._is_common.copy()
        is_active[cells] = True
        return is_active

    def _columns(self, cells: np.ndarray) -> np.ndarray:
        return cells - cells // self._width * self._width

    def _matrix(
        self, chunk: _Chunk, cells: np.ndarray, selected_cells: np.ndarray
    ) -> np.ndarray:
        """Scatter a chunk's values into a (selected cell, row) matrix. Other cells go to a trailing scratch row."""
        self._places[cells] = len(selected_cells)
        self._places[selected_cells] = np.arange(len(selected_cells))
        matrix = np.zeros((len(selected_cells) + 1, self._size), np.float32)
        matrix.ravel()[
            self._places[cells] * self._size + self._in_group[chunk.rows]
        ] = chunk.values
        matrix[self._places[self._common]] = chunk.common.reshape(
            len(self._ends), self._size, -1
        ).transpose(0, 2, 1)
        return matrix

    def for_sums(self, chunk: _Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return each group's forward layout: its active feature indices and a (feature, row) matrix of their values."""
        cells = self._starts[chunk.rows] + chunk.columns
        active_cells = np.flatnonzero(self._with_common(cells))
        ends = np.searchsorted(active_cells, self._ends)
        return zip(
            _split_at_offsets(self._columns(active_cells), ends),
            _split_at_offsets(self._matrix(chunk, cells, active_cells), ends),
        )

    def for_slopes(self, chunk: _Chunk) -> Iterator[tuple[np.ndarray, ...]]:
        """Return each group's backward layout.

        A layout holds the feature indices (shared first, then singletons), a matrix of the shared features' values,
        and the row and value of each singleton.
        """
        cells = self._starts[chunk.rows] + chunk.columns
        entry_ids = np.arange(len(chunk.rows))
        self._places[cells] = entry_ids
        is_shared = self._with_common(cells.compress(self._places[cells] != entry_ids))
        is_singleton = self._with_common(cells) ^ is_shared
        shared_cells = np.flatnonzero(is_shared)
        singleton_cells = np.flatnonzero(is_singleton)
        active_cells = np.flatnonzero(
            np.hstack(
                [mask.reshape(-1, self._width) for mask in (is_shared, is_singleton)]
            )
        )
        entries = self._places[singleton_cells]
        shared_ends = shared_cells.searchsorted(self._ends)
        singleton_ends = singleton_cells.searchsorted(self._ends)
        return zip(
            _split_at_offsets(
                self._columns(active_cells), shared_ends + singleton_ends
            ),
            _split_at_offsets(self._matrix(chunk, cells, shared_cells), shared_ends),
            _split_at_offsets(self._in_group[chunk.rows[entries]], singleton_ends),
            _split_at_offsets(chunk.values[entries, None], singleton_ends),
        )


def _make_output_layer_step(
    params: np.ndarray, preacts: np.ndarray, rate: float
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that updates the output layer's ``params`` (weights, then biases) in place.

    The function reads the hidden pre-activations from ``preacts``. It takes a batch's one-hot targets and an output
    buffer for its probabilities, both shaped (class, row), and returns the pre-activation gradients times the learning
    rate. Buffers are preallocated here because allocation would be a large share of each step's runtime.
    """
    batch_size, n_hidden = preacts.shape
    n_classes = len(params) // (n_hidden + 1)
    update = np.empty_like(params)
    scale = np.array(rate / batch_size, np.float32)
    weights = params[:-n_classes].reshape(n_classes, -1)
    biases = params[-n_classes:, None]
    weight_update = update[:-n_classes].reshape(n_classes, -1)
    bias_update = update[-n_classes:]
    logit_grad = _aligned_zeros(n_classes, batch_size)
    row_buffer = np.empty(batch_size, np.float32)
    hidden_grad, zeros, ones = (_aligned_zeros(batch_size, n_hidden) for _ in range(3))
    hidden_bits, grad_bits, ones = (
        matrix.view(np.uint32) for matrix in (preacts, hidden_grad, ones)
    )
    ones[:] = 1

    def step(targets: np.ndarray, probs: np.ndarray) -> np.ndarray:
        hidden = np.maximum(preacts, zeros, out=preacts)
        logits = weights.dot(hidden.T, logit_grad)
        logits += biases
        logits -= np.maximum.reduce(logits, 0, None, row_buffer)
        np.exp(logits, logits)
        np.subtract(
            np.divide(logits, np.add.reduce(logits, 0, None, row_buffer), probs),
            targets,
            logit_grad,
        )
        np.multiply(logit_grad, scale, logit_grad).T.dot(weights, hidden_grad)
        logit_grad.dot(hidden, weight_update)
        np.add.reduce(logit_grad, 1, None, bias_update)
        np.subtract(params, update, params)
        # Apply the ReLU mask without a boolean cast: viewed as integers, active units are at least 1 and the rest are 0.
        np.multiply(
            grad_bits, np.minimum(hidden_bits, ones, out=hidden_bits), grad_bits
        )
        return hidden_grad

    return step


def _logit_error_bound(network: Network, shift: np.ndarray) -> np.ndarray:
    """Bound the float32 rounding error in the difference between two logits, per unit of each of a shard's features."""
    b1, b2, w1, w2 = network.shape.views(
        np.abs(network.weights) + _MIN_MAGNITUDE
    ).values()
    hidden_bounds = w2.max(axis=0)
    input_bounds = hidden_bounds @ w1
    bias_bound = (
        input_bounds @ (np.abs(shift) + _MIN_MAGNITUDE)
        + hidden_bounds @ b1[:, 0]
        + b2.max()
    )
    # Each term is rounded at most once per input and hidden unit, plus a few times during conversion to float32.
    n_roundings = network.shape.inputs + network.shape.hidden + 8
    return (
        np.append(input_bounds, [0, bias_bound])
        * 2
        * n_roundings
        * np.finfo(np.float32).eps
    ).astype(np.float32)


class Shard:
    """A shard's ``features`` and ``target`` columns, decoded once and reused across epochs and networks."""

    def __init__(self, shard_id: int, examples: pa.RecordBatch, scaler: Scaler):
        self.number = shard_id
        self.examples = examples
        self.targets = examples["target"].to_numpy()
        n_rows, rows, columns, values = scaler.sparse(examples["features"])
        shift = scaler.shift
        is_dense_column = np.append(
            np.bincount(columns, minlength=scaler.size) * _DENSE_INPUT_RATIO > n_rows,
            [True, True],
        )
        self._common_columns = np.flatnonzero(is_dense_column)
        self._shift = shift.astype(np.float32)
        self._common = np.zeros((n_rows, len(self._common_columns)), np.float32)
        dense_mask = is_dense_column[columns]
        self._common[
            rows[dense_mask], (np.cumsum(is_dense_column) - 1)[columns[dense_mask]]
        ] = values[dense_mask]
        self._common[:, -2] = (
            np.bincount(rows, values * shift[columns], n_rows) + (shift @ shift + 1) / 2
        )
        self._common[:, -1] = 1
        self._columns = columns[~dense_mask].astype(np.min_scalar_type(scaler.size))
        self._values = values[~dense_mask].astype(np.float32)
        self._offsets = np.searchsorted(rows[~dense_mask], np.arange(n_rows + 1))

    def _chunk(self, rows: np.ndarray) -> _Chunk:
        ends = self._offsets[rows + 1]
        entry_counts = ends - self._offsets[rows]
        entry_rows = np.repeat(np.arange(len(rows)), entry_counts)
        entry_ids = (ends - np.cumsum(entry_counts))[entry_rows] + np.arange(
            len(entry_rows)
        )
        return _Chunk(
            self._common.take(rows, 0),
            entry_rows,
            self._columns.take(entry_ids),
            self._values.take(entry_ids),
        )

    def _chunks(
        self, order: np.ndarray, *layout_specs: tuple[int, np.ndarray]
    ) -> Iterator[tuple]:
        """Yield chunks of whole batches, each with one layout per (group size, dense column order) spec."""
        width = len(self._shift) + 2
        min_group_size = min(size for size, _ in layout_specs)
        n_rows = None
        batches_per_chunk = max(
            1,
            min(_CHUNK_ROWS, _CHUNK_CELLS // width * min_group_size) // order.shape[1],
        )
        for rows in (
            order[start : start + batches_per_chunk].ravel()
            for start in range(0, len(order), batches_per_chunk)
        ):
            if len(rows) != n_rows:
                n_rows = len(rows)
                layouts = [
                    _ChunkLayout(len(rows), size, width, dense_columns)
                    for size, dense_columns in layout_specs
                ]
            yield self._chunk(rows), *layouts

    def _whole_batches(
        self, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the active feature indices and a (feature, row) value matrix for each batch in ``order``."""
        for chunk, batch_layout in self._chunks(
            order, (order.shape[1], self._common_columns)
        ):
            yield from batch_layout.for_sums(chunk)

    def _batches(
        self, order: np.ndarray, sub_batch_size: int
    ) -> Iterator[tuple[tuple, tuple]]:
        """Yield the sub-batch forward layouts and the full backward layout for each batch in ``order``."""
        batch_size = order.shape[1]
        dense_columns = self._common_columns
        # Swap the last two features, because the weights of each are updated using the other's values.
        swapped_columns = np.append(dense_columns[:-2], dense_columns[:-3:-1])
        for chunk, sub_batch_layout, batch_layout in self._chunks(
            order, (sub_batch_size, dense_columns), (batch_size, swapped_columns)
        ):
            yield from zip(
                zip(
                    *[sub_batch_layout.for_sums(chunk)] * (batch_size // sub_batch_size)
                ),
                batch_layout.for_slopes(chunk),
            )

    def train(
        self,
        config: Descent,
        weights: np.ndarray,
        epoch: int,
        rows: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train one epoch on all rows, or those indexed by ``rows``, reshuffling and dropping any incomplete last batch.

        Return the shard result and the per-batch losses. The result holds the updated weights, the mean loss and a 1,
        all multiplied by the number of batches.
        """
        (n_inputs, n_hidden, n_classes), batch_size = (
            config.shape,
            config.setting.batch_size,
        )
        rows = np.arange(len(self.targets)) if rows is None else rows
        order = rows[config.generator(epoch, self.number).permutation(len(rows))]
        order = order[: len(order) // batch_size * batch_size].reshape(-1, batch_size)
        one_hot = (
            self.targets[order][:, None] == np.arange(n_classes)[:, None]
        ).astype(np.float32)

        weights = weights.astype(np.float32)
        b1, b2, w1, w2 = config.shape.views(weights).values()
        layer1, gather_buffer, update_buffer = (
            _aligned_zeros(n_inputs + 2, n_hidden) for _ in range(3)
        )
        layer1[:-2], layer1[-2], layer1[-1] = w1.T, 0, w1 @ self._shift + b1[:, 0]
        # Viewing each matrix row as a single element halves the time needed to write rows back.
        weight_rows, updated_rows = (
            matrix.view(f"V{layer1.strides[0]}").ravel()
            for matrix in (layer1, update_buffer)
        )
        layer2 = np.append(w2, b2)
        preacts = _aligned_zeros(batch_size, n_hidden)
        all_probs = np.empty_like(one_hot)
        step_output_layer = _make_output_layer_step(
            layer2, preacts, config.setting.rate
        )
        if batch_size <= (_PART_ROWS if n_hidden % 4 else _WHOLE_ROWS):
            for (columns, inputs), targets, probs in zip(
                self._whole_batches(order), one_hot, all_probs
            ):
                active_weights = layer1.take(
                    columns, 0, gather_buffer[: len(columns)], "clip"
                )
                inputs.T.dot(active_weights, preacts)
                update = inputs.dot(
                    step_output_layer(targets, probs), update_buffer[: len(columns)]
                )
                update[-2:] = update[:-3:-1]
                np.subtract(active_weights, update, update)
                weight_rows.put(columns, updated_rows)
        else:
            sub_batch_size = (
                batch_size
                if batch_size % _PART_ROWS
                or batch_size // _PART_ROWS * len(layer1) > _CHUNK_CELLS
                else _PART_ROWS
            )
            preact_views = list(preacts.reshape(-1, sub_batch_size, n_hidden))
            for (sub_batches, layout), targets, probs in zip(
                self._batches(order, sub_batch_size), one_hot, all_probs
            ):
                for (columns, inputs), preact_view in zip(sub_batches, preact_views):
                    inputs.T.dot(
                        layer1.take(columns, 0, gather_buffer[: len(columns)], "clip"),
                        preact_view,
                    )
                hidden_grad, (
                    columns,
                    shared_inputs,
                    singleton_rows,
                    singleton_values,
                ) = (step_output_layer(targets, probs), layout)
                shared_inputs.dot(hidden_grad, update_buffer[: len(shared_inputs)])
                update = update_buffer[: len(columns)]
                singleton_update = hidden_grad.take(
                    singleton_rows, 0, update[len(shared_inputs) :], "clip"
                )
                singleton_update *= singleton_values
                np.subtract(
                    layer1.take(columns, 0, gather_buffer[: len(columns)], "clip"),
                    update,
                    update,
                )
                weight_rows.put(columns, updated_rows)
        w1[:] = (layer1[:-2] + self._shift[:, None] * layer1[-2]).T
        b1[:, 0] += layer1[-2]
        w2.flat, b2.flat = layer2[: w2.size], layer2[w2.size :]

        losses = -np.log(
            (all_probs * one_hot).sum(axis=1).clip(min=PROBABILITY_FLOOR)
        ).mean(axis=1, dtype=np.float64)
        result = np.empty(len(weights) + 2)
        np.multiply(weights, len(order), result[:-2], dtype=np.float64)
        result[-2:] = losses.sum(), len(order)
        return result, losses

    def clear_classes(self, network: Network) -> np.ndarray:
        """Return each row's predicted class, or -1 if its margin is within the float32 rounding error bound."""
        (n_inputs, n_hidden, n_classes), n_rows = network.shape, len(self.targets)
        b1, b2, w1, w2 = network.shape.views(network.weights).values()
        layer1 = _aligned_zeros(n_inputs + 2, n_hidden)
        layer2 = w2.astype(np.float32)
        feature_bounds = _logit_error_bound(network, self._shift)
        layer1[:-2], layer1[-1] = w1.T, w1 @ self._shift + b1[:, 0]

        order = np.resize(
            np.arange(n_rows), (math.ceil(n_rows / _JUDGED_ROWS), _JUDGED_ROWS)
        )
        logits = np.empty((len(order), n_classes, _JUDGED_ROWS), np.float32)
        error_bounds = np.empty(order.shape, np.float32)
        hidden, zeros = (_aligned_zeros(_JUDGED_ROWS, n_hidden) for _ in range(2))
        for (columns, inputs), batch_logits, batch_bounds in zip(
            self._whole_batches(order), logits, error_bounds
        ):
            inputs.T.dot(layer1.take(columns, 0), hidden)
            layer2.dot(np.maximum(hidden, zeros, out=hidden).T, batch_logits)
            feature_bounds.take(columns).dot(np.abs(inputs), batch_bounds)
        logits += b2.astype(np.float32)
        is_ruled_out = (
            logits < logits.max(axis=1, keepdims=True) - error_bounds[:, None]
        )
        is_unambiguous = (is_ruled_out.sum(axis=1) == n_classes - 1) & (
            error_bounds < _MAX_ERROR_BOUND
        )
        return np.where(is_unambiguous, is_ruled_out.argmin(axis=1), -1).ravel()[
            :n_rows
        ]

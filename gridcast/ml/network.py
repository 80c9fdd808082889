"""A small ReLU regression network, trained with Adam (Kingma and Ba, 2015).

MLlib has no neural regressor. Each step sums the exact gradient of its batch over all partitions.
Batch assignment and dropout masks derive from the row hash and epoch, independent of partitioning.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from gridcast.keys import SEED
from gridcast.ml.blocks import Block, Blocks, uniform_per_row
from gridcast.ml.scaling import SCALING_SCHEMA, Scaling

NETWORK_SCHEMA = f"struct<scaling: {SCALING_SCHEMA}, weights: array<double>>"
HIDDEN_UNITS = (64, 32)

_ADAM_DECAYS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8
_DROPOUT_MASKS = 512

# Batches are processed in slices of this many rows to fit in the CPU cache.
_SLICE_ROWS = 240


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Dropout follows the first layer; ``batches`` is a per-epoch count."""

    epochs: int = 300
    absolute_error: bool = False
    dropout: float = 0.2
    rate: float = 0.001
    batches: int = 1
    seed: int = SEED


def _unpack_layers(
    weights: np.ndarray, num_inputs: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weight matrix and bias as views of the flat weight vector."""
    layers, start = [], 0
    for fan_in, fan_out in pairwise((num_inputs, *HIDDEN_UNITS, 1)):
        layer = weights[start : start + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((layer[:-1], layer[-1]))
        start += layer.size
    return layers


def _standardize(values: np.ndarray, scaling: Scaling) -> np.ndarray:
    return (values - scaling.mean) / scaling.deviation


@dataclass(frozen=True, eq=False)
class Network:
    """Fitted weights and the input scaling they were trained with."""

    scaling: Scaling
    weights: np.ndarray

    @property
    def features(self) -> tuple[str, ...]:
        """The input columns, in order."""
        return tuple(self.scaling.features)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Score each row of a matrix whose columns are ``features``."""
        *hidden_layers, (out_weights, out_bias) = _unpack_layers(
            self.weights, values.shape[1]
        )
        activations = _standardize(values, self.scaling)
        # Unlike BLAS matmul, einsum's rounding does not depend on a row's position in the batch.
        for weights, bias in hidden_layers:
            activations = np.maximum(
                np.einsum("ij,jk->ik", activations, weights) + bias, 0
            )
        return (activations * out_weights[:, 0]).sum(axis=1) + out_bias

    def to_record(self) -> dict:
        """Serialize the model to a record matching :data:`NETWORK_SCHEMA`."""
        return {"scaling": self.scaling._asdict(), "weights": self.weights.tolist()}

    @classmethod
    def from_record(cls, record: Mapping) -> "Network":
        """Deserialize a record produced by :meth:`to_record`."""
        return cls(Scaling(**record["scaling"]), np.array(record["weights"]))


class TrainingResult(NamedTuple):
    """A trained network and, if requested, its MSE and MAE before training and after each epoch."""

    network: Network
    curve: list[tuple[float, float]]


def loss_gradient(
    weights: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
    dropout_mask: np.ndarray,
    absolute_error: bool,
) -> np.ndarray:
    """Compute the gradient of the summed loss, applying ``dropout_mask`` to the first hidden layer."""
    (w1, b1), (w2, b2), (w3, b3) = _unpack_layers(weights, len(inputs.T))
    hidden1 = inputs @ w1
    hidden1 += b1
    hidden1_mask = (hidden1 > 0) * dropout_mask
    hidden1 *= hidden1_mask
    hidden2 = hidden1 @ w2
    hidden2 += b2
    grad_hidden2 = (hidden2 > 0).astype(np.float64)
    hidden2 *= grad_hidden2
    error = hidden2 @ w3 + b3 - labels

    grad_output = np.sign(error) if absolute_error else 2 * error
    grad_hidden2 *= grad_output * w3.T
    grad_hidden1 = grad_hidden2 @ w2.T
    grad_hidden1 *= hidden1_mask
    inputs_and_grads = [
        (inputs, grad_hidden1),
        (hidden1, grad_hidden2),
        (hidden2, grad_output),
    ]
    return np.concatenate(
        [g for x, d in inputs_and_grads for g in ((x.T @ d).ravel(), d.sum(axis=0))]
    )


@lru_cache(maxsize=4)
def _dropout_masks(epoch: int, seed: int, share: float) -> np.ndarray:
    """Generate an epoch's dropout masks for the first hidden layer, cached across a task's blocks."""
    draws = np.random.default_rng([epoch, seed]).random(
        (_DROPOUT_MASKS, HIDDEN_UNITS[0])
    )
    return (draws >= share) / (1 - share)


def _sample_dropout(
    block: Block, epoch: int, settings: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Return the epoch's dropout masks for the first hidden layer and each row's mask index."""
    if not settings.dropout:
        return np.ones((1, 1)), np.zeros(len(block.features), np.intp)
    masks = _dropout_masks(epoch, settings.seed, settings.dropout)
    return masks, (
        uniform_per_row(block.row_hash, settings.seed, epoch) * len(masks)
    ).astype(np.intp)


def _row_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + _SLICE_ROWS) for start in range(0, num_rows, _SLICE_ROWS)
    ]


def init_adam_state(weights: np.ndarray) -> list:
    """Return the initial Adam optimizer state."""
    return [weights, np.zeros_like(weights), np.zeros_like(weights), 0]


def adam_step(state: list, gradient: np.ndarray, learning_rate: float) -> list:
    """Apply one Adam update and return the new state: weights, both moments and the step count."""
    weights, moment1, moment2, steps = state
    (beta1, beta2), steps = _ADAM_DECAYS, steps + 1
    moment1 = beta1 * moment1 + (1 - beta1) * gradient
    moment2 = beta2 * moment2 + (1 - beta2) * gradient**2
    update = (
        moment1
        / (1 - beta1**steps)
        / (np.sqrt(moment2 / (1 - beta2**steps)) + _ADAM_EPSILON)
    )
    return [weights - learning_rate * update, moment1, moment2, steps]


def _error_sums(block: Block, weights: np.ndarray) -> list:
    """Return the row count and the sums of squared and absolute errors, with dropout disabled."""
    *hidden_layers, (out_weights, out_bias) = _unpack_layers(
        weights, block.features.shape[1]
    )
    sums = np.zeros(2)
    for row_slice in _row_slices(len(block.features)):
        activations = block.features[row_slice]
        for layer_weights, bias in hidden_layers:
            activations = np.maximum(activations @ layer_weights + bias, 0)
        error = activations @ out_weights + out_bias - block.labels[row_slice]
        sums += (error**2).sum(), np.abs(error).sum()
    return [len(block.features), sums]


def _batch_sums(
    block: Block,
    weights: np.ndarray,
    epoch: int,
    batch: int,
    measure: bool,
    settings: Training,
) -> list:
    """Return a batch's row count and gradient sum, plus error sums over all rows if ``measure``."""
    batch_draws = (
        uniform_per_row(block.row_hash, settings.seed + 1, epoch) * settings.batches
    )
    row_idx = np.flatnonzero(batch_draws.astype(np.intp) == batch)
    masks, mask_idx = _sample_dropout(block, epoch, settings)
    gradient = np.zeros_like(weights)
    inputs, labels, mask_idx = (
        arr.take(row_idx, 0) for arr in (block.features, block.labels, mask_idx)
    )
    for row_slice in _row_slices(len(row_idx)):
        slice_args = (
            inputs[row_slice],
            labels[row_slice],
            masks.take(mask_idx[row_slice], 0) if settings.dropout else 1.0,
        )
        gradient += loss_gradient(weights, *slice_args, settings.absolute_error)
    return [len(row_idx), gradient, *(_error_sums(block, weights) if measure else [])]


def init_weights(num_inputs: int, output: float, seed: int = SEED) -> np.ndarray:
    """Initialize small random weights, with the output bias set to ``output``."""
    rng = np.random.default_rng(seed)
    layer_shapes = pairwise((num_inputs, *HIDDEN_UNITS, 1))
    weights = np.concatenate(
        [rng.uniform(-1, 1, (n + 1) * m) / np.sqrt(n) for n, m in layer_shapes]
    )
    weights[-1] = output
    return weights


def init_network(blocks: Blocks, scaling: Scaling, seed: int = SEED) -> Network:
    """Create an untrained network with its output bias set to the mean label."""
    num_rows, label_sum = blocks.total(
        lambda block: [len(block.labels), block.labels.sum()]
    )
    return Network(
        scaling, init_weights(len(scaling.features), label_sum / num_rows, seed)
    )


def train(
    blocks: Blocks, start: Network, settings: Training, record_curve: bool = False
) -> TrainingResult:
    """Train from the ``start`` network with a fresh optimizer, reusing its feature scaling."""
    scaling = start.scaling
    scaled = blocks.changed(
        lambda block: block._replace(features=_standardize(block.features, scaling))
    )
    state = init_adam_state(start.weights)
    batch_sums_fn = partial(_batch_sums, settings=settings)
    error_history = []
    try:
        for epoch, batch in product(range(settings.epochs), range(settings.batches)):
            should_evaluate = record_curve and batch == 0
            num_rows, gradient, *errors = scaled.total(
                batch_sums_fn, state[0], epoch, batch, should_evaluate
            )
            if should_evaluate:
                error_history.append(errors)
            if num_rows:
                state = adam_step(state, gradient / num_rows, settings.rate)
        if record_curve:
            error_history.append(scaled.total(partial(_error_sums, weights=state[0])))
    finally:
        scaled.release()
    mean_errors = [
        tuple((sums / num_rows).tolist()) for num_rows, sums in error_history
    ]
    return TrainingResult(replace(start, weights=state[0]), mean_errors)

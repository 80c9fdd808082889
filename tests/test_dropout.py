"""Tests for dropout during neural network training."""

import numpy as np
import pytest

from gridcast.ml import network
from gridcast.ml.blocks import NO_FOLD, Block


def block(seed, num_rows=30):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(num_rows, 3))
    labels = rng.normal(size=(num_rows, 1))
    return Block(
        features,
        labels,
        np.full(num_rows, NO_FOLD),
        rng.integers(0, 2**64, num_rows, np.uint64),
    )


def test_blocks_share_dropout_masks_within_epoch():
    def sample_masks(seed, epoch):
        return network._sample_dropout(block(seed), epoch, network.Training())[0]

    assert sample_masks(seed=0, epoch=3) is sample_masks(seed=1, epoch=3)
    assert not np.array_equal(
        sample_masks(seed=0, epoch=3), sample_masks(seed=0, epoch=4)
    )


def test_gradient_with_dropout_matches_finite_differences():
    batch = block(0)
    weights = network.init_weights(3, 0.0)
    masks, mask_indices = network._sample_dropout(batch, 0, network.Training())
    gradient = network.loss_gradient(
        weights, batch.features, batch.labels, masks[mask_indices], False
    )

    def compute_loss(perturbed_weights):
        layer1, layer2, output_layer = network._unpack_layers(perturbed_weights, 3)
        hidden1 = (
            np.maximum(batch.features @ layer1[0] + layer1[1], 0) * masks[mask_indices]
        )
        hidden2 = np.maximum(hidden1 @ layer2[0] + layer2[1], 0)
        return ((hidden2 @ output_layer[0] + output_layer[1] - batch.labels) ** 2).sum()

    for direction in np.random.default_rng(2).normal(size=(10, len(weights))) * 1e-7:
        finite_difference = (
            compute_loss(weights + direction) - compute_loss(weights - direction)
        ) / 2
        assert finite_difference == pytest.approx(gradient @ direction, rel=1e-4)

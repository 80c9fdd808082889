"""A second-order factorization machine for binary classification (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as a bias plus linear terms and factorized pairwise interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a binary feature matrix."""
        factor_sums = features @ self.factors
        pairwise = (
            (factor_sums**2).sum(axis=1) - features @ (self.factors**2).sum(axis=1)
        ) / 2
        return np.exp(
            -np.logaddexp(0, -(self.bias + features @ self.weights + pairwise))
        )

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        errors = (self.probabilities(features) - labels) / len(labels)
        weight_grad = errors @ features
        cross_term = features.T @ (errors[:, None] * (features @ self.factors))
        return [
            errors.sum(keepdims=True),
            weight_grad,
            cross_term - weight_grad[:, None] * self.factors,
        ]


def fit_machine(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    rank: int,
    seed: int,
    steps: int = 1500,
    batch_size: int = 256,
    learning_rate: float = 0.5,
    l1_penalty: float = 0.5,
) -> FactorizationMachine:
    """Fit with AdaGrad on mini-batches sampled by weight. A ``rank`` of 0 gives a linear model.

    ``l1_penalty`` is the L1 regularization strength relative to the total log loss. It keeps
    uninformative features at zero so that their contributions do not accumulate in long texts.
    """
    rng = np.random.default_rng(seed)
    total_weight = sample_weights.sum()
    num_features = features.shape[1]
    positive_weight = sample_weights @ labels
    odds = (positive_weight + 0.5) / (total_weight - positive_weight + 0.5)
    parameters = [
        np.array([np.log(odds)], np.float32),
        np.zeros(num_features, np.float32),
        rng.normal(0, 0.02, (num_features, rank)).astype(np.float32),
    ]
    model = FactorizationMachine(*parameters)
    squared_grad_sums = [np.full_like(param, 1e-4) for param in parameters]
    rates = (learning_rate, learning_rate, learning_rate / 10)
    penalties = (0, l1_penalty / total_weight, l1_penalty / total_weight)
    for batch in rng.choice(
        len(labels), (steps, batch_size), p=sample_weights / total_weight
    ):
        gradients = model.gradients(features[batch].astype(np.float32), labels[batch])
        for param, gradient, squared_grad_sum, rate, penalty in zip(
            parameters, gradients, squared_grad_sums, rates, penalties
        ):
            squared_grad_sum += gradient**2
            step_size = rate / np.sqrt(squared_grad_sum)
            param -= step_size * gradient
            param -= np.clip(param, -step_size * penalty, step_size * penalty)
    return FactorizationMachine(*(param.astype(np.float64) for param in parameters))

"""Detect pairwise feature interactions in a model's errors without enumerating all pairs.

The loss gradient with respect to the pairwise weights is ``X' diag(errors) X``, where ``X`` is the
centred feature matrix. Its leading eigenvectors are the directions in which new factors reduce the
loss most (Blondel et al., 2015). Power iteration finds them using only sparse products with ``X``.
"""

import numpy as np

DIRECTIONS = 2
ITERATIONS = 6
# Number of features with the highest eigenvector loadings whose pairs are tested individually.
TESTED_FEATURES = 256


def _leading_directions(
    rows: np.ndarray, features: np.ndarray, errors: np.ndarray, seed: int
) -> np.ndarray:
    # Normalize by row length so that the longest rows do not dominate the leading eigenvectors.
    errors = errors / np.bincount(rows, minlength=len(errors)).clip(min=1)
    means = np.bincount(features) / len(errors)
    error_sums = np.bincount(features, errors[rows])
    diagonal = error_sums * (1 - 2 * means) + means**2 * errors.sum()

    def matvec(vector: np.ndarray) -> np.ndarray:
        weighted = errors * (
            np.bincount(rows, vector[features], len(errors)) - means @ vector
        )
        return (
            np.bincount(features, weighted[rows])
            - means * weighted.sum()
            - diagonal * vector
        )

    basis = np.random.default_rng(seed).standard_normal((len(means), DIRECTIONS))
    for _ in range(ITERATIONS):
        basis = np.linalg.qr(np.column_stack([matvec(column) for column in basis.T])).Q
    return basis


def find_interacting_features(
    rows: np.ndarray, features: np.ndarray, errors: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return features in pairs that correlate with the errors more than any pair would by chance.

    ``rows`` and ``features`` are the COO indices of a binary matrix: row ``rows[i]`` has feature
    ``features[i]``. ``errors`` has one value per row.
    """
    loadings = (_leading_directions(rows, features, errors, seed) ** 2).sum(axis=1)
    candidates = np.sort(np.argsort(-loadings)[:TESTED_FEATURES])
    is_candidate = np.isin(features, candidates)
    centred = np.zeros((len(errors), len(candidates)))
    centred[rows[is_candidate], candidates.searchsorted(features[is_candidate])] = 1
    centred -= centred.mean(axis=0)
    gradient = (centred.T * errors) @ centred
    variance = (centred.T * errors) ** 2 @ centred**2
    np.fill_diagonal(gradient, 0)
    return candidates[
        (gradient**2 > 4 * np.log(len(loadings) + 2) * variance).any(axis=1)
    ]

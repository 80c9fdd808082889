"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A *filter* is a direction, and a unit vector passes it if their inner product exceeds a threshold.
Similar vectors tend to pass the same filters, but avoiding collisions between dissimilar vectors
requires a very large number of filters. Each direction concatenates one short codeword per block of
coordinates, so a few hundred codewords define billions of directions, and the filters a vector
passes can be enumerated without an exhaustive search.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from gridcast.llm.arrays import concat_ranges

MAX_CODEWORDS = 512
MIN_BLOCK_WIDTH = 16
# Target average number of unrelated vectors that share a filter with a given vector.
EXPECTED_RANDOM_COLLISIONS = 0.2


@dataclass(frozen=True)
class ProductCode:
    """A rotation, codebooks indexed as ``books[block, word]``, and an inner product threshold.

    A vector that passes fewer than ``least_filters`` filters is assigned that many of its nearest
    filters instead, so every vector is covered.
    """

    rotation: np.ndarray
    books: np.ndarray
    threshold: float
    least_filters: int

    def block_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partial inner products of unit vectors, by block, vector and codeword."""
        n_blocks, _, width = self.books.shape
        rotated = (vectors @ self.rotation[: vectors.shape[1]]).reshape(
            len(vectors), n_blocks, width
        )
        return rotated.transpose(1, 0, 2) @ self.books.transpose(0, 2, 1)

    def _bars(self, sorted_scores: np.ndarray) -> np.ndarray:
        """Return each vector's threshold, lowered if too few directions exceed it."""
        best = sorted_scores[0, :, : self.least_filters]
        for scores in sorted_scores[1:, :, : self.least_filters]:
            ranks = np.outer(
                np.arange(best.shape[1]) + 1, np.arange(scores.shape[1]) + 1
            )
            left, right = np.nonzero(ranks <= self.least_filters)
            best = -np.sort(-best[:, left] - scores[:, right])[:, : self.least_filters]
        return np.minimum(self.threshold, best[:, -1] - 1e-9)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector index and filter id for every filter that the unit vectors pass.

        Directions are built block by block. A prefix is pruned if it cannot reach the threshold
        with the best codewords of the remaining blocks, so every explored prefix yields a result.
        """
        scores = self.block_scores(vectors)
        order = np.argsort(-scores)
        sorted_scores = np.take_along_axis(scores, order, axis=2)
        n_blocks, n_vectors, n_codewords = scores.shape
        vector_idx = np.arange(n_vectors)
        filters = np.zeros(n_vectors, np.int64)
        slack = sorted_scores[:, :, 0].sum(axis=0) - self._bars(sorted_scores)
        for block in range(n_blocks):
            # Losses are below 4, so an offset of 4 per vector keeps the flattened array sorted.
            losses = sorted_scores[block, :, :1] - sorted_scores[block]
            flat_losses = (losses + 4 * np.arange(n_vectors)[:, None]).ravel()
            ends = np.searchsorted(
                flat_losses, np.clip(slack, 0, 3) + 4 * vector_idx, "right"
            )
            counts = ends - n_codewords * vector_idx
            ranks = concat_ranges(np.zeros_like(counts), counts)
            vector_idx = np.repeat(vector_idx, counts)
            slack = np.repeat(slack, counts) - losses[vector_idx, ranks]
            filters = (
                np.repeat(filters, counts) * n_codewords
                + order[block, vector_idx, ranks]
            )
        return vector_idx, filters


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_height(fraction: float, dimension: int) -> float:
    """Return the inner product threshold whose cap covers ``fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cap_areas = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(cap_areas, fraction * cap_areas[-1])])


def random_code(
    dimension: int, min_directions: int, n_filters: int, seed: int
) -> ProductCode:
    """Build a code with ``min_directions`` or more filters, ``n_filters`` per vector on average."""
    rng = np.random.default_rng(seed)
    n_blocks = max(2, math.ceil(math.log(min_directions, MAX_CODEWORDS)))
    n_codewords = math.ceil(min_directions ** (1 / n_blocks))
    width = max(MIN_BLOCK_WIDTH, math.ceil(dimension / n_blocks))
    rotation = np.linalg.qr(rng.normal(size=(n_blocks * width, dimension)))[0].T
    codebooks = _l2_normalize(
        rng.normal(size=(n_blocks, n_codewords, width))
    ) / math.sqrt(n_blocks)
    threshold = _cap_height(n_filters / n_codewords**n_blocks, n_blocks * width)
    return ProductCode(rotation, codebooks, threshold, n_filters)


def estimate_pair_recall(
    code: ProductCode, cosine: float, seed: int, trials: int = 1000
) -> float:
    """Estimate the fraction of random pairs at this exact cosine similarity that share a filter."""
    first, ortho = np.random.default_rng([seed, 1]).normal(
        size=(2, trials, len(code.rotation))
    )
    first = _l2_normalize(first)
    ortho = _l2_normalize(ortho - (ortho * first).sum(axis=1, keepdims=True) * first)
    second = cosine * first + math.sqrt(1 - cosine**2) * ortho
    passed = [
        pd.DataFrame(dict(zip(["pair", "filter"], code.decode(v))))
        for v in (first, second)
    ]
    return pd.merge(*passed)["pair"].nunique() / trials


def design_code(
    dimension: int, n_vectors: int, cosine: float, target_recall: float, seed: int
) -> ProductCode:
    """Build a code that reaches ``target_recall`` at ``cosine``, and more for closer pairs.

    The code has enough directions that a vector rarely shares a filter with any of ``n_vectors``
    unrelated vectors. Its random rotation makes recall measured on random pairs valid for any data.
    """
    n_filters = 8
    while True:
        min_directions = math.ceil(
            n_filters**2 * max(n_vectors, 100) / EXPECTED_RANDOM_COLLISIONS
        )
        code = random_code(max(dimension, 2), min_directions, n_filters, seed)
        if estimate_pair_recall(code, cosine, seed) >= target_recall:
            return code
        n_filters = math.ceil(n_filters * 1.4)

"""A fitted additive ensemble of regression trees."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np

TREES_SCHEMA = """
    struct<features: array<string>, base: double, depth: int, split_feature: array<int>,
           threshold: array<double>, leaf: array<double>>"""

# Arrays with up to this many elements fit in the CPU cache.
SLICE_CELLS = 16_000

# Up to this depth, comparing uint8 bins at every node is faster than a per-row node lookup.
_SHALLOW_LEVELS = 6


def _route_bytes(
    bins: np.ndarray, feature: np.ndarray, split_bin: np.ndarray, depth: int
) -> np.ndarray:
    node_ids = np.zeros((len(feature), bins.shape[1]), np.uint8)
    for level in range(depth):
        level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
        goes_right = bins[feature[:, level_slice]] > split_bin[
            :, level_slice, None
        ].astype(np.uint8)
        goes_right &= node_ids[:, None] == np.arange(2**level, dtype=np.uint8)[:, None]
        node_ids += node_ids
        node_ids += goes_right.any(axis=1).view(np.uint8)
    return node_ids.astype(np.intp)


def route_rows(
    columns: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int
) -> np.ndarray:
    """Return the node each row reaches at ``depth`` in each tree, indexed within that level.

    ``columns`` has shape (features, rows), so all inner loops are vectorized over rows.
    """
    if (
        columns.dtype == np.uint8
        and threshold.dtype.kind == "i"
        and depth <= _SHALLOW_LEVELS
    ):
        return _route_bytes(columns, feature, threshold, depth)
    (num_trees, num_nodes), row_idx = feature.shape, np.arange(columns.shape[1])
    tree_offset = np.arange(num_trees)[:, None] * num_nodes
    column_offset = feature * len(row_idx)
    node_ids = np.zeros((num_trees, len(row_idx)), np.intp)
    for level in range(depth):
        flat_idx = node_ids + (tree_offset + 2**level - 1)
        node_ids += node_ids
        node_ids += columns.take(
            column_offset.take(flat_idx) + row_idx
        ) > threshold.take(flat_idx)
    return node_ids


def leaf_values(
    columns: np.ndarray, feature: np.ndarray, threshold: np.ndarray, leaf: np.ndarray
) -> np.ndarray:
    """Return the value of the leaf that each row reaches in each tree."""
    num_trees, num_leaves = leaf.shape
    leaf_idx = route_rows(columns, feature, threshold, num_leaves.bit_length() - 1)
    return leaf.take(leaf_idx + np.arange(num_trees)[:, None] * num_leaves)


@dataclass(frozen=True, eq=False)
class Trees:
    """Complete binary trees of equal depth, stored one per array row with nodes in level order.

    A row goes right if its feature exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: tuple[str, ...]
    base: float
    split_feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @property
    def size(self) -> int:
        """The number of trees."""
        return self.leaf.shape[0]

    @property
    def depth(self) -> int:
        """The number of splits between root and leaf."""
        return self.leaf.shape[1].bit_length() - 1

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Predict a score for each row of a matrix whose columns match ``features``."""
        batches = np.array_split(values, len(values) * self.size // SLICE_CELLS + 1)
        nodes = self.split_feature, self.threshold, self.leaf
        # Sum along a contiguous axis so the summation order does not depend on the row count.
        sums = [
            leaf_values(batch.T.copy(), *nodes).T.copy().sum(axis=1)
            for batch in batches
        ]
        return self.base + np.concatenate(sums)

    def first(self, num_trees: int) -> "Trees":
        """Return the ensemble truncated to its first ``num_trees`` trees."""
        arrays = self.split_feature, self.threshold, self.leaf
        return Trees(self.features, self.base, *(array[:num_trees] for array in arrays))

    def followed_by(self, other: "Trees") -> "Trees":
        """Return this ensemble concatenated with another, such as one fitted to its residuals."""
        return replace(
            self,
            base=self.base + other.base,
            split_feature=np.vstack([self.split_feature, other.split_feature]),
            threshold=np.vstack([self.threshold, other.threshold]),
            leaf=np.vstack([self.leaf, other.leaf]),
        )

    def to_record(self) -> dict:
        """Serialize the model to a record matching :data:`TREES_SCHEMA`."""
        return {
            "features": list(self.features),
            "base": self.base,
            "depth": self.depth,
            "split_feature": self.split_feature.ravel().tolist(),
            "threshold": self.threshold.ravel().tolist(),
            "leaf": self.leaf.ravel().tolist(),
        }

    @classmethod
    def from_record(cls, record: Mapping) -> "Trees":
        """Deserialize a record produced by :meth:`to_record`."""
        num_leaves = 2 ** record["depth"]
        return cls(
            tuple(record["features"]),
            record["base"],
            np.array(record["split_feature"], np.intp).reshape(-1, num_leaves - 1),
            np.array(record["threshold"]).reshape(-1, num_leaves - 1),
            np.array(record["leaf"]).reshape(-1, num_leaves),
        )

"""Batched, vectorized gradient boosting for many small models.

With around 80 rows, a boosting step is dominated by call overhead, so small fits are concatenated
into one batch. They have too few rows to exceed the leaf limit, so a best-first tree takes every
split with positive gain and level-wise growth gives the same model as :mod:`gridcast.ml.leafwise`.

A small fit has about as many bins as rows, so histograms offer no speedup. Rows are presorted once
per feature, and each round evaluates only the splits that satisfy the minimum leaf size.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from gridcast.ml.boosting import MIN_GAIN, quantize
from gridcast.ml.forest import Forest
from gridcast.ml.keyed import State
from gridcast.ml.leafwise import LeafwiseBoosting

# Drop the rows of early-stopped models once the fraction of active models is at or below this.
_GROWING_SHARE = 0.85


class FitResult(NamedTuple):
    """The forest for one output, truncated at its best round, and its validation MAE."""

    forest: Forest
    mae: float


def is_small_fit(settings: LeafwiseBoosting, num_rows: int) -> bool:
    """Return whether ``num_rows`` is too small for a tree to exceed the leaf limit."""
    return num_rows // settings.min_leaf_rows <= settings.leaves


def _candidate_splits(
    bins: np.ndarray, order: np.ndarray, node_ids: np.ndarray, min_rows: int
) -> State:
    """Enumerate candidate splits for nodes that each have enough rows for two leaves.

    For each feature, ``order`` holds the nodes' training row indices, grouped by node and sorted
    by bin within each node.
    """
    nodes = node_ids[order[0]]
    starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    sizes = np.diff(starts, append=len(nodes))
    num_candidates = sizes - 2 * min_rows + 1
    offsets = num_candidates.cumsum() - num_candidates
    node_idx = np.arange(len(starts)).repeat(num_candidates)
    left_rows = np.arange(len(node_idx)) - offsets[node_idx] + min_rows
    last_row = starts[node_idx] + left_rows - 1
    last_bin, next_bin = (
        np.take_along_axis(bins, order.take(last_row + n, 1), 1) for n in (0, 1)
    )
    return State(
        order=order,
        nodes=nodes[starts],
        first=offsets,
        owner=node_idx,
        last_row=last_row,
        last_bin=last_bin,
        allowed=last_bin < next_bin,
        left_rows=left_rows.astype(np.float64),
    )


def _find_best_splits(
    candidates: State, residuals: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the best split of each node, skipping nodes where no gain exceeds ``MIN_GAIN``.

    Return the nodes, their split features, and each left child's last bin, residual sum and size.
    """
    sums = sums[candidates.nodes]
    sizes = sizes[candidates.nodes]
    node_idx = candidates.owner
    left_sums = (
        residuals.take(candidates.order).cumsum(axis=1).take(candidates.last_row, 1)
    )
    left_sums -= (sums.cumsum() - sums)[node_idx]
    gains = left_sums**2 / candidates.left_rows
    gains += (sums[node_idx] - left_sums) ** 2 / (
        sizes[node_idx] - candidates.left_rows
    )
    gains -= (sums**2 / sizes)[node_idx]
    gains *= candidates.allowed
    max_gain = np.maximum.reduceat(gains.max(axis=0), candidates.first)
    # Break ties by lowest feature index, then by lowest split position.
    best = np.flatnonzero(
        gains == np.where(max_gain > MIN_GAIN, max_gain, np.inf)[node_idx]
    )
    split_nodes, first_idx = np.unique(
        node_idx[best % len(node_idx)], return_index=True
    )
    feature, position = selected = np.divmod(best[first_idx], len(node_idx))
    return (
        candidates.nodes[split_nodes],
        feature,
        candidates.last_bin[selected],
        left_sums[selected],
        candidates.left_rows[position],
    )


def _init_roots(batch: State, order: np.ndarray, min_rows: int) -> State:
    """Precompute the state reused each round: model IDs, row roots, root sizes and candidates."""
    is_first = np.diff(batch.model, prepend=-1) > 0
    node_ids = is_first.cumsum() - 1
    sizes = np.bincount(node_ids, ~batch.held_out)
    candidates = _candidate_splits(batch.bins, order, node_ids, min_rows)
    return State(
        model=batch.model[is_first], node=node_ids, sizes=sizes, cuts=candidates
    )


def _grow_trees(
    settings: LeafwiseBoosting,
    batch: State,
    roots: State,
    residuals: np.ndarray,
    sums: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Grow one tree per model, yield the nodes level by level and update ``batch.scores`` in place.

    ``sums`` holds each model's sum of training residuals. Node IDs are consecutive across levels.
    """
    model_ids = roots.model
    node_ids = roots.node.copy()
    sizes = roots.sizes
    candidates = roots.cuts
    node_values = np.zeros(0)
    num_features = len(batch.bins)
    for depth in count():
        is_split, (feature, split_bin) = np.zeros(len(model_ids), bool), np.zeros(
            (2, len(model_ids)), np.intp
        )
        left_stats = np.zeros((2, len(model_ids)))
        if len(candidates.nodes):
            idx, *best_splits = _find_best_splits(candidates, residuals, sums, sizes)
            is_split[idx], (
                feature[idx],
                split_bin[idx],
                left_stats[0, idx],
                left_stats[1, idx],
            ) = (True, best_splits)
        level_values = np.where(is_split, 0.0, quantize(settings.rate * sums / sizes))
        level_offset = len(node_values)
        node_values = np.append(node_values, level_values)
        yield model_ids, np.full(
            len(model_ids), depth
        ), is_split, feature, split_bin, level_values
        if not is_split.any():
            batch.scores += node_values.take(node_ids)
            return

        idx = np.flatnonzero(
            np.append(np.zeros(level_offset, bool), is_split).take(node_ids)
        )
        parent = node_ids.take(idx) - level_offset
        goes_right = batch.bins.take(
            (feature * len(node_ids)).take(parent) + idx
        ) > split_bin.take(parent)
        node_ids[idx] = (len(node_values) + 2 * (is_split.cumsum() - 1)).take(
            parent
        ) + goes_right
        child_stats = np.stack([left_stats, [sums, sizes] - left_stats], axis=-1)[
            :, is_split
        ]
        (sums, sizes), model_ids = child_stats.reshape(2, -1), model_ids[
            is_split
        ].repeat(2)

        can_split = (sizes >= 2 * settings.min_leaf_rows) & (
            depth + 1 != settings.depth
        )
        sides = np.full(len(node_values) + len(model_ids), -1, np.int8)
        sides[len(node_values) :][can_split] = np.flatnonzero(can_split) % 2
        order = candidates.order.ravel() if can_split.any() else np.zeros(0, np.intp)
        sides = sides.take(node_ids).take(order)
        order = np.hstack(
            [order.compress(sides == side).reshape(num_features, -1) for side in (0, 1)]
        )
        candidates = _candidate_splits(
            batch.bins, order, node_ids - len(node_values), settings.min_leaf_rows
        )


def _build_forest(
    base: float, edges: np.ndarray, nodes: Sequence[np.ndarray]
) -> Forest:
    """Build a ``Forest`` from node arrays ordered by tree, then by level."""
    depth, is_split, feature, split_bin, value = nodes
    first_child = (depth == 0).cumsum() + 2 * (is_split.cumsum() - 1)
    left = np.where(is_split, first_child, np.arange(len(is_split)))
    threshold, roots = np.where(
        is_split, edges[feature, split_bin], np.inf
    ), np.flatnonzero(depth == 0)
    roots, feature, left = (array.astype(np.int32) for array in (roots, feature, left))
    return Forest(base, int(depth.max()), roots, feature, threshold, left, value)


def fit_batched(
    settings: LeafwiseBoosting, states: Sequence[State]
) -> Iterator[list[FitResult]]:
    """Train newly initialized fits in one batch and yield each fit's results, one per output.

    Every fit must be small, hold all of its rows and have the same number of outputs.
    """
    num_outputs = len(states[0].held_out)
    max_bins = max(state.width for state in states)
    num_models = num_outputs * len(states)
    sizes = [len(state.labels) for state in states]
    batch = State(
        model=np.arange(num_models).repeat(np.repeat(sizes, num_outputs)),
        bins=np.hstack([np.tile(state.bins, num_outputs) for state in states]),
        labels=np.hstack([np.tile(state.labels, num_outputs) for state in states]),
        held_out=np.hstack([state.held_out.ravel() for state in states]),
    )
    train_counts, held_out_counts = (
        np.bincount(batch.model, batch.held_out == n) for n in (0, 1)
    )
    base = (
        np.bincount(batch.model, ~batch.held_out * quantize(batch.labels))
        / train_counts
    )
    batch.scores, min_rows = base[batch.model], settings.min_leaf_rows
    train_idx = np.flatnonzero(
        ~batch.held_out & (train_counts >= 2 * min_rows)[batch.model]
    )
    order = train_idx[
        (batch.model[train_idx] * max_bins + batch.bins.take(train_idx, 1)).argsort(
            axis=1
        )
    ]
    roots = _init_roots(batch, order, min_rows)
    starts = batch.model.searchsorted(np.arange(num_models))
    best_round = np.zeros(num_models, int)
    best_error = np.full(num_models, np.inf)
    is_active = np.ones(num_models, bool)
    val_error = np.zeros(num_models)
    levels = []
    for round_idx in count():
        if is_active[roots.model].mean() <= _GROWING_SHARE:
            row_mask = is_active[batch.model]
            batch = State(
                **{
                    name: array.compress(row_mask, -1)
                    for name, array in vars(batch).items()
                }
            )
            order = (row_mask.cumsum() - 1).take(order.compress(row_mask[order[0]], 1))
            roots = _init_roots(batch, order, min_rows)
            starts = batch.model.searchsorted(roots.model)
        residuals = quantize(batch.labels - batch.scores)
        val_error[roots.model] = np.add.reduceat(
            np.abs(residuals) * batch.held_out, starts
        )
        improved = is_active & (
            (settings.patience is None) | (round_idx > 0) & (val_error < best_error)
        )
        best_round[improved], best_error[improved] = round_idx, val_error[improved]
        is_active &= round_idx - best_round != settings.patience
        if round_idx == settings.rounds or not is_active.any():
            break
        sums = np.add.reduceat(residuals * ~batch.held_out, starts)
        for level in _grow_trees(settings, batch, roots, residuals, sums):
            levels.append((np.full(len(level[0]), round_idx), *level))

    rounds, model_ids, *nodes = map(np.concatenate, zip(*levels))
    selected = np.flatnonzero(rounds < best_round[model_ids])
    indices_by_model = np.split(
        selected[model_ids[selected].argsort(stable=True)],
        np.bincount(model_ids[selected]).cumsum(),
    )
    for offset, state in zip(range(0, num_models, num_outputs), states):
        edges = np.full((len(state.edges), max_bins), np.inf)
        for padded, feature_edges in zip(edges, state.edges):
            padded[: len(feature_edges)] = feature_edges
        yield [
            FitResult(
                _build_forest(
                    base[model_id],
                    edges,
                    [array[indices_by_model[model_id]] for array in nodes],
                ),
                best_error[model_id] / held_out_counts[model_id],
            )
            for model_id in range(offset, offset + num_outputs)
        ]

"""Histogram-based gradient boosting (Friedman, 2001), aggregated across partitions.

MLlib's GBT lacks warm starts, early stopping with patience, and multiclass classification, and the
jobs need all three. Here a tree takes one pass per level, and multiple outputs, such as folds or
classes, share each pass. Bin edges are computed from value counts over all rows.

A tree's first pass speculatively builds histograms for both children of a root split predicted from
the previous tree. They sum to the root histogram, which alone determines the split. A correct guess
therefore saves a full pass, and a wrong one neither costs a pass nor changes the model.

Later passes use histogram subtraction (Ke et al., 2017): only the lower-weight child of each split
is aggregated, and its sibling is derived from the parent. Sums are exact, so this skips most rows
and halves the task result size without changing the trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np

from gridcast.keys import SEED
from gridcast.ml.blocks import Block, Blocks, uniform_per_row
from gridcast.ml.trees import SLICE_CELLS, Trees, leaf_values, route_rows

# How often new trees are applied to the cached scores, and how often those scores are rebuilt from
# scratch to keep their lineage short.
_ROUNDS_PER_COPY = 8
_ROUNDS_PER_REBUILD = 64

# Approximate number of trees evaluated per vectorized batch.
_TREES_PER_BATCH = 8

# Values are rounded to this many significant bits before counting, to bound their cardinality.
_VALUE_BITS = 14
# Multiples of this unit sum exactly, so summation order cannot affect split selection.
_SUM_UNIT = 2.0**-24
# Leaf values are quantized too, so that NumPy and the JVM produce identical scores.
_LEAF_UNIT = 2.0**-40
MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. Uses squared error, or cross-entropy over outputs if ``softmax``."""

    rounds: int = 300
    depth: int = 4
    rate: float = 0.1
    l2: float = 1.0
    min_leaf_weight: float = 1.0
    bins: int = 64
    row_share: float = 1.0
    feature_share: float = 1.0
    patience: int | None = None
    softmax: bool = False
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.rounds, self.depth, self.l2) <= 0:
            raise ValueError("Boosting needs positive values for rounds, depth and l2.")


class BoostingResult(NamedTuple):
    """One output's model, truncated to its best round, and its error metrics for every round run."""

    trees: Trees
    train_mse: np.ndarray
    validation_mae: np.ndarray


class _BinnedBlock(NamedTuple):
    """A block with binned features. Every array has one column per training row."""

    bins: np.ndarray
    labels: np.ndarray
    held_out: np.ndarray
    scores: np.ndarray
    row_hash: np.ndarray


@dataclass
class _BoostingRound:
    """The trees of one round, one per output, with bin indices as thresholds.

    ``lighter`` flags the lower-weight node of each sibling pair at the deepest level.
    """

    number: int
    feature: np.ndarray
    cut: np.ndarray
    levels: int = 0
    lighter: np.ndarray | None = None
    leaf: np.ndarray | None = None


# The split features, split bins and leaf values of a completed round.
_Nodes = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(values: np.ndarray, unit: float = _SUM_UNIT) -> np.ndarray:
    """Round values to multiples of ``unit`` so that their sum is order-independent."""
    return np.rint(values / unit) * unit


def _validation_mask(block: Block, outputs: int) -> np.ndarray:
    return block.fold == np.arange(outputs)[:, None]


def _value_counts(block: Block) -> list[np.ndarray]:
    """Return a two-row array per feature: sorted distinct rounded values and their counts."""
    mantissa, exponent = np.frexp(block.features.T)
    rounded = np.ldexp(np.round(mantissa * 2**_VALUE_BITS), exponent - _VALUE_BITS)
    return [np.array(np.unique(column, return_counts=True)) for column in rounded]


def _merge_value_counts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    values, counts = np.hstack([first, second])
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([distinct, np.bincount(inverse, counts)])


def _bin_edges(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Return sorted bin edges: all midpoints between values if they fit, else those at quantiles."""
    midpoints = (
        values[:-1] / 2 + values[1:] / 2 if len(values) > 1 else np.array([np.inf])
    )
    if len(midpoints) < bins:
        return midpoints[
            np.linspace(0, len(midpoints) - 1, bins - 1).round().astype(int)
        ]
    quantiles = np.searchsorted(
        counts.cumsum(), counts.sum() * np.arange(1, bins) / bins
    )
    return midpoints[quantiles.clip(max=len(midpoints) - 1)]


def _label_stats(block: Block, outputs: int) -> list[np.ndarray]:
    """Return the total row count, and each output's training row count and label sum."""
    train_mask = ~_validation_mask(block, outputs)
    label_sums = (train_mask * quantize(block.labels.T)).sum(axis=1)
    return [len(block.features), train_mask.sum(axis=1), label_sums]


def _bin_block(
    block: Block, edges: np.ndarray, base: np.ndarray, start: Trees | None
) -> _BinnedBlock:
    bins = [
        np.searchsorted(col_edges, column)
        for col_edges, column in zip(edges, block.features.T)
    ]
    compact_bins = np.array(bins, np.min_scalar_type(edges.shape[1]))
    init_scores = (
        start.predict(block.features) if start else np.zeros(len(block.features))
    )
    held_out = _validation_mask(block, len(base))
    scores = base[:, None] + init_scores
    return _BinnedBlock(
        compact_bins, block.labels.T.copy(), held_out, scores, block.row_hash
    )


def _apply_rounds(block: _BinnedBlock, rounds: Sequence[_Nodes]) -> _BinnedBlock:
    scores = block.scores.copy()
    for batch in batched(rounds, max(1, _TREES_PER_BATCH // len(scores))):
        leaves = leaf_values(block.bins, *map(np.concatenate, zip(*batch)))
        for round_scores in leaves.reshape(len(batch), *scores.shape):
            scores += round_scores
    return block._replace(scores=scores)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities, with classes along axis 0."""
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / sum(exp_scores)


def _histograms(
    bins: np.ndarray,
    first_cell: np.ndarray,
    cells: int,
    amounts: Sequence[np.ndarray | None],
) -> np.ndarray:
    """Sum each array in ``amounts`` into ``cells`` cells per feature; a None entry counts rows.

    A row's cell index is its ``first_cell`` plus its bin. Small blocks process all features in one
    call, while large blocks process one feature at a time to fit in the CPU cache.
    """
    batch_size = len(bins) if first_cell.size * len(bins) <= SLICE_CELLS else 1
    offsets = first_cell + np.arange(batch_size)[:, None, None] * cells
    weights = [
        None if amount is None else np.tile(amount.ravel(), batch_size)
        for amount in amounts
    ]
    sums = []
    for batch in bins.reshape(len(bins) // batch_size, batch_size, 1, bins.shape[1]):
        cell_idx = (offsets + batch).ravel()
        sums.append(
            [np.bincount(cell_idx, weight, batch_size * cells) for weight in weights]
        )
    return np.swapaxes(sums, 0, 1).reshape(len(amounts), len(bins), cells)


def _residuals_and_weights(
    block: _BinnedBlock, settings: Boosting
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return residuals and weights per output and row. Weights are None if they are all 1."""
    if not settings.softmax:
        return block.labels - block.scores, None
    probs = softmax(block.scores)
    class_ids = np.arange(len(block.scores))[:, None]
    return (block.labels == class_ids) - probs, quantize(2 * probs * (1 - probs))


def _excluded_row_mask(
    block: _BinnedBlock, number: int, settings: Boosting
) -> np.ndarray:
    """Return a per-output mask of rows that are held out or not sampled in round ``number``."""
    if settings.row_share >= 1:
        return block.held_out
    return block.held_out | (
        uniform_per_row(block.row_hash, settings.seed, number) >= settings.row_share
    )


def _build_histograms(
    block: _BinnedBlock,
    node: np.ndarray,
    nodes: int,
    excluded: np.ndarray,
    settings: Boosting,
) -> np.ndarray:
    """Sum residuals and weights by output, node, feature and bin."""
    (residual, weight), outputs = _residuals_and_weights(block, settings), len(node)
    # Route excluded rows to a dummy node, which is dropped afterwards.
    dummy_offset = outputs * nodes * settings.bins
    first_cell = (node + np.arange(outputs)[:, None] * nodes) * settings.bins
    first_cell = np.where(excluded, dummy_offset, first_cell)
    sums = _histograms(
        block.bins,
        first_cell,
        dummy_offset + settings.bins,
        [quantize(residual), weight],
    )
    by_node = sums[..., :dummy_offset].reshape(2, len(block.bins), outputs, nodes, -1)
    return by_node.transpose(0, 2, 3, 1, 4)


def _compute_root_stats(
    block: _BinnedBlock, unapplied: Sequence[_Nodes], guess: dict, settings: Boosting
) -> list[np.ndarray]:
    """Return per-output training and validation error sums, and a new round's frontier histograms."""
    block = _apply_rounds(block, unapplied)
    (residual, _), held_out = _residuals_and_weights(block, settings), block.held_out
    error_sums = quantize(
        np.array([residual**2 * ~held_out, np.abs(residual) * held_out])
    ).sum(axis=2)
    node = route_rows(block.bins, guess["feature"], guess["cut"], guess["levels"])
    excluded = _excluded_row_mask(block, guess["number"], settings)
    return [
        error_sums,
        _build_histograms(block, node, 2 ** guess["levels"], excluded, settings),
    ]


def _lighter_child_histograms(
    block: _BinnedBlock, unapplied: Sequence[_Nodes], growing: dict, settings: Boosting
) -> list[np.ndarray]:
    """Build a histogram for the lower-weight child of each of the current round's latest splits."""
    node = route_rows(block.bins, growing["feature"], growing["cut"], growing["levels"])
    mask = np.array(
        [lighter.take(node_ids) for lighter, node_ids in zip(growing["lighter"], node)]
    )
    mask &= ~_excluded_row_mask(block, growing["number"], settings)
    row_idx = np.flatnonzero(mask.any(axis=0))
    node, mask, *arrays = (arr.take(row_idx, axis=-1) for arr in (node, mask, *block))
    num_parents = 2 ** (growing["levels"] - 1)
    return [
        _build_histograms(
            _apply_rounds(_BinnedBlock(*arrays), unapplied),
            node >> 1,
            num_parents,
            ~mask,
            settings,
        )
    ]


def _derive_sibling_histograms(
    trees: _BoostingRound, parents: np.ndarray, lighter: np.ndarray
) -> np.ndarray:
    """Return all frontier histograms, deriving each sibling as its parent minus the lighter child."""
    children = (hist.repeat(2, axis=2) for hist in (lighter, parents - lighter))
    return np.where(trees.lighter[..., None, None], *children)


def _deepen(trees: _BoostingRound, histogram: np.ndarray, settings: Boosting) -> None:
    """Apply the highest-gain split to each frontier node, and set leaf values at maximum depth."""
    _, outputs, nodes, num_features, bins = histogram.shape
    left = histogram.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left

    def node_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    allowed = np.minimum(left[1], right[1]) >= settings.min_leaf_weight
    if settings.feature_share < 1:
        draws = np.random.default_rng([settings.seed, trees.number]).random(
            (outputs, 1, num_features, 1)
        )
        allowed &= draws.argsort(axis=2) < max(
            1, round(settings.feature_share * num_features)
        )
    gain = (
        (node_score(left) + node_score(right) - node_score(total)) * allowed
    ).reshape(outputs, nodes, -1)
    # A node with no gain splits after the last bin, which routes all its rows left.
    best_split = np.where(gain.max(axis=-1) > MIN_GAIN, gain.argmax(axis=-1), bins - 1)
    feature, split_bin = np.divmod(best_split, bins)

    level = slice(nodes - 1, 2 * nodes - 1)
    trees.feature[:, level], trees.cut[:, level] = feature, split_bin
    trees.levels += 1
    split_idx = (slice(None), *np.indices((outputs, nodes)), feature, split_bin)
    residual, weight = np.stack([left[split_idx], right[split_idx]], axis=-1).reshape(
        2, outputs, -1
    )
    lighter_side = weight.reshape(outputs, nodes, 2).argmin(axis=-1, keepdims=True)
    trees.lighter = (lighter_side == np.arange(2)).reshape(outputs, -1)
    if trees.levels == settings.depth:
        trees.leaf = quantize(
            settings.rate * residual / (weight + settings.l2), _LEAF_UNIT
        )


def _init_round(number: int, outputs: int, settings: Boosting) -> _BoostingRound:
    return _BoostingRound(
        number, *np.zeros((2, outputs, 2**settings.depth - 1), np.intp)
    )


def _likely_roots(
    trees: _BoostingRound, histogram: np.ndarray, settings: Boosting
) -> _BoostingRound:
    """Predict the next round's root splits from the completed round's last ``histogram``.

    Each bin's residuals are reduced by the leaf values of its rows. These are known for the node's
    split feature and approximated by the node's mean leaf value for other features. Depth-1 trees
    skip the prediction because there is no pass to save.
    """
    residual, weight = histogram
    outputs, nodes, num_features, bins = residual.shape
    guess = _init_round(trees.number + 1, outputs, settings)
    if settings.depth == 1:
        return guess
    feature, split_bin = (
        arr[:, nodes - 1 :, None, None] for arr in (trees.feature, trees.cut)
    )
    left, right = (trees.leaf[:, side::2, None, None] for side in (0, 1))
    leaves = np.where(np.arange(bins) > split_bin, right, left)
    is_split_feature = np.c_[:num_features] == feature
    leaf_sum, weight_sum = (
        (arr * is_split_feature).sum(axis=(2, 3), keepdims=True)
        for arr in (weight * leaves, weight)
    )
    next_residual = residual - weight * np.where(
        is_split_feature, leaves, leaf_sum / weight_sum.clip(min=_SUM_UNIT)
    )
    _deepen(
        guess, np.array([next_residual, weight]).sum(axis=2, keepdims=True), settings
    )
    return guess


def _split_roots(
    guess: _BoostingRound, histogram: np.ndarray, settings: Boosting
) -> tuple[_BoostingRound, np.ndarray]:
    """Split the roots, and also the next level if every root split was predicted correctly.

    Returns the round and the histograms of the most recently split nodes.
    """
    trees = _init_round(guess.number, len(guess.cut), settings)
    root_hist = histogram.sum(2, keepdims=True)
    _deepen(trees, root_hist, settings)
    matches_guess = np.array_equal(
        [trees.feature, trees.cut], [guess.feature, guess.cut]
    )
    if not (guess.levels and matches_guess):
        return trees, root_hist
    _deepen(trees, histogram, settings)
    return trees, histogram


def early_stop(errors: np.ndarray, patience: int | None) -> tuple[int, int | None]:
    """Return the round to keep and the early stopping round (None if not reached), both 1-based."""
    if patience is None or len(errors) == 0:
        return len(errors), None
    rounds = np.arange(1, len(errors) + 1)
    improved = errors < np.minimum.accumulate(np.r_[np.inf, errors[:-1]])
    best = np.maximum.accumulate(rounds * improved)
    stop_rounds = rounds[rounds - best >= patience]
    return (
        (int(best[stop_rounds[0] - 1]), int(stop_rounds[0]))
        if len(stop_rounds)
        else (int(best[-1]), None)
    )


def _run_boosting_rounds(
    binned: Blocks, outputs: int, settings: Boosting
) -> tuple[list[_Nodes], np.ndarray]:
    """Run boosting and return the completed rounds with their training and validation error sums."""
    root_stats_fn = partial(_compute_root_stats, settings=settings)
    # Each level needs its own function, because result size determines where it is aggregated.
    level_stats_fns = {
        n: partial(_lighter_child_histograms, settings=settings)
        for n in range(1, settings.depth)
    }
    completed: list[_Nodes] = []
    errors = np.zeros((settings.rounds + 1, 2, outputs))
    scored = binned
    num_applied = 0
    guess = _init_round(0, outputs, settings)
    try:
        while True:
            num_completed, prev_scored = len(completed), scored
            if num_completed - num_applied >= _ROUNDS_PER_COPY:
                source, first_round = (
                    (scored, num_applied)
                    if num_completed % _ROUNDS_PER_REBUILD
                    else (binned, 0)
                )
                scored, num_applied = (
                    source.changed(
                        partial(_apply_rounds, rounds=completed[first_round:])
                    ),
                    num_completed,
                )
            errors[num_completed], histogram = scored.total(
                root_stats_fn, completed[num_applied:], vars(guess)
            )
            if prev_scored not in (scored, binned):
                prev_scored.release()

            curves = errors[1 : num_completed + 1]
            should_stop = all(
                early_stop(curve, settings.patience)[1] for curve in curves[:, 1].T
            )
            if should_stop or num_completed == settings.rounds:
                return completed, curves
            trees, histogram = _split_roots(guess, histogram, settings)
            while trees.leaf is None:
                (lighter,) = scored.total(
                    level_stats_fns[trees.levels], completed[num_applied:], vars(trees)
                )
                histogram = _derive_sibling_histograms(trees, histogram, lighter)
                _deepen(trees, histogram, settings)
            completed.append((trees.feature, trees.cut, trees.leaf))
            guess = _likely_roots(trees, histogram, settings)
    finally:
        scored.release()
        binned.release()


def _fit_arrays(
    blocks: Blocks, settings: Boosting, outputs: int, start: Trees | None
) -> tuple[np.ndarray, ...]:
    """Fit and return each output's base score, split features, thresholds, leaves and error curves."""
    value_counts = blocks.total(_value_counts, add=_merge_value_counts)
    edges = np.array(
        [_bin_edges(*feature_counts, settings.bins) for feature_counts in value_counts]
    )
    num_rows, train_counts, label_sums = blocks.total(
        partial(_label_stats, outputs=outputs)
    )
    means = quantize(label_sums / train_counts.clip(min=1), _LEAF_UNIT)
    base = np.zeros(outputs) if start or settings.softmax else means
    binned = blocks.changed(partial(_bin_block, edges=edges, base=base, start=start))
    completed, error_sums = _run_boosting_rounds(binned, outputs, settings)

    split_feature, split_bin, leaf = (
        np.stack(arrays, axis=1) for arrays in zip(*completed)
    )
    threshold = np.c_[edges, np.full(len(edges), np.inf)][split_feature, split_bin]
    errors = error_sums / np.array([train_counts, num_rows - train_counts]).clip(min=1)
    return base, split_feature, threshold, leaf, errors.T


def fit_boosted_trees(
    blocks: Blocks,
    features: Sequence[str],
    settings: Boosting,
    outputs: int = 1,
    start: Trees | None = None,
) -> list[BoostingResult]:
    """Fit ``outputs`` models at once, warm-starting each from ``start`` if given.

    Output N is validated on fold N and trained on all other rows. Its target is label column N,
    the only label column, or, with ``softmax``, whether that column equals N.
    """
    results = []
    for base, *nodes, errors in zip(*_fit_arrays(blocks, settings, outputs, start)):
        best_round, stop_round = early_stop(errors[1], settings.patience)
        trees = Trees(tuple(features), float(base), *nodes).first(best_round)
        results.append(
            BoostingResult(
                start.followed_by(trees) if start else trees, *errors[:, :stop_round]
            )
        )
    return results

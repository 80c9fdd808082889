"""Tests for per-event tree models: reference parity for any slice count, and the training job."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gridcast.ml import event_models
from gridcast.ml.event_models import FoldTreeLearner
from gridcast.sources.csv_tables import read_table_csv
from tests.helpers import values

FEATURES = ["a", "b", "c"]
ENTRANT = ["series_id", "season", "round_no", "driver"]


def make_synthetic_data(num_rows, seed=0):
    """Generate features and noisy labels that depend on an XOR interaction of two features."""
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 20, (num_rows, 3)).astype(float)
    return features, 18.0 * ((features[:, 0] > 8) ^ (features[:, 1] > 10)) + rng.normal(
        size=num_rows
    )


def fit_reference_tree(features, residuals, settings):
    """Grow a tree leaf-wise using exhaustive split search and return its fitted values."""

    def iter_splits(indices, depth):
        for column in features[indices].T if depth != settings.depth else []:
            for threshold in np.unique(column):
                children = indices[column <= threshold], indices[column > threshold]
                if min(map(len, children)) >= settings.min_leaf_rows:
                    scores = [
                        residuals[node_indices].sum() ** 2 / len(node_indices)
                        for node_indices in (*children, indices)
                    ]
                    yield scores[0] + scores[1] - scores[2], [
                        (child, depth + 1) for child in children
                    ]

    leaves = [(np.arange(len(residuals)), 0)]
    while len(leaves) < settings.leaves:
        candidates = [
            (*split, leaf_index)
            for leaf_index, leaf in enumerate(leaves)
            for split in iter_splits(*leaf)
        ]
        gain, children, leaf_index = max(
            candidates, key=lambda split: split[0], default=(0, None, None)
        )
        if gain <= 1e-9:
            break
        leaves[leaf_index : leaf_index + 1] = children
    fitted_values = np.zeros(len(residuals))
    for indices, _ in leaves:
        fitted_values[indices] = residuals[indices].mean()
    return fitted_values


def run_boosting(settings, features, labels, held_out, num_slices=1):
    """Run boosting to completion across all slices and return the first slice's state."""
    bin_edges = [np.unique(column)[:-1] + 0.5 for column in features.T]
    states = [
        settings.begin(
            features[indices], labels[indices], bin_edges, held_out[:, indices]
        )
        for indices in np.array_split(np.arange(len(labels)), num_slices)
    ]
    while (partial_sums := [settings.measure(state) for state in states])[
        0
    ] is not None:
        for state in states:
            settings.advance(state, sum(partial_sums))
    return states[0]


def make_event_rows(spark, rows_per_event):
    features, labels = make_synthetic_data(sum(rows_per_event.values()))
    row_ids = np.arange(len(labels))
    columns = {
        "series_id": np.ones_like(row_ids),
        "season": np.full(len(row_ids), 2024, np.int32),
        "round_no": (row_ids // 20).astype(np.int32),
        "driver": (row_ids % 20).astype(str),
        "event_name": np.repeat(list(rows_per_event), list(rows_per_event.values())),
        **{
            name: pa.array(column, mask=column == 0)
            for name, column in zip(FEATURES, features.T)
        },
        "finish_position": labels,
    }
    return event_models.with_cv_folds(spark.createDataFrame(pa.table(columns)))


def test_respects_max_depth_and_deeper_trees_learn_feature_interactions(spark):
    training_df = make_event_rows(spark, {"Cup": 1000})

    def fit_with_depth(depth):
        models_df = event_models.fit_fold_models(
            training_df, FEATURES, FoldTreeLearner(rounds=60, depth=depth)
        )
        return models_df.selectExpr(
            "cv_mae", "folds.trees.depth", "folds.mixed_trees"
        ).first()

    shallow = fit_with_depth(1)
    deep = fit_with_depth(4)
    assert (
        shallow.depth == [1] * 5
        and shallow.mixed_trees == [0] * 5
        and shallow.cv_mae > 8
    )
    assert deep.depth == [4] * 5 and min(deep.mixed_trees) > 30 and deep.cv_mae < 2


def test_single_slice_events_compute_bin_edges_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        event_models, "_thresholds", lambda *_: pytest.fail("Values are shuffled.")
    )
    training_df = make_event_rows(spark, {"Cup": 90, "Classic": 60})
    assert (
        event_models.fit_fold_models(
            training_df, FEATURES, FoldTreeLearner(rounds=2)
        ).count()
        == 2
    )


@pytest.mark.parametrize("bins", [7, 255])
def test_local_and_distributed_bin_edges_match(spark, bins):
    rng = np.random.default_rng(bins)
    features = np.c_[rng.normal(size=400), rng.normal(size=400).round(), np.ones(400)]
    schema = "series_id bigint, event_name string, values array<double>"
    features_df = spark.createDataFrame(
        [(1, "Cup", row) for row in features.tolist()], schema
    )
    local_edges = [
        event_models._bin_edges(column, bins).tolist() for column in features.T
    ]
    assert event_models._thresholds(features_df, bins).first()["edges"] == local_edges

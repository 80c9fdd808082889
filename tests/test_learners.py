"""Numerical tests for the learners against reference implementations and across partitionings."""

from dataclasses import replace
from itertools import count, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from gridcast.ml import blocks, boosting, fitting, network
from gridcast.ml.blocks import NO_FOLD, Block, Blocks, NotTrainableError
from gridcast.ml.boosting import Boosting, fit_boosted_trees, early_stop, softmax
from gridcast.ml.scaling import fit_scaling, identity_scaling
from gridcast.ml.scoring import with_class_probabilities, with_scores
from gridcast.ml.store import ModelStore, load_scaling, save_scaling
from gridcast.operators.evaluation import mae
from tests.helpers import InProcessBlocks, make_df, values

FEATURES = ["a", "b", "c"]


def make_synthetic_data(num_rows=400, seed=0):
    rng = np.random.default_rng(seed)
    inputs = rng.integers(0, 12, (num_rows, 3)).astype(float)
    return inputs, inputs[:, 0] + 3 * (inputs[:, 1] > inputs[:, 2]) + rng.normal(
        size=num_rows
    )


def make_single_block(inputs, labels, fold_ids=None):
    hashes = np.random.default_rng(1).integers(2**64, size=len(labels), dtype=np.uint64)
    folds = np.full(len(labels), NO_FOLD) if fold_ids is None else fold_ids
    return InProcessBlocks(
        [Block(inputs, labels[:, None].astype(float), folds, hashes)]
    )


def make_training_df(spark, inputs, labels):
    columns = {
        "id": np.arange(len(labels)),
        **dict(zip(FEATURES, inputs.T)),
        "y": labels,
    }
    return spark.createDataFrame(pa.table(columns))


def fit_reference_tree(inputs, residuals, depth):
    """Fit a regression tree by exhaustive split search and return its fitted values."""

    def score_node(node_residuals):
        return node_residuals.sum() ** 2 / (len(node_residuals) + 1)

    splits = [
        column <= value for column in inputs.T for value in np.unique(column)[:-1]
    ]
    gains = [
        score_node(residuals[left])
        + score_node(residuals[~left])
        - score_node(residuals)
        for left in splits
    ]
    predictions = np.full(len(residuals), residuals.sum() / (len(residuals) + 1))
    if depth and splits and max(gains) > 1e-9:
        left = splits[np.argmax(gains)]
        for mask in (left, ~left):
            predictions[mask] = fit_reference_tree(
                inputs[mask], residuals[mask], depth - 1
            )
    return predictions


def test_boosting_matches_reference_implementation():
    inputs, labels = make_synthetic_data()
    expected = np.full(len(labels), labels.mean())
    for _ in range(12):
        expected += 0.1 * fit_reference_tree(inputs, labels - expected, 3)
    params = Boosting(rounds=12, depth=3)
    (fitted,) = fit_boosted_trees(make_single_block(inputs, labels), FEATURES, params)
    np.testing.assert_allclose(fitted.trees.predict(inputs), expected)


def fit_and_count_passes(train_blocks, params, outputs):
    """Fit boosted trees and return the model records and the number of passes over the data."""
    original_total = InProcessBlocks.total
    with patch.object(
        InProcessBlocks, "total", autospec=True, side_effect=original_total
    ) as total_spy:
        fits = fit_boosted_trees(train_blocks, FEATURES, params, outputs)
    return [fitted.trees.to_record() for fitted in fits], total_spy.call_count


@pytest.mark.parametrize(
    ("plan", "outputs", "share_of_passes"),
    [
        (Boosting(rounds=60), 1, 0.85),
        (Boosting(rounds=20, depth=1), 1, 1),
        (Boosting(rounds=20, depth=2, patience=3), 3, 0.85),
        (fitting.POSITION_CLASSIFIER_PARAMS, 4, 1),
    ],
)
def test_speculative_root_splits_save_passes_without_changing_trees(
    monkeypatch, plan, outputs, share_of_passes
):
    inputs, labels = make_synthetic_data()
    fold_ids = np.arange(len(labels)) % outputs if plan.patience else None
    train_blocks = make_single_block(
        inputs, labels // 4 if plan.softmax else labels, fold_ids
    )
    speculative_models, speculative_passes = fit_and_count_passes(
        train_blocks, plan, outputs
    )

    def skip_speculation(trees, *_):
        return boosting._init_round(trees.number + 1, outputs, plan)

    monkeypatch.setattr(boosting, "_likely_roots", skip_speculation)
    baseline_models, baseline_passes = fit_and_count_passes(train_blocks, plan, outputs)
    assert speculative_models == baseline_models
    assert speculative_passes <= share_of_passes * baseline_passes


def test_only_first_pass_per_tree_bins_more_than_half_of_rows():
    with patch.object(
        boosting, "_histograms", wraps=boosting._histograms
    ) as histograms_spy:
        fit_boosted_trees(
            make_single_block(*make_synthetic_data(400)), FEATURES, Boosting(rounds=10)
        )
    row_counts = [call.args[0].shape[1] for call in histograms_spy.call_args_list]
    assert len(row_counts) > 30
    assert [num_rows for num_rows in row_counts if num_rows > 200] == [400] * 11


@pytest.mark.parametrize(
    "plan", [Boosting(rounds=12), fitting.POSITION_CLASSIFIER_PARAMS]
)
def test_histogram_subtraction_matches_directly_computed_sibling(monkeypatch, plan):
    inputs, labels = make_synthetic_data()
    train_blocks = make_single_block(
        inputs, labels // 4 if plan.softmax else labels, np.arange(len(labels)) % 4
    )
    expected = fit_and_count_passes(train_blocks, plan, 4)
    original_deepen = boosting._deepen

    def deepen_with_heavier_child(trees, *args):
        original_deepen(trees, *args)
        trees.lighter = ~trees.lighter

    monkeypatch.setattr(boosting, "_deepen", deepen_with_heavier_child)
    assert fit_and_count_passes(train_blocks, plan, 4) == expected


def test_training_loss_matches_model_and_is_non_increasing():
    inputs, labels = make_synthetic_data()
    (fitted,) = fit_boosted_trees(
        make_single_block(inputs, labels), FEATURES, Boosting(rounds=40)
    )
    assert fitted.trees.size == len(fitted.train_mse) == 40
    assert all(current <= previous for previous, current in pairwise(fitted.train_mse))
    errors = fitted.trees.predict(inputs) - labels
    assert fitted.train_mse[-1] == pytest.approx((errors**2).mean())


def test_held_out_labels_do_not_leak_into_fold_model():
    inputs, labels = make_synthetic_data()
    fold_ids = np.arange(len(labels)) % 3
    fits = [
        fit_boosted_trees(
            make_single_block(inputs, labels + shift * (fold_ids == 1), fold_ids),
            FEATURES,
            Boosting(rounds=8),
            3,
        )
        for shift in (0, 50)
    ]
    unchanged = [np.array_equal(a.trees.leaf, b.trees.leaf) for a, b in zip(*fits)]
    assert unchanged == [False, True, False]


def test_early_stopping_keeps_best_round_per_fold():
    inputs, labels = make_synthetic_data()
    fold_ids = np.arange(len(labels)) % 3
    fits = fit_boosted_trees(
        make_single_block(inputs, labels, fold_ids),
        FEATURES,
        Boosting(patience=5),
        outputs=3,
    )
    for fold_id, fitted in enumerate(fits):
        errors = np.abs(fitted.trees.predict(inputs) - labels)[fold_ids == fold_id]
        assert len(fitted.validation_mae) == fitted.trees.size + 5
        assert fitted.validation_mae.min() == pytest.approx(errors.mean())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=20), st.integers(1, 5))
def test_early_stop_respects_patience(errors, patience):
    best_round, stop_round = 1, None
    for current_round, error in enumerate(errors, start=1):
        best_round = current_round if error < errors[best_round - 1] else best_round
        if current_round - best_round >= patience:
            stop_round = current_round
            break
    assert early_stop(np.array(errors, float), patience) == (best_round, stop_round)


def test_warm_start_matches_single_longer_fit():
    train_blocks = make_single_block(*make_synthetic_data())
    params = Boosting(rounds=10)
    initial_model = fit_boosted_trees(train_blocks, FEATURES, params)[0].trees
    warm_start_model = fit_boosted_trees(
        train_blocks, FEATURES, params, start=initial_model
    )[0].trees
    single_fit_model = fit_boosted_trees(
        train_blocks, FEATURES, replace(params, rounds=20)
    )[0].trees
    np.testing.assert_array_equal(warm_start_model.leaf[:10], initial_model.leaf)
    np.testing.assert_allclose(warm_start_model.leaf, single_fit_model.leaf, atol=1e-12)


def test_softmax_trees_learn_separable_classes():
    inputs, _ = make_synthetic_data()
    classes = inputs[:, 0] // 3
    fits = fit_boosted_trees(
        make_single_block(inputs, classes),
        FEATURES,
        fitting.POSITION_CLASSIFIER_PARAMS,
        outputs=5,
    )
    probabilities = softmax(
        np.array([fitted.trees.predict(inputs) for fitted in fits])
    ).T
    assert (probabilities.argmax(axis=1) == classes).all()
    assert probabilities[:, 4].max() < 0.2


def test_boosting_fits_single_row_with_constant_features():
    (fitted,) = fit_boosted_trees(
        make_single_block(np.ones((1, 3)), np.array([4.0])),
        FEATURES,
        Boosting(rounds=3),
    )
    assert fitted.trees.predict(np.zeros((2, 3))).tolist() == [4, 4]


@pytest.mark.parametrize("absolute", [False, True])
def test_network_gradient_matches_finite_differences(absolute):
    inputs, labels = make_synthetic_data(20)
    model = network.init_network(
        make_single_block(inputs, labels), identity_scaling(FEATURES)
    )
    gradient = network.loss_gradient(
        model.weights, inputs, labels[:, None], 1.0, absolute
    )

    def compute_loss(weights):
        errors = np.abs(replace(model, weights=weights).predict(inputs) - labels)
        return (errors if absolute else errors**2).sum()

    for direction in np.random.default_rng(2).normal(size=(10, len(gradient))) * 1e-8:
        finite_diff = (
            compute_loss(model.weights + direction)
            - compute_loss(model.weights - direction)
        ) / 2
        assert finite_diff == pytest.approx(gradient @ direction, rel=1e-4)


@pytest.mark.parametrize("training", [fitting.MLP_PARAMS, fitting.MINIBATCH_MLP_PARAMS])
def test_network_beats_mean_baseline_on_held_out_data(training):
    train_blocks, (inputs, labels) = make_single_block(
        *make_synthetic_data()
    ), make_synthetic_data(seed=5)
    model = network.train(
        train_blocks,
        network.init_network(train_blocks, identity_scaling(FEATURES)),
        training,
    ).network
    errors = np.abs(model.predict(inputs) - labels)
    assert errors.mean() < 0.5 * np.abs(labels - labels.mean()).mean()


def test_batch_predictions_match_single_row_predictions():
    inputs, labels = make_synthetic_data(101)
    train_blocks = make_single_block(inputs, labels)
    trees = fit_boosted_trees(train_blocks, FEATURES, Boosting())[0].trees
    for model in (
        trees,
        network.init_network(train_blocks, identity_scaling(FEATURES)),
    ):
        row_predictions = [model.predict(row[None])[0] for row in inputs]
        assert model.predict(inputs).tolist() == row_predictions
        assert model.predict(inputs[:0]).tolist() == []


def test_models_are_invariant_to_partition_count_and_arrow_batch_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    inputs = np.c_[rng.standard_cauchy((21_000, 2)), rng.integers(2, size=21_000)]
    labels = np.tanh(inputs[:, 0]) + 3 * inputs[:, 2] + rng.normal(size=len(inputs))
    inputs[:2, 2] = -999, 999
    mlp_params = [
        replace(params, epochs=3)
        for params in (fitting.MLP_PARAMS, fitting.MINIBATCH_MLP_PARAMS)
    ]

    def fit_and_predict(num_partitions, batch_size):
        monkeypatch.setattr(blocks, "partition_count", lambda *_: num_partitions)
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        train_df = make_training_df(session, inputs, labels)
        trees = fitting.fit_gbt(train_df, FEATURES, "y", Boosting(rounds=6), ["id"])
        assert (trees.split_feature[0, 0], trees.threshold[0, 0]) == (2, 0.5)
        mlp_models = [
            fitting.fit_mlp(train_df, FEATURES, "y", params, ["id"])
            for params in mlp_params
        ]
        return [model.predict(inputs) for model in (trees, *mlp_models)]

    num_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs().size()
    expected = fit_and_predict(1, 30_000)
    for actual in (fit_and_predict(2, 30_000), fit_and_predict(8, 700)):
        np.testing.assert_array_equal(actual[0], expected[0])
        np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= num_cached_rdds


def test_cache_eviction_during_fit_does_not_change_model(spark, monkeypatch):
    inputs, labels = make_synthetic_data()
    train_df = make_training_df(spark, inputs, labels)
    params = Boosting(rounds=24, depth=2)
    baseline_model = fitting.fit_gbt(train_df, FEATURES, "y", params, ["id"])
    original_total = Blocks.total
    pass_counter = count()

    def total_with_eviction(self, *args, **kwargs):
        if next(pass_counter) == 22:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        return original_total(self, *args, **kwargs)

    monkeypatch.setattr(Blocks, "total", total_with_eviction)
    recovered_model = fitting.fit_gbt(train_df, FEATURES, "y", params, ["id"])
    assert next(pass_counter) > 22
    np.testing.assert_allclose(
        recovered_model.predict(inputs), baseline_model.predict(inputs)
    )


def test_gbt_accuracy_is_comparable_to_mllib(spark, quick_passes):
    train_df = make_training_df(spark, *make_synthetic_data(1500))
    test_df = make_training_df(spark, *make_synthetic_data(1500, seed=5))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regressor = GBTRegressor(labelCol="y", maxIter=20, maxDepth=4)
    mllib_scored_df = regressor.fit(assembler.transform(train_df)).transform(
        assembler.transform(test_df)
    )
    model = fitting.fit_gbt(train_df, FEATURES, "y", key=["id"])
    metrics_df = with_scores(mllib_scored_df, {"own": model}).agg(
        mae("own", "y"), mae("prediction", "y")
    )
    model_mae, mllib_mae = metrics_df.first()
    assert model_mae < 1.02 * mllib_mae


def test_tree_aggregation_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_FAN_IN", 2)
    distributed_blocks = Blocks(spark.sparkContext.parallelize(range(1, 6), 7))
    assert distributed_blocks.total(lambda x: [1, x]) == [5, 15]
    distributed_blocks.release()


def test_fit_raises_on_untrainable_data(spark):
    train_df = make_training_df(spark, make_synthetic_data(5)[0], np.ones(5))
    with pytest.raises(NotTrainableError, match="two distinct"):
        fitting.fit_gbt(train_df, FEATURES, "y", key=["id"])
    with pytest.raises(NotTrainableError, match="no rows"):
        fitting.fit_mlp(train_df.limit(0), FEATURES, "y", key=["id"])


def test_scaling_uses_population_stddev(spark, tmp_path):
    df = make_df(spark, "a double, b double", "a b", [(1.0, 0.1), (5.0, 0.1)])
    scaling = fit_scaling(df, ["a", "b"])
    assert scaling == (["a", "b"], [3, 0.1], [2, 1])
    assert fit_scaling(df.limit(0), ["a"]) == identity_scaling(["a"])
    save_scaling(spark, str(tmp_path / "scaling"), scaling)
    assert load_scaling(spark, str(tmp_path / "scaling")) == scaling


def test_reloaded_models_preserve_scores_and_skip_non_finite_rows(spark, tmp_path):
    inputs, labels = make_synthetic_data(30)
    train_blocks = make_single_block(inputs, labels)
    models = {
        "tree": fit_boosted_trees(train_blocks, FEATURES, Boosting(rounds=5))[0].trees,
        "net": network.init_network(train_blocks, identity_scaling(FEATURES)),
    }
    store = ModelStore(spark, str(tmp_path))
    assert store.load() == {}
    assert store.save(models) == 1
    (tmp_path / "version-2").mkdir()
    assert store.latest_version() == 1

    expected = {
        name: [None, None, *model.predict(inputs)[2:]] for name, model in models.items()
    }
    inputs[0, 1], inputs[1, 2] = np.nan, np.inf
    scored_df = with_scores(make_training_df(spark, inputs, labels), store.load())
    assert values(scored_df, "id tree net") == list(zip(range(30), *expected.values()))


def test_jvm_scores_and_class_probabilities_match_numpy(spark):
    inputs, labels = make_synthetic_data()
    trees = fit_boosted_trees(make_single_block(inputs, labels), FEATURES, Boosting())[
        0
    ].trees
    fits = fit_boosted_trees(
        make_single_block(inputs, inputs[:, 0] // 3),
        FEATURES,
        fitting.POSITION_CLASSIFIER_PARAMS,
        outputs=4,
    )
    class_models = [fitted.trees for fitted in fits]
    boundary_inputs = inputs + 0.5
    scored_df = with_scores(
        make_training_df(spark, boundary_inputs, labels), {"score": trees}
    )
    scored_df = with_class_probabilities(scored_df, class_models, "chances")
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()

    _, scores, probabilities = zip(*values(scored_df, "id score chances"))
    assert list(scores) == trees.predict(boundary_inputs).tolist()
    expected = softmax(
        np.array([model.predict(boundary_inputs) for model in class_models])
    ).T
    np.testing.assert_allclose(probabilities, expected, rtol=1e-12)

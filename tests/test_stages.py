"""Tests that the custom ``pyspark.ml`` stages interoperate with built-in MLlib stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from gridcast.ml.mllib_trees import export_trees
from gridcast.ml.stages import (
    FeatureAssembler,
    NetworkRegressor,
    ScoreBlender,
    TreeRegressor,
)
from tests.helpers import values
from tests.test_learners import FEATURES, make_training_df, make_synthetic_data

pytestmark = pytest.mark.usefixtures("quick_passes")

COLUMN_PARAMS = {"inputCols": FEATURES, "labelCol": "y", "keyCols": ["id"]}


def test_reloaded_pipeline_preserves_predictions_and_skips_incomplete_rows(
    spark, tmp_path
):
    inputs, labels = make_synthetic_data()
    inputs[0, 1], labels[1] = np.nan, np.inf
    train_df = make_training_df(spark, inputs, labels)
    stages = [
        SQLTransformer(statement="SELECT *, b - c AS gap FROM __THIS__"),
        TreeRegressor(
            **COLUMN_PARAMS | {"inputCols": ["a", "gap"]},
            predictionCol="tree",
            maxIter=40,
        ),
        NetworkRegressor(**COLUMN_PARAMS, predictionCol="net", stepSize=0.01),
        ScoreBlender(inputCols=["tree", "net"], netWeight=0.6),
        FeatureAssembler(inputCols=["gap", "a"]),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/recipe")
    fitted_model = Pipeline.load(f"{tmp_path}/recipe").fit(train_df)
    fitted_model.save(f"{tmp_path}/model")
    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    assert loaded_model.stages[1].fitted.size == 40

    columns = "id tree net prediction features"
    first_row, *other_rows = scored_rows = values(
        loaded_model.transform(train_df), columns
    )
    assert scored_rows == values(fitted_model.transform(train_df), columns)
    assert first_row == (0, None, None, None, None)
    _, tree_scores, net_scores, blended_scores, vectors = map(
        np.array, zip(*other_rows)
    )
    np.testing.assert_allclose(blended_scores, 0.4 * tree_scores + 0.6 * net_scores)
    np.testing.assert_array_equal(
        vectors, np.c_[inputs[:, 1] - inputs[:, 2], inputs[:, 0]][1:]
    )
    assert np.abs(blended_scores - labels[1:])[1:].mean() < 1


def test_best_grid_search_model_exports_to_mllib(spark, tmp_path):
    inputs, labels = make_synthetic_data()
    train_df = make_training_df(spark, inputs, labels)
    regressor = TreeRegressor(**COLUMN_PARAMS, maxIter=20)
    grid = ParamGridBuilder().addGrid(regressor.maxDepth, [1, 4]).build()
    evaluator = RegressionEvaluator(labelCol="y", metricName="mae")
    search = TrainValidationSplit(
        estimator=regressor, estimatorParamMaps=grid, evaluator=evaluator
    )
    best_model = search.setSeed(1).fit(train_df).bestModel.fitted
    assert best_model.depth == 4

    export_trees(spark, best_model, f"{tmp_path}/trees")
    features_df = FeatureAssembler(inputCols=FEATURES).transform(train_df)
    scored_df = GBTRegressionModel.load(f"{tmp_path}/trees").transform(features_df)
    assert values(scored_df, "id prediction") == list(
        enumerate(best_model.predict(inputs))
    )

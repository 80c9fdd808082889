"""Fit and update models on DataFrames.

Input rows must have finite features and labels, and a unique ``key``. The input is scanned more
than once, so it should come from a table or a checkpoint.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.feature_sets import FINISH
from gridcast.functions.numbers import blend_target, validate_blend_weight
from gridcast.keys import ENTRANT_KEY
from gridcast.ml.blocks import NotTrainableError, training_blocks
from gridcast.ml.boosting import BoostingResult, Boosting, fit_boosted_trees
from gridcast.ml.network import Network, Training, init_network, train
from gridcast.ml.scaling import Scaling, fit_scaling
from gridcast.ml.scoring import Model, with_scores
from gridcast.ml.trees import Trees
from gridcast.operators.evaluation import FIELD_SIZE, mae
from gridcast.operators.splits import FOLDS

log = logging.getLogger(__name__)

# Hyperparameters for the library's models.
GBT_PARAMS = Boosting(rounds=300, depth=4, rate=0.1)
GBT_UPDATE_PARAMS = replace(GBT_PARAMS, rounds=100)
GBT_CV_PARAMS = replace(GBT_PARAMS, rounds=500, patience=20, min_leaf_weight=20)
LIVE_GBT_PARAMS = replace(GBT_PARAMS, rounds=100, min_leaf_weight=20)
POSITION_CLASSIFIER_PARAMS = Boosting(
    rounds=10,
    depth=6,
    rate=0.1,
    row_share=0.8,
    feature_share=0.8,
    softmax=True,
    bins=32,
)
MLP_PARAMS = Training(epochs=300, dropout=0.2, rate=0.001)
SHORT_MLP_PARAMS = replace(MLP_PARAMS, epochs=200)
MLP_UPDATE_PARAMS = replace(MLP_PARAMS, epochs=100)
MINIBATCH_MLP_PARAMS = Training(
    epochs=50, absolute_error=True, dropout=0.0, rate=0.005, batches=4
)
MINIBATCH_MLP_UPDATE_PARAMS = replace(MINIBATCH_MLP_PARAMS, epochs=30)


def fit_gbt(
    rows: DataFrame,
    features: Sequence[str],
    label: str = FINISH,
    settings: Boosting = GBT_PARAMS,
    key: Sequence[str] = ENTRANT_KEY,
    allow_constant: bool = False,
) -> Trees:
    """Fit boosted regression trees. Requires two distinct labels unless ``allow_constant`` is set."""
    if not allow_constant and not rows.agg(F.min(label) < F.max(label)).first()[0]:
        raise NotTrainableError(f"Trees need two distinct values of {label}.")
    with training_blocks(rows, features, [label], key, trees=1) as blocks:
        return fit_boosted_trees(blocks, features, settings)[0].trees


def fit_gbt_cv(
    rows: DataFrame,
    features: Sequence[str],
    label: str = FINISH,
    settings: Boosting = GBT_CV_PARAMS,
    key: Sequence[str] = ENTRANT_KEY,
    num_folds: int = FOLDS,
) -> list[BoostingResult]:
    """Fit one model per 0-based ``fold`` value, holding out that fold for early stopping."""
    with training_blocks(
        rows, features, [label], key, validate=True, trees=num_folds
    ) as blocks:
        return fit_boosted_trees(blocks, features, settings, outputs=num_folds)


def cv_mae(fold_results: Sequence[BoostingResult]) -> float:
    """Return the unweighted mean of each fold's best validation MAE."""
    return float(
        sum(result.validation_mae.min() for result in fold_results) / len(fold_results)
    )


def fit_position_classifier(
    rows: DataFrame,
    features: Sequence[str],
    label: str = FINISH,
    settings: Boosting = POSITION_CLASSIFIER_PARAMS,
    key: Sequence[str] = ENTRANT_KEY,
    num_positions: int = FIELD_SIZE,
) -> list[Trees]:
    """Fit softmax trees for labels from 1 to ``num_positions``, returning one model per position."""
    train_df = rows.withColumn("_class", F.col(label) - 1)
    with training_blocks(
        train_df, features, ["_class"], key, trees=num_positions
    ) as blocks:
        return [
            result.trees
            for result in fit_boosted_trees(
                blocks, features, settings, outputs=num_positions
            )
        ]


def fit_mlp(
    rows: DataFrame,
    features: Sequence[str],
    label: str = FINISH,
    settings: Training = MLP_PARAMS,
    key: Sequence[str] = ENTRANT_KEY,
    scaling: Scaling | None = None,
) -> Network:
    """Fit a new network, also fitting the feature scaling unless ``scaling`` is given."""
    with training_blocks(
        rows, features, [label], key, batches=settings.batches
    ) as blocks:
        initial_network = init_network(
            blocks, scaling or fit_scaling(rows, features), settings.seed
        )
        return train(blocks, initial_network, settings).network


def _with_soft_targets(
    rows: DataFrame, model: Model, label: str, alphas: Sequence[float]
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame with one soft target per blend weight, and the target column names."""
    if all(validate_blend_weight(alpha) == 1 for alpha in alphas):
        return rows, [label] * len(alphas)
    target_cols = {
        f"_target_{index}": blend_target(F.col("_before"), F.col(label), alpha)
        for index, alpha in enumerate(alphas)
    }
    return with_scores(rows, {"_before": model}).withColumns(target_cols), list(
        target_cols
    )


def sweep_gbt_updates(
    model: Trees,
    rows: DataFrame,
    alphas: Sequence[float],
    label: str = FINISH,
    settings: Boosting = GBT_UPDATE_PARAMS,
    key: Sequence[str] = ENTRANT_KEY,
) -> list[Trees]:
    """Compute one :func:`update_gbt` result per blend weight, sharing passes over the data."""
    rows, target_cols = _with_soft_targets(rows, model, label, alphas)
    settings = replace(settings, depth=model.depth)
    with training_blocks(
        rows, model.features, target_cols, key, trees=len(alphas)
    ) as blocks:
        return [
            result.trees
            for result in fit_boosted_trees(
                blocks, model.features, settings, len(alphas), model
            )
        ]


def update_gbt(
    model: Trees,
    rows: DataFrame,
    alpha: float = 1.0,
    label: str = FINISH,
    settings: Boosting = GBT_UPDATE_PARAMS,
    key: Sequence[str] = ENTRANT_KEY,
) -> Trees:
    """Append trees fitted to a blend of the labels (weight ``alpha``) and current predictions."""
    return sweep_gbt_updates(model, rows, [alpha], label, settings, key)[0]


def update_mlp(
    model: Network,
    rows: DataFrame,
    alpha: float = 1.0,
    label: str = FINISH,
    settings: Training = MLP_UPDATE_PARAMS,
    key: Sequence[str] = ENTRANT_KEY,
) -> Network:
    """Fine-tune on a blend of the labels (weight ``alpha``) and predictions, reusing the scaling."""
    rows, target_cols = _with_soft_targets(rows, model, label, [alpha])
    with training_blocks(
        rows, model.features, target_cols, key, batches=settings.batches
    ) as blocks:
        return train(blocks, model, settings).network


def log_training_mae(scored_df: DataFrame, label: str, *score_cols: str) -> None:
    """Log the MAE of each score column on its model's training data."""
    errors = scored_df.agg(*[mae(name, label) for name in score_cols]).first()
    for name, error in zip(score_cols, errors):
        log.info("Training MAE of %s against %s: %s", name, label, error)

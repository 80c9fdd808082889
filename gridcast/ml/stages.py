"""``pyspark.ml`` estimators and transformers that wrap the library's models.

They can be combined with MLlib stages in a ``Pipeline``, support parameter grids, and are persisted
with their ``PipelineModel``. A fitted stage retains its feature order and scaling.
"""

from dataclasses import replace
from typing import Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasPredictionCol,
    HasStepSize,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.feature_sets import FINISH
from gridcast.functions.numbers import blend_predictions
from gridcast.keys import ENTRANT_KEY
from gridcast.ml import fitting, scoring
from gridcast.ml.store import load_models, save_models
from gridcast.operators.cleaning import all_finite, drop_incomplete
from gridcast.session import truncate_lineage


def _param(name: str, doc: str, converter: object) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _BaseStage(DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable stages that take their params as keyword arguments."""

    defaults: dict[str, object] = {}

    def __init__(self, **kwargs: object):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**kwargs)


class FeatureAssembler(_BaseStage, Transformer, HasInputCols, HasOutputCol):
    """Assemble ``inputCols`` into an MLlib vector, or null if any value is not finite."""

    defaults = {"outputCol": "features"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.getInputCols()
        vector = F.when(all_finite(features), scoring.feature_vector(features))
        return dataset.withColumn(self.getOutputCol(), vector)


class ScoreBlender(_BaseStage, Transformer, HasInputCols, HasPredictionCol):
    """Blend the two ``inputCols``, a tree score and a network score."""

    netWeight = _param(
        "netWeight", "the share of the network, 0 to 1", TypeConverters.toFloat
    )
    defaults = {"netWeight": 0.5}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tree_score, net_score = map(F.col, self.getInputCols())
        blended = blend_predictions(
            tree_score, net_score, self.getOrDefault(self.netWeight)
        )
        return dataset.withColumn(self.getPredictionCol(), blended)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_models(self.sparkSession, f"{path}/data", {"fitted": self.instance.fitted})


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> "FinishModel":
        return (
            super()
            .load(path)
            .holding(load_models(self.sparkSession, f"{path}/data")["fitted"])
        )


class FinishModel(_BaseStage, Model, HasPredictionCol):
    """Score rows with the ``fitted`` trees or network; null where any feature is not finite."""

    fitted: scoring.Model

    def holding(self, model: scoring.Model) -> Self:
        """Set the fitted model, which may come from a ``ModelStore``, and return this stage."""
        self.fitted = model
        return self

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return scoring.with_scores(dataset, {self.getPredictionCol(): self.fitted})


class _BaseRegressor(
    _BaseStage, Estimator, HasInputCols, HasLabelCol, HasPredictionCol
):
    """Base estimator that trains on the rows whose features and label are all finite."""

    keyCols = _param(
        "keyCols", "the columns that tell rows apart", TypeConverters.toListString
    )

    def _fit_with(
        self, fit_fn: object, settings: object, dataset: DataFrame
    ) -> FinishModel:
        features = self.getInputCols()
        label = self.getLabelCol()
        key_cols = self.getOrDefault(self.keyCols)
        train_df = dataset.select(*dict.fromkeys([*key_cols, *features, label]))
        train_df = truncate_lineage(drop_incomplete(train_df, [*features, label]))
        stage = FinishModel(predictionCol=self.getPredictionCol())
        return stage.holding(fit_fn(train_df, features, label, settings, key_cols))


class TreeRegressor(_BaseRegressor, HasMaxIter, HasStepSize):
    """Fit ``maxIter`` boosted trees of depth ``maxDepth`` with learning rate ``stepSize``."""

    maxDepth = _param(
        "maxDepth", "the splits between root and leaf", TypeConverters.toInt
    )
    defaults = {
        "labelCol": FINISH,
        "keyCols": ENTRANT_KEY,
        "maxIter": fitting.GBT_PARAMS.rounds,
        "maxDepth": fitting.GBT_PARAMS.depth,
        "stepSize": fitting.GBT_PARAMS.rate,
    }

    def _fit(self, dataset: DataFrame) -> FinishModel:
        overrides = {
            "rounds": self.getMaxIter(),
            "depth": self.getOrDefault(self.maxDepth),
        }
        settings = replace(fitting.GBT_PARAMS, rate=self.getStepSize(), **overrides)
        return self._fit_with(fitting.fit_gbt, settings, dataset)


class NetworkRegressor(_BaseRegressor, HasMaxIter, HasStepSize):
    """Train an MLP on standardized features for ``maxIter`` epochs at learning rate ``stepSize``."""

    defaults = {
        "labelCol": FINISH,
        "keyCols": ENTRANT_KEY,
        "maxIter": fitting.MLP_PARAMS.epochs,
        "stepSize": fitting.MLP_PARAMS.rate,
    }

    def _fit(self, dataset: DataFrame) -> FinishModel:
        settings = replace(
            fitting.MLP_PARAMS, epochs=self.getMaxIter(), rate=self.getStepSize()
        )
        return self._fit_with(fitting.fit_mlp, settings, dataset)

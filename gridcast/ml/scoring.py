"""Score DataFrames with fitted models: trees in the JVM, networks in a vectorized Arrow UDF."""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.documents import once
from gridcast.ml.blocks import to_matrix
from gridcast.ml.mllib_trees import as_mllib_model
from gridcast.ml.network import Network
from gridcast.ml.trees import Trees
from gridcast.operators.cleaning import all_finite

Model = Trees | Network


def assemble_features(features: Sequence[str]) -> list[Column]:
    """Return the feature columns cast to double, in the given order."""
    return [F.col(name).cast("double") for name in features]


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an MLlib vector, replacing nulls with NaN."""
    filled = [F.coalesce(value, F.lit(np.nan)) for value in assemble_features(features)]
    return array_to_vector(F.array(*filled))


def _network_score(model: Network) -> Column:
    @F.arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        values = to_matrix(columns)
        is_finite = np.isfinite(values)
        return pa.array(
            model.predict(np.where(is_finite, values, 0.0)), mask=~is_finite.all(axis=1)
        )

    return predict(*assemble_features(model.features))


def _apply_trees(
    df: DataFrame, trees: Trees, score: str = "", leaves: str = ""
) -> DataFrame:
    """Add the ensemble prediction as ``score``, or each tree's leaf index as ``leaves``."""
    model = as_mllib_model(df.sparkSession, trees).setFeaturesCol("_features")
    model = model.setPredictionCol(score).setLeafCol(leaves)
    assembled_df = df.withColumn("_features", feature_vector(trees.features))
    return model.transform(assembled_df).drop("_features")


def with_scores(df: DataFrame, models: Mapping[str, Model | None]) -> DataFrame:
    """Add a score column named after each model, null where any feature is not finite.

    A model that is ``None`` scores 0.
    """
    for name, model in models.items():
        if isinstance(model, Trees):
            masked_score = F.when(all_finite(model.features), F.col("_score"))
            scored_df = _apply_trees(df, model, score="_score")
            df = scored_df.withColumn(name, masked_score).drop("_score")
        else:
            df = df.withColumn(name, _network_score(model) if model else F.lit(0.0))
    return df


def with_class_probabilities(
    df: DataFrame, class_models: Sequence[Trees], output_col: str
) -> DataFrame:
    """Add an array of softmax class probabilities. All feature values must be finite."""
    ensemble = reduce(Trees.followed_by, class_models)
    rounds = class_models[0].size
    leaves = F.split(F.lit(" ".join(map(repr, ensemble.leaf.ravel().tolist()))), " ")
    leaves = leaves.cast("array<double>")

    def class_score(base: Column, class_idx: Column) -> Column:
        def add_tree(score: Column, tree_idx: Column) -> Column:
            return (
                score
                + leaves[
                    tree_idx * 2**ensemble.depth
                    + F.col("_reached")[tree_idx].cast("int")
                ]
            )

        return F.aggregate(
            F.sequence(class_idx * rounds, (class_idx + 1) * rounds - 1), base, add_tree
        )

    scores = F.transform(F.lit([trees.base for trees in class_models]), class_score)
    weights = F.transform(scores, lambda score: F.exp(score))
    total = F.aggregate("_weights", F.lit(0.0), lambda acc, weight: acc + weight)
    return (
        _apply_trees(df, ensemble, leaves="_reached")
        .withColumn("_reached", once(vector_to_array(F.col("_reached"))))
        .withColumn("_weights", once(weights))
        .withColumn("_total", once(total))
        .withColumn(
            output_col, F.transform("_weights", lambda weight: weight / F.col("_total"))
        )
        .drop("_reached", "_weights", "_total")
    )

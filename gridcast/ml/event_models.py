"""Per-event cross-validated boosted trees, stored in a model table.

Event sizes are skewed: most have about 80 rows, but one may hold a third of the data. All events
share the passes of :mod:`gridcast.ml.keyed`, and an event's five folds share each training step.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.feature_sets import FINISH
from gridcast.functions.numbers import finite
from gridcast.keys import ENTRANT_KEY, EVENT_KEY
from gridcast.ml import keyed, small_fits
from gridcast.ml.forest import FOREST_SCHEMA, Forest, forest_score
from gridcast.ml.leafwise import LeafwiseBoosting
from gridcast.ml.scoring import assemble_features
from gridcast.operators.skew import (
    lookup_join,
    with_running_totals,
    repartition_for_compute,
)
from gridcast.operators.splits import FOLDS, with_folds
from gridcast.session import truncate_lineage
from gridcast.sources.keyed_table import KeyedTable

_FOLDS_SCHEMA = f"""
    array<struct<best_round: int, fold_mae: double, mixed_trees: int, trees: {FOREST_SCHEMA}>>"""
EVENT_MODELS_SCHEMA = f"""
    series_id bigint, event_name string, features array<string>, cv_mae double,
    folds {_FOLDS_SCHEMA}"""

# Number of small events per batch, sized so that their rows fit in the CPU cache.
_EVENTS_PER_BATCH = 128


def _fold_record(forest: Forest, mae: float) -> dict:
    return {
        "best_round": len(forest.roots),
        "fold_mae": mae,
        "mixed_trees": forest.mixed_trees(),
        "trees": forest._asdict(),
    }


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Compute one feature's bin edges for a single-slice event, matching :func:`_thresholds`."""
    values, counts = np.unique(column, return_counts=True)
    bin_ends = np.flatnonzero(np.diff((counts.cumsum() - counts) * bins // len(column)))
    return values[bin_ends] / 2 + values[bin_ends + 1] / 2


@dataclass(frozen=True)
class FoldTreeLearner(LeafwiseBoosting):
    """Per-event learner: model N is validated on fold N and trained on the other folds."""

    model_schema = _FOLDS_SCHEMA

    def start(self, event_slice: pa.StructScalar) -> keyed.State:
        values, labels, fold = (
            keyed.slice_column(event_slice, c) for c in ("values", FINISH, "fold")
        )
        if "edges" in event_slice and event_slice["edges"].is_valid:
            edges = [np.array(col_edges) for col_edges in event_slice["edges"].as_py()]
        else:
            edges = [_bin_edges(column, self.bins) for column in values.T]
        return self.begin(values, labels, edges, fold == np.arange(FOLDS)[:, None])

    def model(self, state: keyed.State) -> list[dict]:
        forests = [
            Forest.constant(state.base[fold]).with_trees(self.kept_trees(state, fold))
            for fold in range(FOLDS)
        ]
        return list(map(_fold_record, forests, state.best_error / state.held_out_rows))

    def finish_together(
        self, slices: Mapping[int, pa.StructScalar]
    ) -> dict[int, list[dict]]:
        small_indices = [
            index
            for index in slices
            if small_fits.is_small_fit(self, len(slices[index]["rows"]))
        ]
        states = {index: self.start(slices[index]) for index in small_indices}
        models = {}
        small_indices.sort(key=lambda index: len(states[index].labels))
        for batch in batched(small_indices, _EVENTS_PER_BATCH):
            results = small_fits.fit_batched(self, [states[index] for index in batch])
            for index, folds in zip(batch, results):
                models[index] = [_fold_record(*fold) for fold in folds]
        return models


EVENT_TREE_LEARNER = FoldTreeLearner()


def _feature_array(features: Sequence[str]) -> Column:
    """Build the feature array, replacing null and non-finite values with 0."""
    return F.array(
        *[F.coalesce(finite(col), F.lit(0.0)) for col in assemble_features(features)]
    )


def _thresholds(df: DataFrame, bins: int) -> DataFrame:
    """Compute sorted bin ``edges`` per event and feature, as midpoints between adjacent values.

    Edges fall at the exact quantiles for ``bins`` bins. An event with at most ``bins`` rows gets
    an edge between every pair of adjacent values.
    """
    feature_key = [*EVENT_KEY, "feature"]
    values_df = df.select(*EVENT_KEY, F.posexplode("values").alias("feature", "value"))
    counts_df = values_df.groupBy(*feature_key, "value").count()
    bucket = F.round("value", 1)
    totals = {"reached": F.col("count")}
    cumulative_df = with_running_totals(
        counts_df, feature_key, ["value"], bucket, totals
    )
    event_sizes_df = df.groupBy(*EVENT_KEY).agg(F.count("*").alias("size"))
    quantile = F.floor((F.col("reached") - F.col("count")) * bins / F.col("size"))

    def midpoint(current_bin: Column, index: Column) -> Column:
        return current_bin["high"] / 2 + F.get("bins", index + 1)["low"] / 2

    return (
        lookup_join(cumulative_df, event_sizes_df, EVENT_KEY, "inner")
        .groupBy(*feature_key, quantile)
        .agg(
            F.struct(F.min("value").alias("low"), F.max("value").alias("high")).alias(
                "bin"
            )
        )
        .groupBy(*feature_key)
        .agg(F.sort_array(F.collect_list("bin")).alias("bins"))
        .withColumn("edges", F.array_compact(F.transform("bins", midpoint)))
        .groupBy(*EVENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("feature", "edges")))["edges"].alias(
                "edges"
            )
        )
    )


def with_cv_folds(df: DataFrame) -> DataFrame:
    """Add a ``fold`` column, dropping rows without a finish and events too small for five folds."""
    return truncate_lineage(
        with_folds(df.dropna(subset=[FINISH]), EVENT_KEY).drop("group_rows")
    )


def fit_fold_models(
    cv_df: DataFrame,
    features: Sequence[str],
    settings: FoldTreeLearner = EVENT_TREE_LEARNER,
    slice_rows: int = keyed.SLICE_ROWS,
) -> DataFrame:
    """Fit on :func:`with_cv_folds` output, returning ``folds`` and their mean ``cv_mae`` per event."""
    train_df = cv_df.select(
        *ENTRANT_KEY,
        "event_name",
        "fold",
        FINISH,
        _feature_array(features).alias("values"),
    )
    slices_df = keyed.cut_slices(train_df, EVENT_KEY, ENTRANT_KEY, slice_rows)
    # Only events that span multiple slices need precomputed, shared bin edges.
    large_events_df = (
        train_df.groupBy(*EVENT_KEY).count().filter(F.col("count") > slice_rows)
    )
    if not large_events_df.isEmpty():
        edges_df = _thresholds(
            lookup_join(train_df, large_events_df, EVENT_KEY, "left_semi"),
            settings.bins,
        )
        slices_df = lookup_join(slices_df, edges_df, EVENT_KEY)
    models_df = keyed.fit_by_key(
        repartition_for_compute(slices_df, [*EVENT_KEY, "slice"]), EVENT_KEY, settings
    )
    cv_mae = F.aggregate("model.fold_mae", F.lit(0.0), lambda acc, x: acc + x) / FOLDS
    return models_df.select(
        *EVENT_KEY,
        F.lit(list(features)).alias("features"),
        cv_mae.alias("cv_mae"),
        F.col("model").alias("folds"),
    )


def event_model_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the event model table. Writes upsert by event, leaving other events unchanged."""
    return KeyedTable(spark, folder, EVENT_KEY, StructType.fromDDL(EVENT_MODELS_SCHEMA))


def _join_models(
    df: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    features_match = F.col("features") == F.lit(list(features))
    error_message = F.format_string(
        "The models need the features %s", F.concat_ws(", ", "features")
    )
    validated_df = models.filter(F.assert_true(features_match, error_message).isNull())
    return lookup_join(df, validated_df.drop("features"), EVENT_KEY, "inner")


def score_out_of_fold(
    cv_df: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add the out-of-fold ``predicted_finish`` and the metrics of the model that produced it."""
    fold_model = F.col("folds")[F.col("fold")]
    return _join_models(cv_df, models, features).select(
        *cv_df.columns,
        forest_score(fold_model["trees"], _feature_array(features)).alias(
            "predicted_finish"
        ),
        *[
            fold_model[name].alias(name)
            for name in ("best_round", "fold_mae", "mixed_trees")
        ],
    )


def score_with_fold_ensemble(
    df: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add the mean score of the event's fold models as ``predicted_finish``, and its ``cv_mae``.

    Missing feature values are filled with 0, and rows of events without models are dropped.
    """

    def add_fold_score(acc: Column, fold_model: Column) -> Column:
        return acc + forest_score(fold_model["trees"], _feature_array(features))

    mean_score = F.aggregate("folds", F.lit(0.0), add_fold_score) / F.size("folds")
    joined_df = _join_models(df, models, features)
    return joined_df.select(*df.columns, mean_score.alias("predicted_finish"), "cv_mae")

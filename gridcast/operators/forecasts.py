"""Operators for the features and scores that forecasters publish before a race."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.feature_sets import CORE_FEATURES, FINISH, FORECAST_FEATURES
from gridcast.keys import ENTRANT_KEY, RACE_KEY
from gridcast.operators.cleaning import (
    drop_incomplete,
    fill_constants,
    impute_mean,
    nullify_non_finite,
)
from gridcast.operators.entrants import select_finishes
from gridcast.operators.evaluation import mae
from gridcast.operators.features import DEFAULT_STRATEGY

MODEL_SCORES = ["tree_score", "net_score"]

# Weight of the neural network in the hybrid blend.
HYBRID_NET_WEIGHT = 0.6

# Approximate maximum rows per labelling task from each input (forecasts and results).
TASK_ROWS = 500_000


def deduplicate_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Keep one row per run and entrant, without normalizing driver names."""
    return forecasts_df.dropDuplicates([*ENTRANT_KEY, "run_id"])


def _select_top_ranked_run(forecasts_df: DataFrame, sort_order: Column) -> DataFrame:
    # Filtering on a rank rather than a maximum drops most other runs before the shuffle.
    # Deduplication then reuses the partitioning by race.
    rank = F.rank().over(Window.partitionBy(*RACE_KEY).orderBy(sort_order))
    return deduplicate_forecasts(
        forecasts_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
    )


def select_first_run(forecasts_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each race's earliest run."""
    return _select_top_ranked_run(forecasts_df, F.asc("run_id"))


def select_latest_run(forecasts_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each race's latest run, which fully replaces earlier runs."""
    return _select_top_ranked_run(forecasts_df, F.desc("run_id"))


def select_latest_scores(forecasts_df: DataFrame) -> DataFrame:
    """Return the predicted positions from :func:`select_latest_run` as ``score``."""
    return select_latest_run(forecasts_df).select(
        *ENTRANT_KEY, F.col("predicted_position").alias("score")
    )


def filter_classified(features_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Keep feature rows with an exact entrant key match in the results, even with a null finish."""
    return features_df.join(select_finishes(results_df), ENTRANT_KEY, "left_semi")


def label_features(
    features_df: DataFrame, results_df: DataFrame, label_col: str = FINISH
) -> DataFrame:
    """Inner join feature rows to non-null finish labels on the exact entrant key."""
    return features_df.join(
        select_finishes(results_df.dropna(subset=[label_col]), label_col), ENTRANT_KEY
    )


def select_usable_forecasts(
    forecasts_df: DataFrame, feature_cols: Sequence[str] = FORECAST_FEATURES
) -> DataFrame:
    """Return the rows of each race's latest run in which every feature is finite."""
    return drop_incomplete(select_latest_run(forecasts_df), feature_cols).select(
        *ENTRANT_KEY, "run_id", *feature_cols
    )


def select_labelled_forecasts(
    forecasts_df: DataFrame,
    results_df: DataFrame,
    feature_cols: Sequence[str] = FORECAST_FEATURES,
    label_col: str = FINISH,
) -> DataFrame:
    """Return the rows from :func:`select_usable_forecasts` that have a training label.

    Eagerly counts both tables to size the partitions, as byte size underestimates the sort cost.
    """
    parallelism = forecasts_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, -(-max(forecasts_df.count(), results_df.count()) // TASK_ROWS)
    )
    usable_df = select_usable_forecasts(
        forecasts_df.repartition(num_partitions, *RACE_KEY), feature_cols
    )
    return label_features(
        *(
            df.repartition(num_partitions, *ENTRANT_KEY)
            for df in (usable_df, results_df)
        ),
        label_col,
    )


def impute_core_features(forecasts_df: DataFrame) -> DataFrame:
    """Impute the four core features with race means or constants; ``filled`` counts imputations."""
    null_count = sum(F.col(name).isNull().cast("int") for name in CORE_FEATURES)
    features_df = nullify_non_finite(forecasts_df, CORE_FEATURES).withColumn(
        "filled", null_count
    )
    features_df = fill_constants(features_df, DEFAULT_STRATEGY)
    return impute_mean(features_df, ["grid_position", "hist_lap_s"], fallback=0.0)


def fill_missing_model_scores(forecasts_df: DataFrame) -> DataFrame:
    """Set a model's scores to 0 in races where it has no finite score.

    ``models`` counts the models with at least one finite score in the race.
    """
    has_scores = {
        name: F.count(name).over(Window.partitionBy(*RACE_KEY)) > 0
        for name in MODEL_SCORES
    }
    scores = {
        name: F.when(is_present, F.col(name)).otherwise(0.0)
        for name, is_present in has_scores.items()
    }
    model_count = sum(is_present.cast("int") for is_present in has_scores.values())
    return nullify_non_finite(forecasts_df, MODEL_SCORES).withColumns(
        {**scores, "models": model_count}
    )


def check_race_trainability(
    forecasts_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Check whether each race's labels are sufficient for training.

    Tree models need at least two distinct labels; the network needs every matched row labelled.
    """
    classified_df = select_finishes(results_df).withColumn("classified", F.lit(True))
    matched_count = F.count("classified")
    labelled_count = F.count(FINISH)
    return (
        forecasts_df.join(classified_df, ENTRANT_KEY, "left")
        .groupBy(*RACE_KEY)
        .agg(
            matched_count.alias("matched"),
            labelled_count.alias("labelled"),
            F.count_distinct(FINISH).alias("distinct_labels"),
            (F.count_distinct(FINISH) > 1).alias("trees_ok"),
            ((matched_count > 0) & (labelled_count == matched_count)).alias("net_ok"),
        )
    )


def blend_errors(labelled_df: DataFrame, net_percentages: Sequence[int]) -> DataFrame:
    """Average the blend's per-race MAE by season and network weight ``net_pct``."""
    net_pct = F.col("net_pct")
    blended_score = (
        net_pct * F.col("net_score") + (100 - net_pct) * F.col("tree_score")
    ) / 100
    return (
        drop_incomplete(labelled_df, MODEL_SCORES)
        .withColumn("net_pct", F.explode(F.lit(list(net_percentages))))
        .withColumn("blend", blended_score)
        .groupBy(*RACE_KEY, "net_pct")
        .agg(F.count("*").alias("drivers"), mae("blend").alias("mae"))
        .groupBy("season", "net_pct")
        .agg(
            F.count("*").alias("races"),
            F.sum("drivers").alias("drivers"),
            F.avg("mae").alias("mae"),
        )
    )

"""Store, clean, label and blend forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.feature_sets import CORE_FEATURES, FINISH, FORECAST_FEATURES
from gridcast.functions.numbers import blend_predictions, blend_target, finite
from gridcast.keys import ENTRANT_KEY, TARGET_SEASON
from gridcast.ml.scaling import fit_scaling, standardize
from gridcast.ml.store import save_scaling
from gridcast.operators import forecasts
from gridcast.operators.cleaning import nullify_non_finite
from gridcast.operators.evaluation import min_per_driver
from gridcast.operators.ranking import predicted_rank
from gridcast.session import truncate_lineage, resolve_output_folder
from gridcast.sources.prediction_store import upsert_latest_runs, read_predictions
from gridcast.sources.tables import RaceTables


def prediction_store_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert each race's first forecast run, then all runs, and return the stored predictions."""
    store_path = f"{resolve_output_folder(spark, 'prediction_store_upsert', output)}/prediction_store"
    all_runs = RaceTables(spark, data_dir).forecasts
    upsert_latest_runs(forecasts.select_first_run(all_runs), store_path)
    upsert_latest_runs(all_runs, store_path)
    return read_predictions(spark, store_path)


def impute_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the four core features of the latest forecasts and count the imputed values."""
    latest_forecasts = forecasts.select_latest_run(
        RaceTables(spark, data_dir).forecasts
    )
    return forecasts.impute_core_features(latest_forecasts).select(
        *ENTRANT_KEY, *CORE_FEATURES, "filled"
    )


def labelled_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training rows: the latest forecasts with ten finite features and a finish position."""
    tables = RaceTables(spark, data_dir)
    return forecasts.select_labelled_forecasts(tables.forecasts, tables.results)


def features_with_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a model update rescores: latest forecasts with a result, complete or not."""
    tables = RaceTables(spark, data_dir)
    matched_forecasts = forecasts.filter_classified(
        forecasts.select_latest_run(tables.forecasts), tables.results
    )
    cleaned = nullify_non_finite(matched_forecasts, FORECAST_FEATURES)
    return cleaned.select(*ENTRANT_KEY, "run_id", *FORECAST_FEATURES)


def trainable_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each forecast race has the labels to train the tree and network models."""
    tables = RaceTables(spark, data_dir)
    return forecasts.check_race_trainability(
        forecasts.select_latest_run(tables.forecasts), tables.results
    )


def soft_update_targets(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.25
) -> DataFrame:
    """Compute each model's soft update target as ``(1 - alpha) * score + alpha * finish``."""
    tables = RaceTables(spark, data_dir)
    labelled = forecasts.label_features(
        forecasts.select_latest_run(tables.forecasts), tables.results
    )
    return labelled.select(
        *ENTRANT_KEY,
        FINISH,
        blend_target(finite(F.col("tree_score")), F.col(FINISH), alpha).alias(
            "tree_target"
        ),
        blend_target(finite(F.col("net_score")), F.col(FINISH), alpha).alias(
            "net_target"
        ),
    )


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = TARGET_SEASON,
    output: str | None = None,
) -> DataFrame:
    """Fit a scaler on seasons before ``season``, save it and standardize all usable forecasts."""
    usable_forecasts = truncate_lineage(
        forecasts.select_usable_forecasts(RaceTables(spark, data_dir).forecasts)
    )
    scaling = fit_scaling(
        usable_forecasts.filter(F.col("season") < season), FORECAST_FEATURES
    )
    save_scaling(
        spark,
        f"{resolve_output_folder(spark, 'standardize_features', output)}/scaling",
        scaling,
    )
    return standardize(usable_forecasts, scaling).drop("run_id", *FORECAST_FEATURES)


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weight and hybrid blends of the stored scores; a missing model scores 0."""
    latest_forecasts = forecasts.select_latest_run(
        RaceTables(spark, data_dir).forecasts
    )
    tree_score = F.col("tree_score")
    net_score = F.col("net_score")
    return forecasts.fill_missing_model_scores(latest_forecasts).select(
        *ENTRANT_KEY,
        "models",
        blend_predictions(tree_score, net_score).alias("even_blend"),
        blend_predictions(tree_score, net_score, forecasts.HYBRID_NET_WEIGHT).alias(
            "hybrid_blend"
        ),
    )


def predicted_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's full predicted finishing order, ranking null scores last."""
    scores = forecasts.select_latest_scores(RaceTables(spark, data_dir).forecasts)
    return predicted_rank(min_per_driver(scores, "score"))

"""Evaluate predictions against actual finishing positions.

The ``by`` columns identify a race, and the ``key`` column identifies a driver within it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.feature_sets import FINISH
from gridcast.functions.numbers import finite
from gridcast.functions.text import normalize_key
from gridcast.keys import ENTRANT_KEY, RACE_KEY, SEASON_KEY
from gridcast.operators.ranking import row_number_by, predicted_rank
from gridcast.operators.skew import with_running_totals

# Overall accuracy normalizes the error by this field size, regardless of the actual driver count.
FIELD_SIZE = 20

# Per-race metrics and their display labels in reports.
METRIC_LABELS = {
    "mae": "MAE",
    "accuracy_pct": "Accuracy(%)",
    "winner_pct": "Winner(%)",
    "top3_pct": "Top3(%)",
    "top10_pct": "Top10(%)",
}
METRICS = list(METRIC_LABELS)
TOP_K_METRICS = {"winner_pct": 1, "top3_pct": 3, "top10_pct": 10}

_ROUNDS_PER_CHUNK = 1024


def absolute_error(prediction_col: str, label_col: str = FINISH) -> Column:
    """Return the absolute error of each prediction."""
    return F.abs(F.col(prediction_col) - F.col(label_col))


def mae(prediction_col: str, label_col: str = FINISH) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(absolute_error(prediction_col, label_col))


def overall_accuracy(
    error: Column, field_size: int = FIELD_SIZE, clamp: bool = True
) -> Column:
    """Convert a mean error to an accuracy percentage: 100 at zero error, 0 at ``field_size``.

    Larger errors give a negative value unless ``clamp`` is set.
    """
    accuracy = 100 * (1 - error / field_size)
    return F.when(accuracy < 0, 0.0).otherwise(accuracy) if clamp else accuracy


def topk_accuracy(k: int) -> Column:
    """Aggregate ranked matches into the percentage overlap of the predicted and actual top ``k``."""
    hits = F.count_if((F.col("predicted_rank") <= k) & (F.col("actual_rank") <= k))
    return 100.0 * hits / F.least(F.lit(k), F.count("*"))


def min_per_driver(
    df: DataFrame, value_col: str, by: Sequence[str] = RACE_KEY, key: str = "driver"
) -> DataFrame:
    """Return the minimum finite ``value_col`` per normalized driver key, dropping blank keys."""
    return (
        df.select(
            *by,
            normalize_key(F.col(key)).alias(key),
            finite(F.col(value_col)).alias(value_col),
        )
        .dropna(subset=[key])
        .groupBy(*by, key)
        .agg(F.min(value_col).alias(value_col))
    )


def match_predictions(
    scores: DataFrame,
    results: DataFrame,
    by: Sequence[str] = RACE_KEY,
    key: str = "driver",
) -> DataFrame:
    """Join scores to results on the normalized key, keeping drivers with a score and a finish."""
    predicted_df = min_per_driver(scores, "score", by, key)
    actual_df = min_per_driver(results, FINISH, by, key)
    return predicted_df.join(actual_df, [*by, key]).dropna(subset=["score", FINISH])


def rank_matches(
    matched: DataFrame, by: Sequence[str] = RACE_KEY, key: str = "driver"
) -> DataFrame:
    """Add ``predicted_rank`` and ``actual_rank`` among the matched drivers of each race."""
    return matched.withColumns(
        {
            "predicted_rank": row_number_by("score", key, by),
            "actual_rank": row_number_by(FINISH, key, by),
        }
    )


def race_report(
    matched: DataFrame,
    by: Sequence[str] = RACE_KEY,
    key: str = "driver",
    clamp: bool = True,
) -> DataFrame:
    """Compute the matched driver count and the five evaluation metrics for each race.

    The error is computed from the raw score, not its rank.
    """
    return (
        rank_matches(matched, by, key)
        .groupBy(*by)
        .agg(
            F.count("*").alias("matched"),
            mae("score").alias("mae"),
            overall_accuracy(mae("score"), clamp=clamp).alias("accuracy_pct"),
            *[topk_accuracy(k).alias(name) for name, k in TOP_K_METRICS.items()],
        )
    )


def season_means(reports: DataFrame, by: Sequence[str] = SEASON_KEY) -> DataFrame:
    """Count races and matched drivers, and average each metric with races weighted equally."""
    return reports.groupBy(*by).agg(
        F.count("*").alias("races"),
        F.sum("matched").alias("matched"),
        *[F.avg(name).alias(name) for name in METRICS],
    )


def season_summary(reports: DataFrame, by: Sequence[str] = SEASON_KEY) -> DataFrame:
    """Unpivot :func:`season_means` to one row per ``metric`` with its ``average``."""
    means_df = season_means(reports, by).withColumnsRenamed(METRIC_LABELS)
    long_df = means_df.unpivot(
        [*by, "races"], list(METRIC_LABELS.values()), "metric", "average"
    )
    return long_df.select(*by, "metric", "races", "average")


def running_means(reports: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the season-to-date race count and metric means, up to and including each race."""
    totals = {"races": F.lit(1), **{name: F.col(name) for name in metrics}}
    chunk = F.floor(F.col("round_no") / _ROUNDS_PER_CHUNK)
    cumulative_df = with_running_totals(
        reports, SEASON_KEY, ["round_no"], chunk, totals
    )
    means = [(F.col(name) / F.col("races")).alias(name) for name in metrics]
    return cumulative_df.select(*RACE_KEY, "races", *means)


def race_coverage(scores: DataFrame, results: DataFrame) -> DataFrame:
    """Count drivers with a score, a finish or both per race in either table, and add a status."""
    driver = normalize_key(F.col("driver")).alias("driver")
    presence_df = scores.select(
        *RACE_KEY, driver, finite(F.col("score")).isNotNull().alias("scored")
    ).unionByName(
        results.select(*RACE_KEY, driver, F.col(FINISH).isNotNull().alias("finished")),
        allowMissingColumns=True,
    )
    has_score = F.col("scored").eqNullSafe(True) & F.col("driver").isNotNull()
    has_finish = F.col("finished").eqNullSafe(True) & F.col("driver").isNotNull()
    status = (
        F.when(F.count("scored") == 0, "no_forecast")
        .when(F.count("finished") == 0, "no_result")
        .when(F.count_if(has_score & has_finish) == 0, "no_overlap")
        .when(F.count_if(has_score != has_finish) > 0, "partial")
        .otherwise("complete")
    )
    return (
        presence_df.groupBy(*ENTRANT_KEY)
        .agg(
            F.bool_or("scored").alias("scored"), F.bool_or("finished").alias("finished")
        )
        .groupBy(*RACE_KEY)
        .agg(
            F.count_if(has_score & has_finish).alias("matched"),
            F.count_if(has_score & ~has_finish).alias("forecast_only"),
            F.count_if(~has_score & has_finish).alias("result_only"),
            status.alias("status"),
        )
    )


def compare_with_grid(matched: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Compare the rank MAE of the predictions with the qualifying-order baseline, per season."""
    grid_df = min_per_driver(qualifying, "grid_position").dropna(
        subset=["grid_position"]
    )
    race_errors_df = (
        rank_matches(matched.join(grid_df, ENTRANT_KEY))
        .withColumn("grid_place", row_number_by("grid_position"))
        .groupBy(*RACE_KEY)
        .agg(
            mae("predicted_rank", "actual_rank").alias("forecast"),
            mae("grid_place", "actual_rank").alias("grid"),
        )
    )
    return race_errors_df.groupBy(*SEASON_KEY).agg(
        F.count("*").alias("races"),
        F.avg("forecast").alias("forecast_mae"),
        F.avg("grid").alias("grid_mae"),
        F.count_if(F.col("forecast") < F.col("grid")).alias("forecast_better"),
        F.count_if(F.col("grid") < F.col("forecast")).alias("grid_better"),
    )


def compare_scores(entrants: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Average per-race rank MAE, grid baseline MAE and top-k accuracy by series and ``predictor``.

    ``entrants`` must have a grid position, a finish, and a score column named after each predictor.
    """
    by = [*RACE_KEY, "predictor"]
    ranked_df = entrants.withColumn("grid_place", row_number_by("grid_position"))
    id_cols = [*ENTRANT_KEY, FINISH, "grid_place"]
    scores_df = ranked_df.unpivot(id_cols, list(predictors), "predictor", "score")
    metrics = {
        "rank_mae": mae("predicted_rank", "actual_rank"),
        "grid_mae": mae("grid_place", "actual_rank"),
        **{name: topk_accuracy(k) for name, k in TOP_K_METRICS.items()},
    }
    return (
        rank_matches(scores_df, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("entrants"),
            *[m.alias(name) for name, m in metrics.items()],
        )
        .groupBy("series_id", "predictor")
        .agg(
            F.count("*").alias("races"),
            F.sum("entrants").alias("entrants"),
            *[F.avg(name).alias(name) for name in metrics],
        )
    )


def confusion_counts(matched: DataFrame) -> DataFrame:
    """Count drivers by predicted rank and finish, with each count's share of its predicted rank."""
    grouped = predicted_rank(matched).groupBy("predicted_rank", FINISH)
    share = F.col("drivers") / F.sum("drivers").over(
        Window.partitionBy("predicted_rank")
    )
    return grouped.agg(F.count("*").alias("drivers")).withColumn("share", share)


def classification_report(
    predictions: DataFrame, prediction_col: str, label_col: str = FINISH
) -> DataFrame:
    """Return a single row with the exact-match accuracy and MAE of the predicted positions."""
    is_correct = (F.col(prediction_col) == F.col(label_col)).cast("int")
    return predictions.agg(
        F.avg(is_correct).alias("accuracy"), mae(prediction_col, label_col).alias("mae")
    )

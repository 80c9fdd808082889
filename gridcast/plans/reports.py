"""Report on forecast accuracy and the impact of model updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.feature_sets import FINISH
from gridcast.keys import ENTRANT_KEY, RACE_KEY
from gridcast.operators import evaluation, forecasts, ledger
from gridcast.operators.evaluation import TOP_K_METRICS
from gridcast.operators.features import compute_baseline_scores
from gridcast.operators.ranking import top_k
from gridcast.session import truncate_lineage
from gridcast.sources.tables import RaceTables


def _match_latest_forecasts(tables: RaceTables) -> DataFrame:
    return evaluation.match_predictions(
        forecasts.select_latest_scores(tables.forecasts), tables.results
    )


def rank_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season accuracy of a baseline using only qualifying and prior-season pace."""
    tables = RaceTables(spark, data_dir)
    scores = compute_baseline_scores(tables.laps, tables.calendar)
    reports = evaluation.race_report(forecasts.label_features(scores, tables.results))
    return evaluation.season_means(reports, ["season"]).select(
        "season", "races", "mae", *TOP_K_METRICS
    )


def match_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed error and predicted and actual ranks for drivers with a forecast and finish."""
    error = (F.col("score") - F.col(FINISH)).alias("error")
    ranked = evaluation.rank_matches(
        _match_latest_forecasts(RaceTables(spark, data_dir))
    )
    return ranked.select(
        *ENTRANT_KEY, "score", FINISH, error, "predicted_rank", "actual_rank"
    )


def forecast_race_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five evaluation metrics for each race's latest forecast."""
    reports = evaluation.race_report(
        _match_latest_forecasts(RaceTables(spark, data_dir))
    )
    raw_accuracy = evaluation.overall_accuracy(F.col("mae"), clamp=False).alias(
        "raw_accuracy_pct"
    )
    return reports.select(
        *RACE_KEY, "matched", "mae", raw_accuracy, "accuracy_pct", *TOP_K_METRICS
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drivers with a forecast, a finish or both per race, with any evaluation skip reason."""
    tables = RaceTables(spark, data_dir)
    return evaluation.race_coverage(
        forecasts.select_latest_scores(tables.forecasts), tables.results
    )


def predicted_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's winner, podium and top-ten predictions and whether each was correct."""
    tables = RaceTables(spark, data_dir)
    scores = evaluation.min_per_driver(
        forecasts.select_latest_scores(tables.forecasts), "score"
    )
    top_ten = top_k(scores.dropna(subset=["score"]), 10)
    is_winner = F.col("predicted_rank") == 1
    is_podium = F.col("predicted_rank") <= 3
    return top_ten.join(
        evaluation.min_per_driver(tables.results, FINISH), ENTRANT_KEY, "left"
    ).select(
        *RACE_KEY,
        "predicted_rank",
        "driver",
        "score",
        F.when(is_winner, "winner")
        .when(is_podium, "podium")
        .otherwise("top10")
        .alias("pick"),
        FINISH,
        (F.col(FINISH) <= F.when(is_winner, 1).when(is_podium, 3).otherwise(10)).alias(
            "came_true"
        ),
    )


def season_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's running metric averages after each round."""
    reports = truncate_lineage(
        evaluation.race_report(_match_latest_forecasts(RaceTables(spark, data_dir)))
    )
    return evaluation.running_means(reports, ["mae", *TOP_K_METRICS])


def forecast_versus_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranking accuracy of the forecasts and the qualifying order per season."""
    tables = RaceTables(spark, data_dir)
    return evaluation.compare_with_grid(
        _match_latest_forecasts(tables), tables.qualifying
    )


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season tree/network blend error for network weights of 0-100% in 10% steps."""
    tables = RaceTables(spark, data_dir)
    labelled = forecasts.label_features(
        forecasts.select_latest_run(tables.forecasts), tables.results
    )
    return forecasts.blend_errors(labelled, range(0, 101, 10))


def position_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts of predicted versus actual finishing positions."""
    return evaluation.confusion_counts(
        _match_latest_forecasts(RaceTables(spark, data_dir))
    )


def approx_forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact MAE and approximate quantiles of absolute forecast error per season."""
    percentiles = [50, 90, 99]
    abs_error = evaluation.absolute_error("score")
    quantiles = F.percentile_approx(abs_error, [pct / 100 for pct in percentiles])
    return (
        _match_latest_forecasts(RaceTables(spark, data_dir))
        .groupBy("season")
        .agg(
            F.count("*").alias("matched"),
            F.avg(abs_error).alias("mae"),
            *[
                quantiles[index].alias(f"p{pct}_error")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def pending_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with forecasts and results that no model has been trained on yet."""
    tables = RaceTables(spark, data_dir)
    return ledger.get_pending_editions(
        tables.calendar, tables.forecasts, tables.results, tables.ledger
    )


def audit_update_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged events, flagging duplicate updates and names missing from the calendar."""
    tables = RaceTables(spark, data_dir)
    return ledger.audit_ledger(tables.ledger, tables.calendar)


def update_gain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the error reduction from logged updates per season and model type."""
    return ledger.summarize_update_gains(RaceTables(spark, data_dir).ledger)

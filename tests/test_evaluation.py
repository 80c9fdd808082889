"""Tests for evaluation metrics, forecast runs and the ledger, using hand-computed examples."""

import math

import pytest
from pyspark.sql import functions as F

from gridcast.operators import evaluation, forecasts, ledger
from tests.helpers import make_df, values

METRIC_COLUMNS = "matched mae accuracy_pct winner_pct top3_pct top10_pct"


def build_race_report(spark, scores, finishes, **options):
    forecasts_df = make_df(spark, "forecasts", "driver predicted_position", scores)
    results_df = make_df(spark, "race_results", "driver finish_position", finishes)
    matched_df = evaluation.match_predictions(
        forecasts.select_latest_scores(forecasts_df), results_df
    )
    return evaluation.race_report(matched_df, **options)


def test_metrics_include_only_matched_drivers(spark):
    scores = [
        ("A", 1.5),
        (" b", 2.5),
        ("B", 9.0),
        ("C", 3.0),
        ("D", 6.0),
        ("X", 0.5),
        (" ", 0.1),
    ]
    finishes = [("A", 2), ("B", 1), ("C", 4), ("D", 3), ("Y", 5), ("", 6), ("X", None)]
    assert values(build_race_report(spark, scores, finishes), METRIC_COLUMNS) == [
        pytest.approx((4, 1.5, 92.5, 0, 200 / 3, 100))
    ]


def test_perfect_prediction_has_zero_error_and_full_accuracy(spark):
    positions = [(f"D{position}", position) for position in range(1, 15)]
    assert values(build_race_report(spark, positions, positions), METRIC_COLUMNS) == [
        (14, 0, 100, 100, 100, 100)
    ]


@pytest.mark.parametrize(("clamp", "accuracy"), [(True, 0), (False, -208.65)])
def test_accuracy_clamping_for_out_of_range_score(spark, clamp, accuracy):
    summary_df = evaluation.season_summary(
        build_race_report(spark, [("A", 62.73)], [("A", 1)], clamp=clamp), []
    )
    assert dict(values(summary_df, "metric average"))["Accuracy(%)"] == pytest.approx(
        accuracy
    )


def test_latest_scores_do_not_fall_back_to_earlier_run(spark):
    rows = [(1, "A", 1.0), (1, "B", 2.0), (2, "A", math.nan), (2, "A", math.nan)]
    forecasts_df = make_df(spark, "forecasts", "run_id driver predicted_position", rows)
    scores_df = evaluation.min_per_driver(
        forecasts.select_latest_scores(forecasts_df), "score"
    )
    assert values(scores_df, "driver score") == [("A", None)]


def test_coverage_statuses(spark):
    predictions = [(2, "A"), (3, " "), (4, "A"), (4, "B"), (5, "a ")]
    predictions = make_df(
        spark, "forecasts", "round_no driver", predictions, predicted_position=1.0
    )
    finishes = [(1, "A"), (3, ""), (4, "A"), (5, "A")]
    results_df = make_df(
        spark, "race_results", "round_no driver", finishes, finish_position=1
    )
    coverage_df = evaluation.race_coverage(
        forecasts.select_latest_scores(predictions), results_df
    )
    assert values(coverage_df, "round_no status matched forecast_only result_only") == [
        (1, "no_forecast", 0, 0, 1),
        (2, "no_result", 0, 1, 0),
        (3, "no_overlap", 0, 0, 0),
        (4, "partial", 1, 1, 0),
        (5, "complete", 1, 0, 0),
    ]


def test_missing_model_defaults_to_zero_but_missing_score_stays_null(spark):
    rows = [("A", math.inf, 9.0), ("B", None, None)]
    forecasts_df = make_df(spark, "forecasts", "driver tree_score net_score", rows)
    assert values(
        forecasts.fill_missing_model_scores(forecasts_df),
        "driver models tree_score net_score",
    ) == [
        ("A", 1, 0, 9),
        ("B", 1, 0, None),
    ]


def test_result_with_null_finish_position_is_classified_but_unlabeled(spark):
    forecasts_df = make_df(spark, "forecasts", "driver", zip(["A", "B", "c"]))
    finishes = [("A", 1), ("A", 1), ("B", None), ("C", 2)]
    results_df = make_df(spark, "race_results", "driver finish_position", finishes)
    assert values(forecasts.filter_classified(forecasts_df, results_df), "driver") == [
        ("A",),
        ("B",),
    ]
    assert values(forecasts.label_features(forecasts_df, results_df), "driver") == [
        ("A",)
    ]


@pytest.mark.parametrize(
    ("model_type", "pending"), [(None, [2024]), ("tree", [2024]), ("net", [2024, 2025])]
)
def test_pending_editions_exclude_ledger_entries_for_any_model_unless_specified(
    spark, model_type, pending
):
    calendar_df = make_df(
        spark, "race_calendar", "season", zip([2024, 2025]), event_name="Cup"
    )
    results_df = calendar_df.withColumn("finish_position", F.lit(1))
    ledger_entries = [(2025, "Cup"), (2024, "cup")]
    ledger_entries = make_df(
        spark, "update_ledger", "season event_name", ledger_entries, model_type="tree"
    )
    pending_df = ledger.get_pending_editions(
        calendar_df, calendar_df, results_df, ledger_entries, model_type
    )
    assert values(pending_df, "season") == list(zip(pending))

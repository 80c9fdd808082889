"""Tests for lap summaries, history and feature tables against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from gridcast.operators import cleaning, entrants, features, history, laps
from gridcast.operators.ranking import classification_order, proxy_label
from tests.helpers import make_df, values

ENTRANT_SCHEMA = "series_id bigint, season int, round_no int, driver string"


def make_laps_df(spark, columns, rows, **defaults):
    """Build a laps DataFrame where driver_number defaults to the driver code."""
    df = make_df(
        spark,
        "laps",
        columns,
        rows,
        **{"session_type": "R", "lap_number": 1, **defaults},
    )
    return df.withColumn("driver_number", F.coalesce("driver_number", "driver"))


def seasons(spark, *years):
    return make_df(
        spark, "race_calendar", "season", [(year,) for year in years], event_name="Cup"
    )


@pytest.fixture
def qualifying_laps(spark):
    rows = [
        ("A", 1, 90_000),
        ("A", 2, 89_000),
        ("A", 2, 89_000),
        ("A", 3, None),
        ("B", 1, 88_500),
        ("B", 2, 91_000),
        ("C", 1, None),
        ("D", 1, 92_000),
    ]
    return make_laps_df(spark, "driver lap_number lap_ms", rows, session_type="Q")


def test_grid_rank_counts_laps_of_faster_drivers(qualifying_laps):
    assert values(laps.grid_rank(qualifying_laps), "driver grid_rank driver_rank") == [
        ("A", 3, 2),
        ("B", 1, 1),
        ("C", None, None),
        ("D", 6, 3),
    ]


def test_untimed_laps_inherit_best_time_and_are_ranked(qualifying_laps):
    assert values(
        laps.with_best_lap(qualifying_laps), "lap_rank driver_number best_lap_s"
    ) == [
        (1, "B", 88.5),
        (2, "B", 88.5),
        (3, "A", 89),
        (4, "A", 89),
        (5, "A", 89),
        (6, "D", 92),
        (None, "C", None),
    ]


def test_deduplicates_edge_case_lap_numbers_per_car(spark):
    lap_numbers = [-65, -1, 0, 1, 63, 64, 65, 127, 2**31 - 1]
    rows = [(car, lap_number) for car in ("7", "8") for lap_number in lap_numbers * 2]
    laps_df = make_laps_df(
        spark, "driver_number lap_number", rows, driver="A", session_type="Q", lap_ms=1
    )
    assert values(laps.quali_summary(laps_df), "driver lap_count") == [
        ("A", 2 * len(lap_numbers))
    ]
    ranked = values(laps.with_best_lap(laps_df), "lap_rank lap_number")
    assert ranked == list(enumerate(lap_numbers * 2, start=1))


def test_race_summary(spark):
    rows = [
        (1, 90_000, 1, None),
        (2, 92_000, 1, 5),
        (3, None, 2, None),
        (4, 94_000, 2, None),
    ]
    laps_df = make_laps_df(
        spark, "lap_number lap_ms stint pit_in_ms", rows + rows[:2], driver="A"
    )
    summary_df = laps.race_summary(laps_df)
    assert values(summary_df, "lap_count avg_lap_s pit_stops mean_stint max_stint") == [
        (4, 92, 1, 1.5, 2)
    ]


def test_weights_are_not_rescaled_for_missing_seasons(spark):
    rows = [
        ("A", 2022, 90_000),
        ("A", 2023, 91_000),
        ("A", 2024, 92_000),
        ("B", 2024, 88_000),
        ("C", 2023, None),
    ]
    laps_df = make_laps_df(spark, "driver season lap_ms", rows)
    weighted_df = history.compute_weighted_history(
        laps_df, seasons(spark, 2022, 2023, 2024)
    )
    assert values(weighted_df, "driver hist_lap_s normalized_lap_s") == [
        ("A", pytest.approx(90.5), pytest.approx(90.5)),
        ("B", pytest.approx(8.8), pytest.approx(88)),
        ("C", 0, None),
    ]


def test_prior_season_ignores_older_seasons(spark):
    rows = [
        ("A", 2022, "R", 80_000),
        ("B", 2023, "R", 90_000),
        ("A", 2024, "Q", 70_000),
        ("B", 2024, "Q", None),
    ]
    laps_df = make_laps_df(spark, "driver season session_type lap_ms", rows)
    calendar_df = seasons(spark, 2022, 2023, 2024)
    features_df = features.build_prior_season_features(
        calendar_df, laps_df, calendar_df
    )
    columns = (
        "driver_number has_history grid_rank hist_lap_s hist_pit_stops proxy_label"
    )
    assert values(features_df, columns) == [
        ("A", False, 1, 90, 1, 1.5),
        ("B", True, 1, 90, 0, 2.5),
    ]


def test_proxy_label_after_race_mean_imputation(spark):
    rows = [("A", 92.0, 3), ("B", math.nan, 1), ("D", 90.0, 6)]
    schema = f"{ENTRANT_SCHEMA}, hist_lap_s double, grid_rank int"
    df = make_df(spark, schema, "driver hist_lap_s grid_rank", rows)
    imputed_df = cleaning.impute_mean(
        cleaning.nullify_non_finite(df, ["hist_lap_s"]), ["hist_lap_s"]
    )
    assert values(proxy_label(imputed_df), "driver hist_lap_s proxy_label") == [
        ("A", 92, 4.5),
        ("B", 91, 2.5),
        ("D", 90, 4.0),
    ]


def test_floating_point_error_does_not_break_ties(spark):
    schema = f"{ENTRANT_SCHEMA}, hist_lap_s double, grid_rank int"
    df = make_df(
        spark, schema, "driver hist_lap_s", [("A", 0.1 + 0.2), ("B", 0.3)], grid_rank=0
    )
    assert values(proxy_label(df), "driver proxy_label") == [("A", 1), ("B", 2)]


def test_classification_sorts_nulls_last_and_breaks_ties_by_driver(spark):
    rows = [("A", None), ("C", 1.0), ("B", 1.0), ("D", 0.5)]
    df = make_df(spark, "driver string, score double", "driver score", rows)
    sorted_df = df.orderBy(*classification_order("score"))
    assert [row.driver for row in sorted_df.collect()] == ["D", "B", "C", "A"]


def test_attach_finish_drops_race_with_missing_result_but_keeps_null_finish(spark):
    entrants_df = make_df(
        spark,
        ENTRANT_SCHEMA,
        "round_no driver",
        [(1, "A"), (1, "B"), (2, "A"), (2, "B")],
    )
    rows = [(1, "A", 1), (1, "B", None), (2, "A", 1)]
    results_df = make_df(spark, "race_results", "round_no driver finish_position", rows)
    assert values(
        entrants.attach_finish(entrants_df, results_df),
        "round_no driver finish_position",
    ) == [
        (1, "A", 1),
        (1, "B", None),
    ]


def test_best_segment_skips_nulls(spark):
    rows = [("A", 80_000, 79_000), ("B", None, None)]
    summary_df = entrants.summarize_qualifying(
        make_df(spark, "quali_results", "driver q1_ms q2_ms", rows)
    )
    assert values(summary_df, "driver best_quali_s") == [("A", 79), ("B", None)]


def test_readiness_reports_first_failed_check(spark):
    def make_driver_rows(rounds):
        return [(round_no, "A") for round_no in rounds]

    report_df = entrants.check_race_readiness(
        make_df(
            spark,
            "race_calendar",
            "round_no",
            [(n,) for n in range(2, 8)],
            event_name="Cup",
        ),
        make_laps_df(
            spark, "round_no driver", [*make_driver_rows([1, 4, 6, 7]), (5, "B")]
        ),
        make_df(
            spark, "quali_results", "round_no driver", make_driver_rows(range(3, 8))
        ),
        make_df(
            spark,
            "race_results",
            "round_no driver",
            [*make_driver_rows([5, 7]), (6, "B")],
        ),
    )
    assert [status for _, status in values(report_df, "round_no status")] == [
        "not_in_calendar",
        "no_qualifying",
        "no_race_laps",
        "no_results",
        "no_entrants",
        "driver_without_result",
        "ready",
    ]


def test_union_seasons_aligns_columns_by_name(spark):
    old_df = make_df(spark, "season int, driver string", "season driver", [(2023, "A")])
    new_df = make_df(
        spark, "driver string, grid int, season int", "driver grid", [("B", 2)]
    )
    union_df = cleaning.union_seasons(old_df, new_df, old_df.limit(0))
    assert values(union_df, "season driver grid") == [(2023, "A", None), (2024, "B", 2)]

"""Tests that check queries against hand-calculated results for a small synthetic series.

The Harbour Cup is round 1 from 2022 to 2024 and round 2 in 2025. Driver A enters every year,
B misses 2023, and C debuts in 2025 with no finish position.
"""

from datetime import UTC, datetime

import pytest

from gridcast.feature_sets import FORECAST_FEATURES
from gridcast.operators.evaluation import compare_scores
from gridcast.plans import features, files, forecasts, lookups, reports
from tests.helpers import make_df, append_table_file, records, values
from tests.test_standings import body, entry

CUP = "Harbour Cup"
NAN = float("nan")
HISTORY_COLUMNS = "hist_lap_s hist_pit_stops hist_stints"

# Season, round, driver, number, grid, finish, and each race lap's time, stint and pit entry.
ENTRIES = [
    (2022, 1, "A", "1", 1, 1, [(90_000, 1, 5), (92_000, 2, None)]),
    (2022, 1, "B", "2", 2, 2, [(94_000, 1, None)]),
    (2023, 1, "A", "1", 1, 1, [(None, 1, None)]),
    (2024, 1, "A", "1", 2, 1, [(81_000, 1, None)]),
    (2024, 1, "B", "2", 1, None, [(81_000, 1, None)]),
    (2025, 2, "A", "1", 2, 1, []),
    (2025, 2, "B", "2", 1, 2, []),
    (2025, 2, "C", "3", None, None, []),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")

    def append_rows(table, columns, rows, **common_values):
        append_table_file(data_dir, table, records(columns, rows, **common_values))

    key_columns = "season round_no driver driver_number"
    target_race = {"season": 2025, "round_no": 2}
    races = [
        (2022, 1, CUP),
        (2023, 1, CUP),
        (2024, 1, CUP),
        (2024, 5, CUP),
        (2025, 2, CUP),
    ]
    append_rows(
        "race_calendar",
        "season round_no event_name",
        [*races, *races, (2025, 1, "Desert Cup")],
    )
    append_rows(
        "quali_results",
        f"{key_columns} grid_position",
        [e[:5] for e in ENTRIES],
        q1_ms=71_000,
        q3_ms=70_000,
    )
    append_rows(
        "race_results",
        f"{key_columns} finish_position",
        [(*e[:4], e[5]) for e in ENTRIES],
    )
    laps = [
        (*e[:4], lap_number, *lap)
        for e in ENTRIES
        for lap_number, lap in enumerate(e[6], 1)
    ]
    append_rows(
        "laps",
        f"{key_columns} lap_number lap_ms stint pit_in_ms",
        laps,
        session_type="R",
    )
    laps = [
        ("B", "2", 1, 70_000),
        ("B", "2", 2, None),
        ("A", "1", 1, 71_000),
        ("C", "3", 1, 71_000),
    ]
    append_rows(
        "laps",
        "driver driver_number lap_number lap_ms",
        laps,
        session_type="Q",
        **target_race,
    )

    standings = body(
        [entry("A", "30", "Red"), entry("B", "10", "Blue"), entry("X", "4", "Blue")]
    )
    fetched_at = datetime(2025, 1, 1, tzinfo=UTC)
    append_rows(
        "standings_docs",
        "doc_id body fetched_at",
        [(1, standings, fetched_at)],
        season=2025,
    )
    append_rows(
        "circuits",
        "priority circuit_key corners is_default",
        [(1, "harbour", 19, False)],
    )
    append_rows("overtaking_tiers", "first_word overtaking_tier", [("Harbour", 5)])

    forecast_rows = [
        (1, "A", 9.0, 9.0, 9.0, 9.0, 9.0),
        (2, "A", 1.5, 1.0, 3.0, 80.0, NAN),
        (2, "B", 1.5, 4.0, 2.0, 90.0, 2.0),
        (2, "C", None, NAN, 1.0, None, None),
        (2, "d", 7.0, 7.0, 7.0, float("inf"), 3.0),
    ]
    columns = (
        "run_id driver predicted_position tree_score net_score hist_lap_s hist_stints"
    )
    append_rows(
        "forecasts",
        columns,
        forecast_rows,
        **dict.fromkeys(FORECAST_FEATURES, 1.0),
        **target_race,
    )
    updates = [
        ("2025-01-01", CUP, "tree", 4.0, 3.0),
        ("2025-01-01", CUP, "tree", 4.0, 3.0),
        ("2025-01-02", " harbour cup", "net", None, 3.0),
        ("2025-01-03", "DESERT CUP", "tree", 2.0, 2.0),
        ("2025-01-04", "Desert", "tree", NAN, 9.0),
    ]
    append_rows(
        "update_ledger",
        "logged_at event_name model_type mae_before mae_after",
        updates,
        season=2025,
    )
    requests = [(1, 2, "CUP"), (2, 1, "bour c"), (3, 9, "c.p"), (4, None, "")]
    append_rows(
        "race_requests", "request_id round_no event_text", requests, season=2025
    )
    csv_text = "Driver,Position\n a,1\nA,4\n2,5\nC,3\nZ,DNF\n"
    result_file = ("actual_results", "2025_Harbour_Cup_results.csv", csv_text)
    append_rows("race_files", "folder file_name csv_text", [result_file])
    return data_dir


CASES = {
    features.mean_history: (
        f"driver editions {HISTORY_COLUMNS}",
        [("A", 3, 86, 1 / 3, 4 / 3), ("B", 2, 87.5, 0, 1)],
    ),
    features.history_training_sets: (
        "driver season hist_lap_s overtaking_tier finish_position",
        [
            *[("A", season, 86, 5, 1) for season in (2022, 2023, 2024)],
            ("B", 2022, 87.5, 5, 2),
            ("B", 2024, 87.5, 5, None),
        ],
    ),
    features.upcoming_features: (
        f"driver newcomer grid_position best_quali_s {HISTORY_COLUMNS}",
        [
            ("A", False, 2, 70, 86, 1 / 3, 4 / 3),
            ("B", False, 1, 70, 87.5, 0, 1),
            ("C", True, 0, 70, 86.75, 1 / 6, 7 / 6),
        ],
    ),
    features.earlier_seasons_history: (
        "driver season past_races last_season hist_lap_s",
        [
            ("A", 2022, 0, None, None),
            ("A", 2023, 1, 2022, 91),
            ("A", 2024, 2, 2023, 91),
            ("A", 2025, 3, 2024, 86),
            ("B", 2022, 0, None, None),
            ("B", 2024, 1, 2022, 94),
            ("B", 2025, 2, 2024, 87.5),
            ("C", 2025, 0, None, None),
        ],
    ),
    features.hybrid_features: (
        "driver grid_rank hist_lap_s driver_points constructor_points corners proxy_label",
        [
            ("A", 3, 62.7, 30, 22, 19, 2.5),
            ("B", 1, 64.5, 10, 22, 19, 3.5),
            ("C", 4, 63.6, 0, 22, 19, 4),
        ],
    ),
    # All three drivers tie on pace. A scores 1 + 2 / 2 and B scores 2 + 1 / 2.
    reports.rank_baseline_accuracy: (
        "season races mae winner_pct",
        [(2025, 1, 0.75, 100)],
    ),
    lookups.resolve_event_by_round: (
        "request_id event_name previous_round",
        [(1, CUP, 1), (2, "Desert Cup", None), (3, None, None)],
    ),
    lookups.resolve_event_by_name: (
        "request_id matches round_no event_name",
        [(1, 2, 1, "Desert Cup"), (2, 1, 2, CUP), (3, 0, None, None)],
    ),
    forecasts.trainable_races: (
        "matched labelled distinct_labels trees_ok net_ok",
        [(3, 2, 2, True, False)],
    ),
    forecasts.impute_forecast_features: (
        "driver hist_lap_s hist_stints filled",
        [("A", 80, 1, 1), ("B", 90, 2, 0), ("C", 85, 1, 2), ("d", 85, 3, 1)],
    ),
    forecasts.features_with_result: (
        "driver run_id hist_lap_s hist_stints",
        [("A", 2, 80, None), ("B", 2, 90, 2), ("C", 2, None, None)],
    ),
    reports.forecast_versus_grid: (
        "races forecast_mae grid_mae forecast_better grid_better",
        [(1, 0, 1, 1, 0)],
    ),
    # Changes in A's and B's errors cancel out, so MAE is constant across blend weights.
    reports.blend_weight_sweep: (
        "net_pct drivers mae",
        [(pct, 2, 1) for pct in range(0, 101, 10)],
    ),
    reports.position_confusion: (
        "predicted_rank finish_position drivers share",
        [(1, 1, 1, 1), (2, 2, 1, 1)],
    ),
    reports.audit_update_ledger: (
        "event_key updates spellings model_types learned_twice name_match",
        [
            ("desert", 1, 1, 1, False, "none"),
            ("desert cup", 1, 1, 1, False, "loose"),
            ("harbour cup", 2, 2, 2, True, "exact"),
        ],
    ),
    reports.update_gain_report: (
        "model_type updates measured mean_before mean_after improved worsened",
        [("net", 1, 0, None, None, 0, 0), ("tree", 3, 2, 3, 2.5, 1, 0)],
    ),
    files.result_file_discrepancies: (
        "round_no agreeing differing unofficial largest_gap",
        [(2, 1, 1, 1, 3)],
    ),
}


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_rows(spark, data, query):
    columns, expected = CASES[query]
    assert values(query(spark, data), columns) == [
        pytest.approx(row) for row in expected
    ]


def test_compare_scores_uses_ranks_and_breaks_ties_by_driver_ascending(spark):
    schema = """series_id long, season int, round_no int, driver string, grid_position int,
        finish_position int, level double, backward double"""
    rows = [
        (1, "A", 5, 1, 0.0, 9.0),
        (1, "B", 4, 2, 0.0, 8.0),
        (1, "C", 6, 7, 0.0, 7.0),
    ]
    columns = "round_no driver grid_position finish_position level backward"
    entrants_df = make_df(spark, schema, columns, [*rows, (2, "A", 1, 1, 0.0, 0.0)])
    comparison_df = compare_scores(entrants_df, ["level", "backward"])
    assert values(
        comparison_df, "predictor races entrants rank_mae grid_mae winner_pct"
    ) == [
        pytest.approx(("backward", 2, 4, 2 / 3, 1 / 3, 50)),
        pytest.approx(("level", 2, 4, 0, 1 / 3, 100)),
    ]

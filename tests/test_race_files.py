"""Tests for evaluating prediction and result files, using valid and invalid synthetic data."""

import pytest

from gridcast.functions.names import PREDICTION_FOLDER, RESULT_FOLDER
from gridcast.plans.files import evaluate_season
from gridcast.sources.csv_tables import read_table_csv
from tests.helpers import append_table_file, records, values

COLUMNS = "folder file_name csv_text"
FEATURES = "GridPosition,HistAvgLapTime,HistPitStops,HistStints"
PREDICTED = "Driver,PredictedPosition\nA,3\n"
CLASSIFIED = "Position,Driver\n1,a\n"


def pair(event_name, prediction_csv, result_csv):
    return [
        (PREDICTION_FOLDER, f"2024_predicted_{event_name}.csv", prediction_csv),
        (RESULT_FOLDER, f"2024_{event_name}_results.csv", result_csv),
    ]


INVALID_FILES = [
    pair("Alone", PREDICTED, None)[0],
    *pair("Empty", PREDICTED, ""),
    *pair("Null", None, CLASSIFIED),
    *pair("Other", PREDICTED + " ,4\n", "Driver,Position\nB,1\n ,2\n"),
    *pair("Retired", PREDICTED, "Driver,Position\nA,DNF\n"),
    (PREDICTION_FOLDER, "draft.csv", PREDICTED),
    (RESULT_FOLDER, "draft_results.csv", CLASSIFIED),
    (PREDICTION_FOLDER, "2024_predicted_Old.csv.bak", PREDICTED),
]


def test_season_report_lists_skipped_files_and_requires_one_valid_pair(spark, tmp_path):
    data_dir = tmp_path / "data"
    report_dir = tmp_path / "evaluation"
    append_table_file(data_dir, "race_files", records(COLUMNS, INVALID_FILES))
    assert evaluate_season(spark, data_dir, output=tmp_path).isEmpty()
    assert [path.name for path in report_dir.iterdir()] == ["skipped_files"]
    skipped = values(
        read_table_csv(spark, str(report_dir / "skipped_files")), "file_name reason"
    )
    assert [reason for _, reason in skipped] == [
        "no_result_file",
        "missing_columns",
        "missing_columns",
        "no_overlap",
        "no_usable_numbers",
        "irregular_name",
    ]

    append_table_file(
        data_dir,
        "race_files",
        records(COLUMNS, pair("Good_Cup", PREDICTED, CLASSIFIED)),
    )
    for _ in range(2):
        evaluate_season(spark, data_dir, output=tmp_path)
    stats_df = read_table_csv(spark, str(report_dir / "season_stats"))
    assert values(stats_df, "event_name mae accuracy_pct") == [
        ("Good Cup", 2, pytest.approx(90))
    ]
    assert read_table_csv(spark, str(report_dir / "season_summary")).count() == 5

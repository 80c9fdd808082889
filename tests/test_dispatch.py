"""Tests for dispatching jobs from requests and from the command line."""

import pytest
from gridcast.ml.store import ModelStore
from gridcast.plans import dispatch
from gridcast.sources.csv_tables import read_table_csv
from tests.helpers import csv_tables, append_table_file, records, values

pytestmark = pytest.mark.usefixtures("quick_passes")

HEADER = (
    "DriverNumber,GridPosition,HistAvgLapTime,HistPitStops,HistStints,PredictedPosition"
)


@pytest.fixture
def data(tmp_path):
    """Create a synthetic three-race season with prediction and result files for the first race."""
    data_dir = tmp_path / "data"
    calendar_rows = enumerate(
        ["Harbour Cup", "Desert Trophy", "Forest Classic"], start=1
    )
    append_table_file(
        data_dir, "race_calendar", records("round_no event_name", calendar_rows)
    )
    lap = {
        "session_type": "Q",
        "driver": "A",
        "driver_number": "7",
        "lap_number": 1,
        "lap_ms": 9,
    }
    append_table_file(data_dir, "laps", records("round_no", zip([1, 2, 3]), **lap))
    files = [
        (
            "predictions/csv",
            "2024_predicted_Harbour_Cup.csv",
            f"{HEADER}\n7,1,90,1,1,2.5",
        ),
        (
            "actual_results",
            "2024_Harbour_Cup_results.csv",
            "DriverNumber,Position\n7,1",
        ),
    ]
    append_table_file(
        data_dir, "race_files", records("folder file_name csv_text", files)
    )
    return data_dir


def test_rejected_requests_do_not_block_ready_requests(spark, data, tmp_path):
    requests = [
        (1, "train", 1, None),
        (2, "predict", None, "Harbour Cup"),
        (3, "predict", 9, ""),
        (4, "evaluate", 2, None),
        (5, "predict", 2, None),
        (6, "predict", 1, "Forrest"),
        (7, "evaluate", 1, None),
        (8, "update", 1, None),
    ]
    append_table_file(
        data,
        "race_requests",
        records("request_id run_mode round_no event_text", requests),
    )
    status_df = dispatch.dispatch_requests(spark, data, start=True, output=tmp_path)
    rejection_statuses = ["bad_mode", "no_round", "unknown_round", "missing_file"]
    assert values(status_df, "request_id status") == list(
        enumerate(rejection_statuses + ["ready"] * 4, 1)
    )
    assert sorted(name[-1] for name in csv_tables(tmp_path / "predictions")) == [
        "2",
        "3",
    ]
    evaluation_df = read_table_csv(spark, f"{tmp_path}/evaluation/requested_races")
    assert values(evaluation_df, "event_name mae") == [("Harbour Cup", 1.5)]
    assert ModelStore(spark, f"{tmp_path}/models").load().keys() == {"tree", "net"}

"""Tests for idempotent model updates from synthetic and ingested CSV files."""

from unittest.mock import patch

import numpy as np
import pytest

from gridcast.ml.store import ModelStore
from gridcast.plans import files_sql
from gridcast.plans.file_updates import update_from_csv_files
from gridcast.sources.csv_ledger import CsvLedger
from gridcast.sources.csv_tables import read_table_csv
from gridcast.sources.tables import RaceTables
from tests.helpers import append_table_file, records, run_sql, values

pytestmark = pytest.mark.usefixtures("quick_passes")

HEADER = (
    "Driver,PredictedPosition,GridPosition,HistAvgLapTime,HistPitStops,HistStints\n"
)
PREDICTIONS_CSV = (
    HEADER
    + "a,1,1,90,1,2\nB,2,2,inf,1,2\nB,9,2,91,1,2\nC,6,3,92,1,2\nC,6,,,,\nD,,4,93,1,2"
)
RESULTS_CSV = "Position,driver\n1, A\n3,B\n2,C\n4,D"


def test_assigns_first_matching_status_to_each_file(spark, tmp_path):
    events = {
        "Logged": (PREDICTIONS_CSV, None),
        "Alone": (PREDICTIONS_CSV, None),
        "Bare": ("Driver,PredictedPosition\nA,1", RESULTS_CSV),
        "X Y Z": (HEADER, RESULTS_CSV),
        "X Y_Z": (PREDICTIONS_CSV, RESULTS_CSV),
        "X_Y_Z": (PREDICTIONS_CSV, None),
    }
    files = []
    for name, (predictions_csv, results_csv) in events.items():
        files.append(("predictions/csv", f"2024_predicted_{name}.csv", predictions_csv))
        if results_csv:
            files.append(("actual_results", f"2024_{name}_results.csv", results_csv))
    append_table_file(
        tmp_path, "race_files", records("folder file_name csv_text", files)
    )
    append_table_file(
        tmp_path, "update_ledger", records("event_name model_type", [("Logged", "net")])
    )

    updates_df = update_from_csv_files(spark, tmp_path, output=tmp_path)
    assert [
        row[1:] for row in values(updates_df, "file_name status train_rows mae_before")
    ] == [
        ("missing_file", None, None),
        ("no_rows", None, None),
        ("already_learned", None, None),
        ("no_rows", None, None),
        ("learned", 2, pytest.approx(5 / 3)),
        ("already_learned", None, None),
    ]
    missing_columns_df = read_table_csv(
        spark, f"{tmp_path}/file_updates/missing_columns"
    )
    assert values(missing_columns_df, "file_name missing") == [
        (
            "2024_predicted_Bare.csv",
            "GridPosition, HistAvgLapTime, HistPitStops, HistStints",
        )
    ]


def test_trains_on_and_logs_ingested_files_exactly_once(spark, awkward_dir, tmp_path):
    updates_pdf = update_from_csv_files(spark, awkward_dir, output=tmp_path).toPandas()
    assert (updates_pdf.mae_after.notna() == (updates_pdf.status == "learned")).all()
    trained_pdf = updates_pdf.dropna().merge(
        run_sql(awkward_dir, files_sql.EVALUATE_RACES).to_pandas()
    )
    assert len(trained_pdf) == (updates_pdf.status == "learned").sum() > 10
    np.testing.assert_allclose(trained_pdf.mae_before, trained_pdf.mae)
    assert (trained_pdf.train_rows <= trained_pdf.matched).all()
    assert np.average(trained_pdf.mae_after, weights=trained_pdf.train_rows) < 3

    store = ModelStore(spark, f"{tmp_path}/file_updates/models")
    rerun_df = update_from_csv_files(spark, awkward_dir, output=tmp_path)
    assert (
        rerun_df.count() == len(updates_pdf)
        and rerun_df.filter("status = 'learned'").isEmpty()
    )
    assert store.latest_version() == trained_pdf.season.nunique()
    np.testing.assert_array_equal(
        store.load()["tree"].leaf[:300], store.load(1)["tree"].leaf
    )
    ledger = CsvLedger(spark, f"{tmp_path}/file_updates/ledger")
    initial_ledger_df = RaceTables(spark, awkward_dir).ledger
    assert initial_ledger_df.exceptAll(ledger.read()).isEmpty()
    assert ledger.read().count() == initial_ledger_df.count() + len(trained_pdf)


def test_trains_on_single_event_from_explicit_csv_paths(spark, tmp_path):
    csv_texts = {"prediction": "Driver,PredictedPosition\nA,4"}
    csv_texts["feature"] = "Form %,Driver\n1,A\n2,B\n,C"
    for kind, text in (csv_texts | {"result": RESULTS_CSV}).items():
        (tmp_path / f"{kind}.csv").write_text(text)
    paths = {f"{kind}_csv": f"{tmp_path}/{kind}.csv" for kind in (*csv_texts, "result")}
    default_options = {
        "series_id": 3,
        "season": 2024,
        "features": ["Form %"],
        "model_type": "net",
        **paths,
    }

    def run_update(event, **options):
        options = default_options | options | {"event": event}
        updates_df = update_from_csv_files(spark, tmp_path, output=tmp_path, **options)
        return values(updates_df, "file_name event_name status train_rows mae_before")

    assert run_update("A_B, Cup") == [("prediction.csv", "A_B, Cup", "learned", 2, 3)]
    (ledger_file,) = (tmp_path / "file_updates/ledger/series_id=3").glob("*.csv")
    assert ledger_file.read_text().startswith(
        "Date,Year,GP,ModelType,MAE_before,MAE_after\n"
    )
    assert run_update("A_B, Cup")[0][2] == "already_learned"
    assert (
        run_update("Next", result_csv=f"{tmp_path}/absent.csv")[0][2] == "missing_file"
    )
    with pytest.raises(ValueError, match="other features"):
        run_update("Next", features=["Pace"])
    with pytest.raises(ValueError, match="all three files"):
        run_update(None)


def test_first_run_reads_ledger_once_and_rerun_recovers_failed_append(spark, tmp_path):
    files = [
        ("predictions/csv", "2024_predicted_Cup.csv", PREDICTIONS_CSV),
        ("actual_results", "2024_Cup_results.csv", RESULTS_CSV),
    ]
    append_table_file(
        tmp_path, "race_files", records("folder file_name csv_text", files)
    )
    with (
        patch.object(
            CsvLedger, "read", autospec=True, side_effect=CsvLedger.read
        ) as mock_read,
        patch.object(CsvLedger, "append", side_effect=OSError("stopped")),
        pytest.raises(OSError, match="stopped"),
    ):
        update_from_csv_files(spark, tmp_path, output=tmp_path)
    assert mock_read.call_count == 1

    rerun_df = update_from_csv_files(spark, tmp_path, output=tmp_path)
    assert values(rerun_df, "status") == [("already_learned",)]
    ledger = CsvLedger(spark, f"{tmp_path}/file_updates/ledger")
    assert values(ledger.read(), "event_name") == [("Cup",)]

"""Idempotent model updates from prediction, feature and result CSV files."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions import names
from gridcast.keys import EDITION_KEY
from gridcast.ml import fitting, run_once
from gridcast.ml.store import TREE, ModelStore
from gridcast.operators import race_files
from gridcast.operators.cleaning import all_finite
from gridcast.operators.ledger import get_trained_editions
from gridcast.operators.race_files import FILE
from gridcast.session import truncate_lineage, resolve_output_folder
from gridcast.sources.csv_ledger import CsvLedger
from gridcast.sources.csv_tables import report_skipped
from gridcast.sources.race_folders import scan_event_files
from gridcast.sources.tables import RaceTables


def _map_headers_to_features(headers: Sequence[str]) -> dict[str, str]:
    """Map stable column names, which identify a stored model's features, to their CSV headers."""
    sanitized = [re.sub("[^A-Za-z0-9]", "_", header) for header in headers]
    return {
        f"feature_{index}_{sanitized[index]}": header
        for index, header in enumerate(headers)
    }


def _with_status(
    requests: DataFrame, training_df: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add each file's status. An edition is trained on its first file, by name, with usable rows."""
    usable_files = training_df.filter("usable").select(*FILE, "usable").distinct()
    trained_editions = get_trained_editions(ledger).withColumn("listed", F.lit(True))
    first_usable_file = F.min(F.when(F.col("usable"), F.col("file_name"))).over(
        Window.partitionBy(*EDITION_KEY)
    )
    status = (
        F.when(
            F.col("listed") | (first_usable_file < F.col("file_name")),
            "already_learned",
        )
        .when(~F.col("complete"), "missing_file")
        .when(F.col("usable"), "learned")
        .otherwise("no_rows")
    )
    joined = requests.join(usable_files, FILE, "left").join(
        trained_editions, EDITION_KEY, "left"
    )
    return joined.select(*race_files.FILE_RACE, status.alias("status"))


def train_on_new_files(
    files: DataFrame,
    learner: run_once.Learner,
    features: Mapping[str, str],
    store: ModelStore,
    ledger: CsvLedger,
    feature_folder: str = names.PREDICTION_FOLDER,
    event_name: str | None = None,
) -> DataFrame:
    """Train on editions not yet in the ledger and return a status row per prediction file.

    ``features`` maps model input columns to CSV headers in the files under ``feature_folder``.
    If given, ``event_name`` overrides the event name parsed from the file names.
    """
    requests = race_files.prediction_files(files, feature_folder)
    if event_name is not None:
        requests = requests.withColumn("event_name", F.lit(event_name))
    training_df = race_files.file_update_rows(files, features, feature_folder)
    training_df = truncate_lineage(
        training_df.withColumn("usable", all_finite(list(features)))
    )
    # Each ledger read lists a directory per series, and an empty store has no entries to backfill.
    if store.latest_version():
        run_once.complete_ledger(store, ledger.read(), ledger.append)
    requests = truncate_lineage(_with_status(requests, training_df, ledger.read()))

    pending = training_df.join(requests.filter("status = 'learned'"), FILE)
    ledger_entries = run_once.learn_by_season(
        [learner], truncate_lineage(pending), store, ledger.append
    )
    metrics = ledger_entries.drop("model_type").withColumn("status", F.lit("learned"))
    report = requests.join(metrics, [*EDITION_KEY, "status"], "left")
    return report.select(*requests.columns, "train_rows", "mae_before", "mae_after")


def update_from_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    series_id: int | None = None,
    season: int | None = None,
    event: str | None = None,
    prediction_csv: str | None = None,
    feature_csv: str | None = None,
    result_csv: str | None = None,
    features: Sequence[str] = tuple(race_files.FEATURE_HEADERS.values()),
    model_type: str = TREE,
    alpha: float = 1.0,
    epochs: int = fitting.MLP_UPDATE_PARAMS.epochs,
    output: str | None = None,
) -> DataFrame:
    """Train once per event, on all landed CSV files or on the three given for a single event.

    Landed prediction files also serve as feature files; ``features`` lists CSV headers. A file's
    ``status`` is 'already_learned', 'missing_file', 'no_rows' or 'learned'. A missing-columns
    report is written under ``output`` with the model and the CSV ledger. The ledger is initialized
    from the data directory's ``update_ledger`` table, if present.
    """
    tables = RaceTables(spark, data_dir)
    event_args = series_id, season, event, prediction_csv, feature_csv, result_csv
    if all(arg is None for arg in event_args):
        files = tables.files
        feature_folder = names.PREDICTION_FOLDER
    elif None in event_args:
        raise ValueError(
            "One event needs its series, season and name, and all three files."
        )
    else:
        files = scan_event_files(
            spark, series_id, season, prediction_csv, feature_csv, result_csv
        )
        feature_folder = names.FEATURE_FOLDER

    output_dir = (
        f"{resolve_output_folder(spark, 'update_from_csv_files', output)}/file_updates"
    )
    feature_map = _map_headers_to_features(features)
    store = ModelStore(spark, f"{output_dir}/models")
    learner = run_once.learner_of(
        model_type, alpha, epochs, list(feature_map), [*FILE, "driver"]
    )
    stored_model = store.load().get(model_type)
    if stored_model and list(stored_model.features) != list(feature_map):
        raise ValueError(
            f"The stored model has other features: {', '.join(stored_model.features)}."
        )
    ledger = CsvLedger(spark, f"{output_dir}/ledger")
    if tables.has("update_ledger"):
        ledger.start(tables.ledger)
    missing_columns = race_files.missing_columns(files, features, feature_folder)
    report_skipped(missing_columns, output_dir, "missing_columns")
    report = train_on_new_files(
        files, learner, feature_map, store, ledger, feature_folder, event
    )
    if prediction_csv:
        report = report.withColumn(
            "file_name", F.lit(str(prediction_csv).rpartition("/")[2])
        )
    return report

"""Validate predict, evaluate and update requests against each series' files and run their jobs.

:mod:`gridcast.plans.serving` instead serves requests from the tables written by this library.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.names import PREDICTION_FOLDER, RESULT_FOLDER
from gridcast.keys import RACE_KEY, SEASON_KEY
from gridcast.operators.calendar import get_named_races
from gridcast.operators.events import closest_events
from gridcast.operators.requests import (
    EVALUATE,
    EXPORT,
    PREDICT,
    READY,
    UPDATE,
    decide_requests,
)
from gridcast.plans.files import evaluate_files
from gridcast.plans.predict import predict_from_laps
from gridcast.plans.updates import learn_from_files
from gridcast.session import truncate_lineage, resolve_output_folder
from gridcast.sources.csv_tables import write_table_csv
from gridcast.sources.tables import RaceTables

_DECISION_COLUMNS = [
    "request_id",
    "event_name",
    "prediction_file",
    "result_file",
    "status",
]


def _requested_races(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Resolve requests to races by fuzzy matching ``event_text`` if present, otherwise by round."""
    has_event_text = F.coalesce(F.col("event_text") != "", F.lit(False))
    event_queries = (
        requests.filter(has_event_text).select(*SEASON_KEY, "event_text").distinct()
    )
    races = (
        closest_events(event_queries, calendar)
        .select(*RACE_KEY)
        .union(requests.filter(~has_event_text)[RACE_KEY])
    )
    return get_named_races(calendar).join(races.distinct(), RACE_KEY)


def _requested_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the prediction and result files referenced by the requests."""
    file_by_folder = F.create_map(
        F.lit(PREDICTION_FOLDER), "prediction_file", F.lit(RESULT_FOLDER), "result_file"
    )
    file_keys = requests.select(
        "series_id", F.explode(file_by_folder).alias("folder", "file_name")
    ).distinct()
    return files.join(file_keys, file_keys.columns)


def start_jobs(tables: RaceTables, decisions: DataFrame, output_dir: str) -> None:
    """Batch the ready requests by run mode and run each job once."""
    ready = truncate_lineage(decisions.filter(F.col("status") == READY))
    modes = {mode for (mode,) in ready.select("run_mode").distinct().collect()}
    requests_by_mode = {mode: ready.filter(F.col("run_mode") == mode) for mode in modes}
    if PREDICT in requests_by_mode:
        predict_from_laps(
            tables,
            _requested_races(requests_by_mode[PREDICT], tables.calendar),
            output_dir,
        )
    if EVALUATE in requests_by_mode:
        reports = evaluate_files(
            _requested_files(requests_by_mode[EVALUATE], tables.files), output_dir
        )
        write_table_csv(reports, f"{output_dir}/evaluation", "requested_races")
    if UPDATE in requests_by_mode:
        learn_from_files(
            _requested_files(requests_by_mode[UPDATE], tables.files), output_dir
        )


def dispatch_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    start: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Return the status of each non-export request and, if ``start`` is set, run the ready ones."""
    tables = RaceTables(spark, data_dir)
    requests = tables.requests.filter(F.col("run_mode") != EXPORT)
    decisions = decide_requests(requests, tables.calendar, tables.files)
    if start:
        start_jobs(
            tables, decisions, resolve_output_folder(spark, "dispatch_requests", output)
        )
    return decisions.select(*_DECISION_COLUMNS)

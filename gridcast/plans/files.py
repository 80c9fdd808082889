"""Read, validate and evaluate the prediction and result files of each series.

Files are loaded from the ``race_files`` table, or directly from ``working_folders``.
"""

from pyspark.sql import DataFrame, SparkSession

from gridcast.feature_sets import CORE_FEATURES, FINISH
from gridcast.operators import race_files
from gridcast.operators.evaluation import race_report, season_summary
from gridcast.operators.race_files import FILE, FILE_RACE
from gridcast.session import truncate_lineage, resolve_output_folder
from gridcast.sources.csv_tables import report_skipped, write_reports
from gridcast.sources.race_folders import scan_race_files
from gridcast.sources.tables import RaceTables

_LINE_COLUMNS = [*FILE, "line_no", "season", "event_name", "driver_column"]


def load_files(tables: RaceTables, working_folders: str | None) -> DataFrame:
    """Load files from ``working_folders`` if given, otherwise from the ``race_files`` table."""
    return (
        scan_race_files(tables.spark, working_folders)
        if working_folders
        else tables.files
    )


def read_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all prediction files, regardless of column layout, into one typed DataFrame."""
    lines = race_files.prediction_lines(RaceTables(spark, data_dir).files)
    return lines.select(*_LINE_COLUMNS, "driver", "predicted_position", *CORE_FEATURES)


def read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all manual result files into one typed DataFrame, with the detected column names."""
    lines = race_files.result_lines(RaceTables(spark, data_dir).files)
    return lines.select(*_LINE_COLUMNS, "finish_column", "driver", FINISH)


def race_file_status(
    spark: SparkSession, data_dir: str, *, working_folders: str | None = None
) -> DataFrame:
    """Return each prediction file's result file and any reason the pair cannot be evaluated."""
    return race_files.file_statuses(
        load_files(RaceTables(spark, data_dir), working_folders)
    )


def result_file_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manual result files used for evaluation with the official results."""
    tables = RaceTables(spark, data_dir)
    return race_files.compare_with_official(
        tables.files, tables.calendar, tables.results
    )


def evaluate_files(files: DataFrame, output_dir: str, clamp: bool = True) -> DataFrame:
    """Compute metrics for each valid file pair and report skipped files under ``output_dir``."""
    reports = truncate_lineage(
        race_report(race_files.matched_files(files), FILE_RACE, clamp=clamp)
    )
    skipped = race_files.skipped_files(files, reports)
    report_skipped(skipped, f"{output_dir}/evaluation", "skipped_files")
    return reports


def evaluate_races(
    spark: SparkSession,
    data_dir: str,
    *,
    working_folders: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Evaluate each prediction file against its result file: MAE and four accuracy metrics."""
    files = load_files(RaceTables(spark, data_dir), working_folders)
    return evaluate_files(files, resolve_output_folder(spark, "evaluate_races", output))


def evaluate_season(
    spark: SparkSession,
    data_dir: str,
    *,
    working_folders: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Evaluate all prediction files and write the per-race metrics and season averages.

    Overall accuracy is not clamped at 0 here, so negative values count toward the average.
    """
    output_dir = resolve_output_folder(spark, "evaluate_season", output)
    files = load_files(RaceTables(spark, data_dir), working_folders)
    reports = evaluate_files(files, output_dir, clamp=False)
    summary = season_summary(reports)
    write_reports(reports, summary, f"{output_dir}/evaluation")
    return summary

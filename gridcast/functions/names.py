"""Naming conventions for prediction files, result files and output folders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-series folder layout and file name patterns. The capture groups are season and event.
PREDICTION_FOLDER = "predictions/csv"
RESULT_FOLDER = "actual_results"
FEATURE_FOLDER = "features"
PREDICTION_FILE = r"(?s)\A([0-9]{4})_predicted_(.+)\.csv\z"
RESULT_FILE = r"(?s)\A([0-9]{4})_(.+)_results\.csv\z"

_MAX_LABEL_LENGTH = 100


def race_slug(name: Column | str, strict: bool = False) -> Column:
    """Replace spaces with underscores or, if ``strict``, remove all unsafe characters instead."""
    if strict:
        return F.regexp_replace(name, "[^A-Za-z0-9_-]", "")
    return F.replace(name, F.lit(" "), F.lit("_"))


def slug_to_name(slug: Column | str) -> Column:
    """Convert a slug back to an event name."""
    return F.replace(slug, F.lit("_"), F.lit(" "))


def folder_label(name: Column) -> Column:
    """Build a unique, readable folder name that is safe on any file system.

    Safe names are unchanged; others are sanitised and suffixed with a hash of the original name.
    """
    sanitized = F.left(
        race_slug(race_slug(name), strict=True), F.lit(_MAX_LABEL_LENGTH)
    )
    hashed = F.concat_ws(".", sanitized, F.hex(F.xxhash64(name)))
    return F.when((sanitized == name) & (name != ""), name).otherwise(hashed)


def prediction_file_name(season: Column | str, event_name: Column | str) -> Column:
    """Return a race's prediction file name, or null if the event name is null."""
    return F.concat(season, F.lit("_predicted_"), race_slug(event_name), F.lit(".csv"))


def result_file_name(season: Column | str, event_name: Column | str) -> Column:
    """Return a race's result file name, or null if the event name is null."""
    return F.concat(season, F.lit("_"), race_slug(event_name), F.lit("_results.csv"))


def race_from_filename(file_name: Column | str, pattern: str) -> dict[str, Column]:
    """Extract ``season``, ``slug`` and ``event_name`` from a file name matching ``pattern``."""
    slug = F.regexp_extract(file_name, pattern, 2)
    return {
        "season": F.regexp_extract(file_name, pattern, 1).try_cast("int"),
        "slug": slug,
        "event_name": slug_to_name(slug),
    }


def result_file_for_prediction(prediction_file: Column | str) -> Column:
    """Derive the result file name from a prediction file name, even a non-standard one."""
    base_name = F.replace(prediction_file, F.lit("_predicted_"), F.lit("_"))
    return F.replace(base_name, F.lit(".csv"), F.lit("_results.csv"))


def event_name_from_filename(prediction_file: Column | str) -> Column:
    """Extract the event name from a prediction file name, even a non-standard one."""
    stem = F.replace(prediction_file, F.lit(".csv"), F.lit(""))
    return slug_to_name(F.element_at(F.split(stem, "_predicted_"), -1))

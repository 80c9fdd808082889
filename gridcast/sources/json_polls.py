"""Read live feed polls from JSON Lines files, which may contain truncated records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.functions.documents import once, parse_json_strict
from gridcast.sources.schemas import SCHEMAS

# Rejection reasons: the line is malformed JSON, or it lacks a poll id, series or timestamp.
BROKEN, NO_POLL = "broken", "no_poll"


def parse_poll_lines(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming lines into the ``timing_polls`` columns, ``fault`` and ``line``.

    Each line is a JSON object with the ``timing_polls`` fields, where ``payload`` is nested JSON
    rather than a string. ``fault`` and ``line`` are null for valid polls. Spark's JSON source would
    accept truncated lines and mark valid ones as corrupt if their payload is not an array.
    """
    schema = StructType.fromDDL(SCHEMAS["timing_polls"])
    line, fields = F.col("value"), F.col("fields")
    keys = [
        fields[name].try_cast(schema[name].dataType).alias(name)
        for name in ("poll_id", "series_id", "polled_at")
    ]
    is_poll = keys[0].isNotNull() & keys[1].isNotNull() & keys[2].isNotNull()
    is_json = parse_json_strict(line, "string").isNotNull() | (
        F.btrim(line, F.lit(" \t")) == "null"
    )
    # Check the raw line: once parsed as a string, an array and a stringified array look the same.
    is_array = F.from_json(line, "payload array<string>")["payload"].isNotNull()
    return lines.withColumn(
        "fields", once(parse_json_strict(line, "map<string, string>"))
    ).select(
        *keys,
        F.from_json(fields["sessions"], schema["sessions"].dataType).alias("sessions"),
        F.when(is_array, fields["payload"]).alias("payload"),
        F.when(~is_poll, F.when(is_json, NO_POLL).otherwise(BROKEN)).alias("fault"),
        F.when(~is_poll, line).alias("line"),
    )


def stream_json_polls(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they land in ``folder`` and parse them with :func:`parse_poll_lines`."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return parse_poll_lines(reader.text(folder))

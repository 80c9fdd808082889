"""Streaming ingestion of the raw JSON timing feed into tables with one column per field."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import polls
from gridcast.session import resolve_output_folder
from gridcast.sources.append_store import AppendStore
from gridcast.sources.json_polls import BROKEN, stream_json_polls
from gridcast.streaming.runner import CATCH_UP, Schedule, run_foreach_batch
from gridcast.streaming.timing_store import (
    RECORD_COLUMNS,
    RECORD_ORDER,
    RECORD_SCHEMA,
    TABLE_KEY,
)

log = logging.getLogger(__name__)

# Fields present in most records.
DEFAULT_FIELDS = (
    "driver_number",
    "lap_number",
    "lap_ms",
    "stint",
    "pit_in",
    "compound",
    "speed_kph",
    "flag",
    "message",
)


def encode_column_name(field: str) -> str:
    """Encode a field name as a safe, unique column name, leaving it unchanged where possible.

    Column names are case-insensitive, so everything except lowercase letters, digits and
    non-leading underscores is percent-encoded, as is the first letter of a reserved column name.
    """

    def percent_encode(match: re.Match) -> str:
        return "".join(f"%{byte:02x}" for byte in match[0].encode()) or "%"

    return re.sub(
        r"\A." if field in RECORD_COLUMNS else r"\A_|[^a-z0-9_]|\A\Z",
        percent_encode,
        field,
    )


def with_field_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``record`` map into one string column per distinct field."""
    fields = df.select(F.explode(F.map_keys("record"))).distinct().collect()
    field_columns = [
        F.col("record")[field].alias(encode_column_name(field))
        for (field,) in sorted(fields)
    ]
    return df.select(*RECORD_COLUMNS, *field_columns)


def open_field_store(spark: SparkSession, output: str) -> AppendStore:
    """Open the :func:`track_json_feed` tables under ``output``, one per series and target."""
    return AppendStore(
        spark, f"{output}/json_feed/tables", RECORD_SCHEMA, TABLE_KEY, RECORD_ORDER
    )


def open_quarantine_store(spark: SparkSession, output: str) -> AppendStore:
    """Open the :func:`track_json_feed` quarantine store under ``output``, keyed by ``fault``."""
    return AppendStore(
        spark, f"{output}/json_feed/faults", "fault string, line string", ["fault"]
    )


def track_json_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Ingest live records from the JSON Lines folder ``timing_polls.json``, one column per field.

    A column is added in the batch where its field first appears. Lines that are not valid polls
    are quarantined with their raw text. Returns the default fields of all stored records, each
    with the count of distinct malformed lines in ``broken_lines``.
    """
    output = resolve_output_folder(spark, "track_json_feed", output)
    field_store = open_field_store(spark, output)
    quarantine = open_quarantine_store(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        records = polls.extract_live_records(
            polls.parse_poll_sessions(batch.filter("fault IS NULL"))
        ).persist()
        try:
            field_store.append_batch(with_field_columns(records), batch_id)
            errors = batch.select("fault", "line").dropna()
            if error_count := errors.count():
                quarantine.append_batch(errors, batch_id)
                log.warning(
                    "Set %d faulty lines aside in %s.", error_count, quarantine.folder
                )
        finally:
            records.unpersist()
            batch.unpersist()

    lines = stream_json_polls(
        spark, f"{data_dir}/timing_polls.json", schedule.files_per_batch
    )
    lines = lines.withColumn("digest", F.sha2("line", 256))
    run_foreach_batch(
        lines.dropDuplicates(["poll_id", "digest"]),
        f"{output}/json_feed",
        process_batch,
        schedule,
    )

    stored = field_store.read()
    missing_columns = dict.fromkeys(
        set(DEFAULT_FIELDS) - set(stored.columns), F.lit(None).cast("string")
    )
    malformed_count = (
        F.lit(quarantine.read(fault=BROKEN).count())
        .cast("bigint")
        .alias("broken_lines")
    )
    return stored.withColumns(missing_columns).select(
        *RECORD_COLUMNS, *DEFAULT_FIELDS, malformed_count
    )

"""Streaming jobs for the live timing feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.keys import LIVE_SESSION_KEY
from gridcast.operators import polls
from gridcast.session import resolve_output_folder
from gridcast.sources.keyed_table import KeyedTable
from gridcast.sources.tables import RaceTables, write_partitions
from gridcast.streaming.meetings import MeetingLog
from gridcast.streaming.runner import (
    CATCH_UP,
    Schedule,
    run_foreach_batch,
    maintain_summary,
    merge_batch,
    upsert_stream_updates,
)
from gridcast.streaming.timing_store import RECORD_COLUMNS, open_timing_store

log = logging.getLogger(__name__)

_POLL_COLUMNS = ["poll_id", "series_id", "polled_at"]


def _read_session_stream(
    spark: SparkSession, data_dir: str, schedule: Schedule
) -> DataFrame:
    stream = RaceTables(spark, data_dir).stream(
        "timing_polls", schedule.files_per_batch
    )
    return polls.parse_poll_sessions(stream)


def _deduplicate_and_parse_polls(sessions: DataFrame) -> DataFrame:
    """Deduplicate polls before parsing them. The state store holds one ID per poll.

    There is no watermark, because polls must be processed however late they arrive.
    """
    return polls.with_records(sessions.dropDuplicates(["poll_id"]))


def track_live_timing(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Append the records of live polls to one table per circuit, session and year.

    Records are stored as maps, so new fields need no schema change. Invalid polls are logged to a
    separate table. The timing tables share files, which are compacted while the job runs; read one
    table with ``open_timing_store(spark, output).read(series_id=..., target=...)``.
    """
    output = resolve_output_folder(spark, "track_live_timing", output)
    folder = f"{output}/live_timing"
    store = open_timing_store(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store.append_batch(
                polls.explode_timing_records(batch).select(*RECORD_COLUMNS, "record"),
                batch_id,
            )
            errors = batch.filter(F.col("outcome").isin(polls.ERROR_OUTCOMES)).select(
                *_POLL_COLUMNS, "outcome"
            )
            if error_count := errors.count():
                batch_errors = errors.withColumn("batch", F.lit(batch_id))
                write_partitions(
                    batch_errors, f"{folder}/faults", ["batch"], ["poll_id"]
                )
                log.warning(
                    "Skipped %d faulty polls; they are listed in %s/faults.",
                    error_count,
                    folder,
                )
        finally:
            batch.unpersist()

    parsed = polls.with_outcome(
        _deduplicate_and_parse_polls(_read_session_stream(spark, data_dir, schedule))
    )
    run_foreach_batch(parsed, folder, process_batch, schedule)
    return store.read().select(
        *RECORD_COLUMNS, polls.record_text("record").alias("record_text")
    )


def stream_poll_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Record each poll's outcome: whether the tracker saved records, waited or hit an error."""
    folder = (
        f"{resolve_output_folder(spark, 'stream_poll_outcomes', output)}/poll_outcomes"
    )
    outcomes = polls.with_outcome(
        _deduplicate_and_parse_polls(_read_session_stream(spark, data_dir, schedule))
    ).select(
        "poll_id",
        "series_id",
        "circuit_short_name",
        "session_name",
        "session_year",
        "meeting_key",
        "status",
        "outcome",
        polls.record_count().alias("records"),
    )
    return upsert_stream_updates(outcomes, ["poll_id"], folder, schedule)


def stream_live_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Maintain the first and last poll times and the poll and record counts per live session."""
    folder = (
        f"{resolve_output_folder(spark, 'stream_live_sessions', output)}/live_sessions"
    )
    sessions = (
        _deduplicate_and_parse_polls(
            polls.live_only(_read_session_stream(spark, data_dir, schedule))
        )
        .groupBy(*LIVE_SESSION_KEY)
        .agg(
            F.min("polled_at").alias("first_poll_at"),
            F.max("polled_at").alias("last_poll_at"),
            F.count("*").alias("live_polls"),
            F.count_if(polls.record_count() > 0).alias("polls_with_data"),
            F.sum(polls.record_count()).alias("records"),
        )
    )
    return upsert_stream_updates(sessions, LIVE_SESSION_KEY, folder, schedule)


def stream_field_census(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Count field occurrences in each timing table to detect schema drift in the feed."""
    folder = (
        f"{resolve_output_folder(spark, 'stream_field_census', output)}/field_census"
    )
    key = ["series_id", "target", "field_name"]
    parsed = _deduplicate_and_parse_polls(
        polls.live_only(_read_session_stream(spark, data_dir, schedule))
    )
    field_stats = (
        polls.explode_timing_records(parsed)
        .select("*", F.explode("record").alias("field_name", "value"))
        .groupBy(*key)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.min("polled_at").alias("first_seen_at"),
            F.max("polled_at").alias("last_seen_at"),
        )
    )
    return upsert_stream_updates(field_stats, key, folder, schedule)


def stream_timing_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate each session's records and store them with their first-seen timestamps."""
    folder = (
        f"{resolve_output_folder(spark, 'stream_timing_dedup', output)}/distinct_timing"
    )
    key = [*LIVE_SESSION_KEY, "record_text"]
    records = polls.extract_live_records(
        _read_session_stream(spark, data_dir, schedule)
    ).select(
        *LIVE_SESSION_KEY,
        polls.record_text("record").alias("record_text"),
        F.col("polled_at").alias("first_seen_at"),
    )
    table = KeyedTable(
        spark, f"{folder}/table", key, records.schema, index_by=LIVE_SESSION_KEY
    )

    def keep_earliest(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(F.min("first_seen_at").alias("first_seen_at"))

    run_foreach_batch(
        records,
        folder,
        lambda batch, _: merge_batch(table, batch, key, keep_earliest),
        schedule,
    )
    return table.read()


def stream_live_pace(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Maintain each car's lap count, mean and best lap time and pit stops, applying corrections."""
    return maintain_summary(
        polls.extract_reported_laps(_read_session_stream(spark, data_dir, schedule)),
        f"{resolve_output_folder(spark, 'stream_live_pace', output)}/live_pace",
        schedule,
        key=polls.LIVE_LAP_KEY,
        combine=polls.latest_reports,
        group=polls.LIVE_CAR_KEY,
        summarize=polls.live_pace,
        index_by=LIVE_SESSION_KEY,
    )


def stream_meeting_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = CATCH_UP,
    output: str | None = None,
) -> DataFrame:
    """Detect live polls whose meeting differs from that of the previous live poll in the series.

    Late polls are ordered by event time, so they may add or retract a change.
    """
    folder = (
        f"{resolve_output_folder(spark, 'stream_meeting_changes', output)}/meetings"
    )
    meeting_log = MeetingLog(spark, folder)
    live_polls = polls.live_only(_read_session_stream(spark, data_dir, schedule))
    run_foreach_batch(
        live_polls.drop("payload"),
        folder,
        lambda batch, _: meeting_log.add(batch),
        schedule,
    )
    meeting_columns = [
        "meeting_key",
        "previous_meeting_key",
        "circuit_short_name",
        "session_name",
    ]
    return polls.filter_meeting_changes(meeting_log.history.read()).select(
        *_POLL_COLUMNS, *meeting_columns
    )

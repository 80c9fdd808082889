"""Operators for polls of the live timing feed. All support streaming unless noted otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.documents import cast_variant_strict, once, parse_json_strict
from gridcast.functions.names import race_slug
from gridcast.functions.times import millis_to_seconds
from gridcast.keys import LIVE_SESSION_KEY
from gridcast.operators.skew import with_previous_non_null

# Lowercase status of a session in progress.
LIVE_STATUS = "ongoing"

# Outcomes that indicate a feed error rather than an idle feed.
ERROR_OUTCOMES = ["no_session", "no_status", "bad_payload"]

LIVE_CAR_KEY = [*LIVE_SESSION_KEY, "driver_number"]
LIVE_LAP_KEY = [*LIVE_CAR_KEY, "lap_number"]

_LAP_RECORD_SCHEMA = "struct<driver_number: string, lap_number: variant, lap_ms: variant, pit_in: variant>"


def _is_live() -> Column:
    return F.lower("status") == LIVE_STATUS


def parse_poll_sessions(polls_df: DataFrame) -> DataFrame:
    """Flatten the first session of each poll into top-level columns."""
    session = F.get("sessions", 0)
    return polls_df.select(
        "poll_id",
        "series_id",
        "polled_at",
        session.isNotNull().alias("has_session"),
        session["circuit_short_name"].alias("circuit_short_name"),
        session["session_name"].alias("session_name"),
        session["year"].alias("session_year"),
        session["meeting_key"].alias("meeting_key"),
        session["status"].alias("status"),
        "payload",
    )


def live_only(sessions_df: DataFrame) -> DataFrame:
    """Keep the polls whose session is in progress."""
    return sessions_df.filter(_is_live())


def with_records(
    sessions_df: DataFrame, record_schema: str = "map<string, string>"
) -> DataFrame:
    """Replace the payload with its parsed ``records``.

    ``records`` is null unless the session is live and the payload is an array of JSON objects.
    """
    parsed_records = F.when(
        _is_live(), parse_json_strict("payload", f"array<{record_schema}>")
    )
    all_objects = F.forall("records", lambda record: record.isNotNull())
    return (
        sessions_df.withColumn("records", once(parsed_records))
        .withColumn("records", F.when(all_objects, F.col("records")))
        .drop("payload")
    )


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Add ``outcome`` to the output of :func:`with_records`: 'saved', or the skip reason."""
    outcome = (
        F.when(~F.col("has_session"), "no_session")
        .when(F.col("status").isNull(), "no_status")
        .when(~_is_live(), "waiting")
        .when(F.col("records").isNull(), "bad_payload")
        .when(F.size("records") == 0, "no_data")
        .otherwise("saved")
    )
    return parsed_df.withColumn("outcome", outcome)


def record_count() -> Column:
    """Return the size of a poll's ``records`` array, or 0 if it is null."""
    return F.coalesce(F.array_size("records"), F.lit(0))


def _deduplicate_fields(record: Column) -> Column:
    """Deduplicate a record's keys, keeping the last value as most JSON parsers do."""
    keys = F.map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    deduplicated = F.map_from_entries(
        F.filter(F.map_entries(record), is_last_occurrence)
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(record), record).otherwise(
        deduplicated
    )


def explode_timing_records(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_records` to one row per ``record``.

    Each row includes its 1-based ``record_no`` and the name of its ``target`` table.
    """
    name_cols = ["circuit_short_name", "session_name", "session_year"]
    table_name = F.concat_ws(
        "_", *[F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in name_cols]
    )
    return (
        parsed_df.withColumn("target", race_slug(table_name, strict=True))
        .select("*", F.posexplode("records").alias("record_no", "record"))
        .withColumn("record_no", F.col("record_no") + 1)
        .withColumn("record", _deduplicate_fields(F.col("record")))
        .drop("records")
    )


def extract_live_records(sessions_df: DataFrame) -> DataFrame:
    """Apply :func:`explode_timing_records` to the live polls from :func:`parse_poll_sessions`."""
    return explode_timing_records(with_records(live_only(sessions_df)))


def record_text(record: Column | str) -> Column:
    """Serialize a record's non-null fields as 'name=value;...', sorted by name."""
    entries = F.sort_array(
        F.filter(F.map_entries(record), lambda entry: entry["value"].isNotNull())
    )
    pairs = F.transform(
        entries, lambda entry: F.concat(entry["key"], F.lit("="), entry["value"])
    )
    return F.array_join(pairs, ";")


def extract_reported_laps(sessions_df: DataFrame) -> DataFrame:
    """Extract one row per lap record from live polls, with typed columns.

    Numbers and booleans are accepted only as native JSON values, not as quoted strings.
    """
    record = F.col("record")
    return (
        with_records(live_only(sessions_df), _LAP_RECORD_SCHEMA)
        .select("*", F.posexplode("records").alias("index", "record"))
        .select(
            *LIVE_SESSION_KEY,
            record["driver_number"].alias("driver_number"),
            cast_variant_strict(record["lap_number"], "bigint").alias("lap_number"),
            "polled_at",
            "poll_id",
            (F.col("index") + 1).alias("record_no"),
            cast_variant_strict(record["lap_ms"], "bigint").alias("lap_ms"),
            cast_variant_strict(record["pit_in"], "boolean").alias("pit_in"),
        )
        .dropna(subset=["driver_number", "lap_number"])
    )


def latest_reports(
    reports: DataFrame, lap: Sequence[str] = tuple(LIVE_LAP_KEY)
) -> DataFrame:
    """Return the latest report from :func:`extract_reported_laps` for each ``lap`` key.

    A correction replaces all fields of the earlier report.
    """
    report_struct = F.struct("polled_at", "poll_id", "record_no", "lap_ms", "pit_in")
    return (
        reports.groupBy(*lap)
        .agg(F.max(report_struct).alias("last"))
        .select(*lap, "last.*")
    )


def live_pace(laps: DataFrame) -> DataFrame:
    """Aggregate :func:`latest_reports` per car: lap count, mean and best time, and pit stops."""
    return laps.groupBy(*LIVE_CAR_KEY).agg(
        F.count("*").alias("lap_count"),
        millis_to_seconds(F.avg("lap_ms")).alias("avg_lap_s"),
        millis_to_seconds(F.min("lap_ms")).alias("best_lap_s"),
        F.count_if("pit_in").alias("pit_stops"),
    )


def with_previous_meeting(live_df: DataFrame) -> DataFrame:
    """Batch only: add the ``previous_meeting_key`` of distinct live polls within their series."""
    # Wrap the key in a struct so that a null key is treated as a value rather than skipped.
    meeting_struct = F.struct("meeting_key")
    lagged_df = with_previous_non_null(
        live_df, ["series_id"], "polled_at", ["poll_id"], meeting_struct, "_previous"
    )
    previous_key = F.col("_previous.meeting_key")
    return lagged_df.withColumn("previous_meeting_key", previous_key).drop("_previous")


def filter_meeting_changes(lagged_df: DataFrame) -> DataFrame:
    """Keep the polls from :func:`with_previous_meeting` where the meeting key changes."""
    return lagged_df.filter(
        ~F.col("meeting_key").eqNullSafe(F.col("previous_meeting_key"))
    )

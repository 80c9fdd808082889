"""Storage and compaction for live timing records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.polls import record_text
from gridcast.session import truncate_lineage
from gridcast.sources.append_store import FILE_BYTES, AppendStore

log = logging.getLogger(__name__)

TABLE_KEY = ["series_id", "target"]
RECORD_COLUMNS = ["poll_id", "record_no", "series_id", "polled_at", "target"]
RECORD_SCHEMA = """
    poll_id bigint, record_no int, series_id bigint, polled_at timestamp, target string"""
RECORD_ORDER = ["polled_at", "poll_id", "record_no"]


def open_timing_store(spark: SparkSession, output: str) -> AppendStore:
    """Open the ``track_live_timing`` tables under ``output``, one per series and target."""
    schema = f"{RECORD_SCHEMA}, record map<string, string>"
    return AppendStore(
        spark, f"{output}/live_timing/tables", schema, TABLE_KEY, RECORD_ORDER
    )


def compact_and_report(store: AppendStore, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact a timing store and return per-table statistics with file counts before and after."""

    def count_files(alias: str) -> DataFrame:
        return store.manifest().groupBy(*TABLE_KEY).agg(F.count("*").alias(alias))

    files_before = truncate_lineage(count_files("files_before"))
    store.compact(file_bytes)
    if stale_files := store.leftovers():
        log.info(
            "%d files of earlier runs in %s can be expired.",
            len(stale_files),
            store.folder,
        )
    table_stats = (
        store.read()
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("poll_id").alias("polls"),
            F.count_distinct(record_text("record")).alias("distinct_records"),
            F.min("polled_at").alias("first_poll_at"),
            F.max("polled_at").alias("last_poll_at"),
        )
    )
    return table_stats.join(files_before, TABLE_KEY).join(
        count_files("files_after"), TABLE_KEY
    )


def compact_timing_store(
    spark: SparkSession, data_dir: str, *, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact a stopped tracker's small files. ``data_dir`` is the tracker's ``output`` folder.

    The job is safe to interrupt and rerun at any time, and the tracker can resume afterwards.
    """
    return compact_and_report(open_timing_store(spark, data_dir), file_bytes)

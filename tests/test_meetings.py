"""Tests for the meeting log's read cost per batch of polls and recovery from mid-batch failure."""

from datetime import UTC, datetime, timedelta

import pytest

from gridcast.sources import keyed_table
from gridcast.sources.keyed_table import KeyedTable
from gridcast.sources.manifest import PAGE_ROWS
from gridcast.streaming.meetings import MeetingLog
from tests.helpers import make_df, parquet_rows_scanned, values

POLL_SCHEMA = """
    series_id bigint, polled_at timestamp, poll_id bigint, meeting_key bigint,
    circuit_short_name string, session_name string"""


def polls(spark, meeting_keys):
    """Build polls from {poll_id: meeting_key}, with ten IDs per day sharing one timestamp."""
    start = datetime(2024, 5, 1, tzinfo=UTC)
    rows = [
        (poll_id, start + timedelta(days=poll_id // 10), key)
        for poll_id, key in meeting_keys.items()
    ]
    return make_df(spark, POLL_SCHEMA, "poll_id polled_at meeting_key", rows)


def assert_meeting_history(log, meeting_keys):
    poll_ids = sorted(meeting_keys)
    expected = list(zip(poll_ids, [None, *map(meeting_keys.get, poll_ids)]))
    assert values(log.history.read(), "poll_id previous_meeting_key") == expected
    assert values(log.current.read(), "poll_id meeting_key") == [
        (poll_ids[-1], meeting_keys[poll_ids[-1]])
    ]


def test_history_is_read_only_for_late_polls_from_their_day_onward(
    spark, tmp_path, monkeypatch
):
    file_listings = []
    original_listed_files = keyed_table.listed_files

    def record_listed_files(manifest):
        file_listings.append(original_listed_files(manifest))
        return file_listings[-1]

    monkeypatch.setattr(keyed_table, "listed_files", record_listed_files)
    log = MeetingLog(spark, str(tmp_path))
    batches = [{1: 1, 2: 2}, {11: 2, 13: None}, {21: 3}]
    for batch in batches:
        log.add(polls(spark, batch))
    assert file_listings == []

    log.add(polls(spark, {12: 9}))
    assert [[file.split("/")[0] for file in files] for files in file_listings] == [
        ["files-of-load-2", "files-of-load-3"]
    ]
    assert_meeting_history(log, batches[0] | batches[1] | batches[2] | {12: 9})


@pytest.mark.parametrize(
    "second", [{25: 2, 26: 1}, {3: 7, 12: 2, 25: 3}], ids=["prompt", "late"]
)
def test_retry_is_idempotent_after_failure_between_history_and_state_writes(
    spark, tmp_path, monkeypatch, second
):
    log = MeetingLog(spark, str(tmp_path))
    first = {5: 1, 15: 2}
    original_upsert = KeyedTable.upsert

    def fail_on_state_upsert(table, df):
        if table is log.current:
            raise InterruptedError
        return original_upsert(table, df)

    log.add(polls(spark, first))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_state_upsert)
        log.add(polls(spark, second))
    log.add(polls(spark, second))
    assert_meeting_history(log, first | second)


def test_late_poll_scans_few_manifest_pages_of_large_history(
    spark, tmp_path, monkeypatch
):
    """Series 1 holds a third of the history: one poll a day for 20,000 days up to the late poll."""
    rows_scanned = []
    original_listed_files = keyed_table.listed_files

    def record_rows_scanned(manifest):
        rows_scanned.append(parquet_rows_scanned(manifest))
        return original_listed_files(manifest)

    log = MeetingLog(spark, str(tmp_path))
    last_day = 19_844
    history_df = spark.range(60_000).selectExpr(
        "IF(id < 20000, 1, id) AS series_id",
        f"{last_day} - id % 20000 AS day",
        "timestamp_seconds(day * 86400) AS polled_at",
        "id + 5 AS poll_id",
        "2L AS meeting_key",
        "2L AS previous_meeting_key",
        "'' AS circuit_short_name",
        "'' AS session_name",
    )
    log.history.upsert(history_df)
    log.current.upsert(history_df.filter(f"series_id > 1 OR day = {last_day}"))
    late_poll_df = polls(spark, {4: 9})
    assert (
        0
        < parquet_rows_scanned(log.current.rows_for(late_poll_df, ["series_id"]))
        <= PAGE_ROWS
    )

    monkeypatch.setattr(keyed_table, "listed_files", record_rows_scanned)
    log.add(late_poll_df)
    assert len(rows_scanned) == 1 and 0 < rows_scanned[0] <= 2 * PAGE_ROWS
    updated_history_df = log.history.read().filter("poll_id < 7")
    assert values(updated_history_df, "poll_id previous_meeting_key") == [
        (4, 2),
        (5, 9),
        (6, 2),
    ]

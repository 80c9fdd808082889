"""Tests that streaming results match batch results, regardless of arrival order or restarts.

The polls defined in these tests are synthetic, and some payloads are deliberately malformed.
"""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from gridcast.feature_sets import FORECAST_FEATURES
from gridcast.ml.store import ModelStore
from gridcast.streaming import feed, feed_sql, learning, races, races_sql
from gridcast.streaming.runner import Schedule
from tests.helpers import (
    assert_same_rows,
    append_table_file,
    copy_tables_except,
    records,
    run_sql,
    sample,
    values,
)

ONE_FILE_PER_BATCH = Schedule(files_per_batch=1)
START = datetime(2024, 5, 5, 12, tzinfo=UTC)


def delete_last_commit(output):
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    (commits_dir,) = output.glob("*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_incrementally(spark, job, source_dir, table, tmp_path):
    """Ingest a table as three shuffled, overlapping files, simulating a crash before the last."""
    data_dir = tmp_path / "data"
    output = tmp_path / "output"
    copy_tables_except(source_dir, data_dir, table)
    rows = sample(source_dir, table)
    first_idx, second_idx, third_idx = np.array_split(
        np.random.default_rng(3).permutation(len(rows)), 3
    )
    append_table_file(data_dir, table, rows.take(first_idx))
    append_table_file(data_dir, table, rows.take(second_idx))
    job(spark, data_dir, schedule=ONE_FILE_PER_BATCH, output=output)
    delete_last_commit(output)
    append_table_file(data_dir, table, rows.take(np.r_[third_idx, first_idx[::3]]))
    return job(spark, data_dir, schedule=ONE_FILE_PER_BATCH, output=output)


SQL_PARITY_CASES = [
    (feed.track_live_timing, "timing_polls", feed_sql.TRACK_LIVE_TIMING),
    (feed.stream_poll_outcomes, "timing_polls", feed_sql.STREAM_POLL_OUTCOMES),
    (feed.stream_live_sessions, "timing_polls", feed_sql.STREAM_LIVE_SESSIONS),
    (feed.stream_field_census, "timing_polls", feed_sql.STREAM_FIELD_CENSUS),
    (feed.stream_timing_dedup, "timing_polls", feed_sql.STREAM_TIMING_DEDUP),
    (feed.stream_live_pace, "timing_polls", feed_sql.STREAM_LIVE_PACE),
    (feed.stream_meeting_changes, "timing_polls", feed_sql.STREAM_MEETING_CHANGES),
    (races.stream_lap_summary, "laps", races_sql.STREAM_LAP_SUMMARY),
    (races.stream_race_evaluation, "race_results", races_sql.STREAM_RACE_EVALUATION),
]


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    SQL_PARITY_CASES,
    ids=[case[0].__name__ for case in SQL_PARITY_CASES],
)
def test_restarted_stream_matches_reference_sql(
    spark, tiny_dir, tmp_path, job, table, statement
):
    result_df = run_incrementally(spark, job, tiny_dir, table, tmp_path)
    assert_same_rows(result_df, run_sql(tiny_dir, statement))


def test_incremental_scores_match_single_run_without_retraining(
    spark, tiny_dir, tmp_path, quick_passes
):
    data_dir = tmp_path / "data"
    output = tmp_path / "output"
    copy_tables_except(tiny_dir, data_dir, "quali_results")
    rows = sample(tiny_dir, "quali_results")
    is_late = (rows["season"].to_numpy() == 2025) & (
        np.random.default_rng(3).random(len(rows)) < 0.5
    )
    for mask in (~is_late, is_late):
        append_table_file(data_dir, "quali_results", rows.filter(mask))
        streamed_df = races.stream_score_qualifying(spark, data_dir, output=output)
    assert_same_rows(streamed_df, races.stream_score_qualifying(spark, tiny_dir))
    assert ModelStore(spark, f"{output}/live_predictions/models").latest_version() == 1


def test_streamed_scores_outperform_mean_baseline(spark, awkward_dir, quick_passes):
    mae_ratio_sql = """
        SELECT avg(abs(predicted_finish - finish_position)) / avg(abs(mean - finish_position)) AS r
        FROM scored JOIN (
            SELECT *, avg(finish_position) OVER () AS mean
            FROM (SELECT DISTINCT * FROM race_results)
        ) USING (series_id, season, round_no, driver)"""
    scored = races.stream_score_qualifying(spark, awkward_dir).toArrow()
    assert run_sql(awkward_dir, mae_ratio_sql, scored=scored)["r"][0].as_py() < 0.9


def test_results_arriving_after_model_update_are_reported_as_late(
    spark, tmp_path, quick_passes
):
    data_dir = tmp_path / "data"
    features = dict.fromkeys(FORECAST_FEATURES, 1.0)
    append_table_file(data_dir, "race_calendar", records("event_name", [("Cup",)]))
    append_table_file(data_dir, "update_ledger", [])
    for table in ("forecasts", "quali_results"):
        append_table_file(data_dir, table, records("driver", zip("ABC"), **features))
    for batch in ([("A", 1), ("B", 2)], [("C", 3)]):
        append_table_file(
            data_dir, "race_results", records("driver finish_position", batch)
        )
        updates_df = learning.stream_model_updates(
            spark, data_dir, wait_hours=0, output=tmp_path
        )
    assert values(updates_df, "model_type train_rows late_rows") == [
        ("net", 2, 1),
        ("tree", 2, 1),
    ]


def make_poll(poll_id, payload="[]", meeting=1, status="ongoing"):
    session = {
        "session_name": "Race (wet)",
        "year": 2024,
        "meeting_key": meeting,
        "status": status,
    }
    return {
        "poll_id": poll_id,
        "series_id": 1,
        "polled_at": START + timedelta(minutes=25 * poll_id),
        "sessions": [session],
        "payload": payload,
    }


def test_late_polls_add_and_retract_meeting_changes(spark, tmp_path):
    def process_polls(*polls):
        append_table_file(tmp_path / "data", "timing_polls", list(polls))
        changes_df = feed.stream_meeting_changes(
            spark, tmp_path / "data", output=tmp_path
        )
        return values(changes_df, "poll_id previous_meeting_key meeting_key")

    assert process_polls(
        make_poll(1, status="upcoming"), make_poll(2, status="Ongoing")
    ) == [(2, None, 1)]
    assert process_polls(make_poll(3), make_poll(5, meeting=2), make_poll(7)) == [
        (2, None, 1),
        (5, 1, 2),
        (7, 2, 1),
    ]
    assert process_polls(make_poll(4, meeting=2), make_poll(6, meeting=None)) == [
        (2, None, 1),
        (4, 1, 2),
        (6, 2, None),
        (7, None, 1),
    ]


def test_invalid_polls_are_reported_without_failing_stream(spark, tmp_path):
    invalid_payloads = [
        None,
        "",
        '[{"a":1}',
        '{"a":1}',
        '[{"a":1},null]',
        '[{"a":1},2]',
        '[{"a":1}]]',
    ]
    invalid_payloads += ['[{"a":1}],"b":2']
    valid_payload = (
        '[{"b": true, "a1": 1, "a": "x", "a": "\\u00e9", "B": 7, "c": null}, {}]'
    )
    polls = [
        make_poll(poll_id, payload) for poll_id, payload in enumerate(invalid_payloads)
    ]
    polls += [
        make_poll(10, valid_payload),
        make_poll(11, valid_payload, status="ongoing "),
        make_poll(12, valid_payload, status=None),
    ]
    polls += [
        {**make_poll(13 + n, valid_payload), "sessions": sessions}
        for n, sessions in enumerate([[], [None]])
    ]
    append_table_file(tmp_path / "data", "timing_polls", polls)

    saved_df = feed.track_live_timing(spark, tmp_path / "data", output=tmp_path)
    assert values(saved_df, "poll_id record_no target record_text") == [
        (10, 1, "None_Racewet_2024", "B=7;a=é;a1=1;b=true"),
        (10, 2, "None_Racewet_2024", ""),
    ]
    error_rows = values(
        spark.read.parquet(f"{tmp_path}/live_timing/faults"), "poll_id outcome"
    )
    expected = ["bad_payload"] * len(invalid_payloads) + [
        "no_status",
        "no_session",
        "no_session",
    ]
    assert [outcome for _, outcome in error_rows] == expected


def test_stale_record_does_not_overwrite_correction(spark, tmp_path):
    correction = '[{"driver_number": "7", "lap_number": 1, "lap_ms": null}]'
    original = """[
        {"driver_number": 7, "lap_number": 1, "lap_ms": 80000, "pit_in": true},
        {"driver_number": 7, "lap_number": 2, "lap_ms": 85000},
        {"driver_number": 7, "lap_number": 2, "lap_ms": 90000},
        {"driver_number": 7, "lap_number": 3, "lap_ms": "9000", "pit_in": "true"},
        {"driver_number": 7, "lap_number": "4"}, {"driver_number": 7, "lap_number": 5.0},
        {"driver_number": 7, "lap_number": "out"}]"""
    for poll in (make_poll(2, correction), make_poll(1, original)):
        append_table_file(
            tmp_path / "data",
            "timing_polls",
            [{**poll, "sessions": [{"status": "ongoing"}]}],
        )
        pace_df = feed.stream_live_pace(spark, tmp_path / "data", output=tmp_path)
    assert values(pace_df, "meeting_key lap_count best_lap_s pit_stops") == [
        (None, 3, 90, 0)
    ]


@pytest.mark.parametrize("job", [feed.track_live_timing, feed.stream_live_pace])
def test_feed_without_live_session_returns_empty_result(spark, tmp_path, job):
    append_table_file(tmp_path, "timing_polls", [make_poll(1, status="finished")])
    assert job(spark, tmp_path).isEmpty()


def test_continuous_stream_processes_new_polls_until_stopped(spark, tmp_path):
    data_dir = tmp_path / "data"
    schedule = Schedule(continuous=True, interval_seconds=1)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "poll_outcomes" / "checkpoint" / "commits" / f"{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    append_table_file(data_dir, "timing_polls", [make_poll(1)])
    with ThreadPoolExecutor(1) as pool:
        job = feed.stream_poll_outcomes
        future = pool.submit(job, spark, data_dir, schedule=schedule, output=tmp_path)
        try:
            wait_for_batch(0)
            append_table_file(data_dir, "timing_polls", [make_poll(2, "[{}]")])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(future.result(), "poll_id outcome") == [(1, "no_data"), (2, "saved")]

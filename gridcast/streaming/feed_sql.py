"""DuckDB SQL queries that reproduce the final results of :mod:`gridcast.streaming.feed`."""

_SESSION_KEY = "series_id, meeting_key, session_name"

_POLLS = """(
    SELECT * EXCLUDE (items),
        lower(status) = 'ongoing' AS live,
        regexp_replace(
            concat_ws('_', coalesce(circuit_short_name, 'None'), coalesce(session_name, 'None'),
                coalesce(session_year::VARCHAR, 'None')),
            '[^A-Za-z0-9_-]', '', 'g') AS target,
        CASE WHEN len(list_filter(items, lambda item: json_type(item) <> 'OBJECT')) = 0
            THEN items END AS records
    FROM (
        SELECT poll_id, series_id, polled_at, sessions[1] IS NOT NULL AS has_session,
            sessions[1].circuit_short_name AS circuit_short_name,
            sessions[1].session_name AS session_name, sessions[1].year AS session_year,
            sessions[1].meeting_key AS meeting_key, sessions[1].status AS status,
            CASE WHEN json_valid(payload) THEN
                CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END
            END AS items
        FROM (SELECT DISTINCT * FROM timing_polls)))"""

LIVE_RECORDS = f"""(
    SELECT *,
        coalesce(array_to_string(list_transform(
            list_sort(list_filter(map_keys(record), lambda name: record[name] IS NOT NULL)),
            lambda name: name || '=' || record[name]), ';'), '') AS record_text
    FROM (
        SELECT poll_id, polled_at, target, {_SESSION_KEY},
            generate_subscripts(records, 1)::INT AS record_no,
            unnest(records) AS written,
            json_transform(unnest(records), '"MAP(VARCHAR, VARCHAR)"') AS record
        FROM {_POLLS} WHERE live))"""

TRACK_LIVE_TIMING = f"""
SELECT poll_id, record_no, series_id, polled_at, target, record_text FROM {LIVE_RECORDS}
"""

STREAM_POLL_OUTCOMES = f"""
SELECT poll_id, series_id, circuit_short_name, session_name, session_year, meeting_key, status,
    CASE WHEN NOT has_session THEN 'no_session'
        WHEN status IS NULL THEN 'no_status'
        WHEN NOT live THEN 'waiting'
        WHEN polls.records IS NULL THEN 'bad_payload'
        WHEN len(polls.records) = 0 THEN 'no_data'
        ELSE 'saved' END AS outcome,
    CASE WHEN outcome = 'saved' THEN len(polls.records) ELSE 0 END::INT AS records
FROM {_POLLS} polls
"""

STREAM_LIVE_SESSIONS = f"""
SELECT {_SESSION_KEY}, min(polled_at) AS first_poll_at, max(polled_at) AS last_poll_at,
    count(*) AS live_polls, count(*) FILTER (len(records) > 0) AS polls_with_data,
    coalesce(sum(len(records)), 0)::BIGINT AS records
FROM {_POLLS} WHERE live GROUP BY {_SESSION_KEY}
"""

STREAM_FIELD_CENSUS = f"""
SELECT series_id, target, field_name, count(*) AS records,
    count(*) FILTER (record[field_name] IS NULL) AS null_values,
    min(polled_at) AS first_seen_at, max(polled_at) AS last_seen_at
FROM (SELECT *, unnest(map_keys(record)) AS field_name FROM {LIVE_RECORDS})
GROUP BY ALL
"""

STREAM_TIMING_DEDUP = f"""
SELECT {_SESSION_KEY}, record_text, min(polled_at) AS first_seen_at FROM {LIVE_RECORDS} GROUP BY ALL
"""


def _build_cast_sql(field: str, sql_type: str) -> str:
    """Build SQL that casts a field to BIGINT or BOOLEAN, giving NULL if its JSON type differs."""
    return f"""CASE WHEN json_type(written, '{field}') LIKE '%{sql_type}'
        THEN try_cast(record['{field}'] AS {sql_type}) END AS {field}"""


LAP_REPORTS = f"""(
    SELECT *, record['driver_number'] AS driver_number, {_build_cast_sql("lap_number", "BIGINT")},
        {_build_cast_sql("lap_ms", "BIGINT")}, {_build_cast_sql("pit_in", "BOOLEAN")}
    FROM {LIVE_RECORDS} WHERE driver_number IS NOT NULL AND lap_number IS NOT NULL)"""

STREAM_LIVE_PACE = f"""
WITH latest AS (
    SELECT * FROM {LAP_REPORTS}
    QUALIFY row_number() OVER (
        PARTITION BY {_SESSION_KEY}, driver_number, lap_number
        ORDER BY polled_at DESC, poll_id DESC, record_no DESC) = 1)
SELECT {_SESSION_KEY}, driver_number, count(*) AS lap_count, avg(lap_ms) / 1000 AS avg_lap_s,
    min(lap_ms) / 1000 AS best_lap_s, count(*) FILTER (pit_in) AS pit_stops
FROM latest GROUP BY ALL
"""

STREAM_MEETING_CHANGES = f"""
SELECT poll_id, series_id, polled_at, meeting_key,
    lag(meeting_key) OVER (PARTITION BY series_id ORDER BY polled_at, poll_id)
        AS previous_meeting_key,
    circuit_short_name, session_name
FROM {_POLLS} WHERE live
QUALIFY meeting_key IS DISTINCT FROM previous_meeting_key
"""

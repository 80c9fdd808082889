"""Reference SQL for the request statuses returned by :mod:`gridcast.plans.dispatch`."""

from gridcast.plans.common_sql import CALENDAR, RACE_KEY

DISPATCH_REQUESTS = f"""
WITH calls AS (
    SELECT request_id, series_id, run_mode, round_no,
        coalesce(nullif(event_text, ''), event_name) AS name,
        season || '_predicted_' || replace(name, ' ', '_') || '.csv' AS prediction_file,
        season || '_' || replace(name, ' ', '_') || '_results.csv' AS result_file
    FROM race_requests LEFT JOIN {CALENDAR} USING ({RACE_KEY}) WHERE run_mode <> 'export')
SELECT request_id, name AS event_name, prediction_file, result_file,
    CASE WHEN run_mode NOT IN ('predict', 'evaluate', 'update') THEN 'bad_mode'
        WHEN round_no IS NULL THEN 'no_round'
        WHEN name IS NULL THEN 'unknown_round'
        WHEN run_mode <> 'predict' AND 2 > (
            SELECT count(*) FROM race_files WHERE race_files.series_id = calls.series_id AND (
                folder = 'predictions/csv' AND file_name = prediction_file
                OR folder = 'actual_results' AND file_name = result_file)) THEN 'missing_file'
        ELSE 'ready' END AS status
FROM calls
"""

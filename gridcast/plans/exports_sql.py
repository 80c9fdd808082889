"""Reference SQL for :mod:`gridcast.plans.exports`."""

from gridcast.plans.common_sql import (
    CALENDAR,
    ENTRANT_KEY,
    QUALIFYING,
    RACE_KEY,
    RESULTS,
    finite_or_null,
)
from gridcast.plans.features_sql import entrants
from gridcast.plans.lookups_sql import EXPAND_ROUND_REQUESTS

EXPORT_RESULTS = f"""
WITH wanted AS (
    SELECT * FROM ({EXPAND_ROUND_REQUESTS})
    WHERE request_id IN (SELECT request_id FROM race_requests WHERE run_mode = 'export'))
SELECT {ENTRANT_KEY}, season || '_' || replace(event_name, ' ', '_') || '_results.csv' AS file_name,
    row_number() OVER (PARTITION BY {RACE_KEY} ORDER BY finish_position NULLS LAST, driver)::INT
        AS line_no,
    driver_number, team_name, finish_position, grid, {finite_or_null("points")} AS points
FROM {RESULTS} JOIN {CALENDAR} USING ({RACE_KEY}) SEMI JOIN wanted USING ({RACE_KEY})
"""

EXPORT_QUALI_SHEETS = f"""
SELECT {ENTRANT_KEY}, event_name,
    strftime(make_timestamp(epoch_us(starts_at)), '%Y-%m-%d %H:%M:%S') AS race_start,
    season || '_R' || round_no || '_' || replace(event_name, ' ', '_') AS sheet_name,
    grid_position, q1_ms / 1000 AS q1_s, q2_ms / 1000 AS q2_s, q3_ms / 1000 AS q3_s,
    least(q1_ms, q2_ms, q3_ms) / 1000 AS best_quali_s
FROM {QUALIFYING} LEFT JOIN {CALENDAR} USING ({RACE_KEY})
"""

BACKFILL_SEASON_FEATURES = f"""
SELECT * EXCLUDE (event_name, overtaking_tier) FROM {entrants(CALENDAR)}
WHERE season = 2023 AND round_no >= 1
"""

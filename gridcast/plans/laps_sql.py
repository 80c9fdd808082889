"""SQL equivalents of the plans in :mod:`gridcast.plans.laps`."""

from gridcast.plans.common_sql import (
    CALENDAR,
    LAPS,
    RACE_KEY,
    normalize_driver,
    quali_summary_sql,
    race_summary_sql,
)
from gridcast.plans.lookups_sql import EVENT_CIRCUIT_ATTRIBUTES
from gridcast.streaming.feed_sql import LAP_REPORTS

INGEST_LAPS = f"""
SELECT {RACE_KEY}, session_type, driver_number, lap_number, driver, event_name,
    lap_ms / 1000 AS lap_s, stint, (pit_in_ms IS NOT NULL)::INT AS pit_flag
FROM {LAPS} LEFT JOIN {CALENDAR} USING ({RACE_KEY})
WHERE session_type IN ('R', 'Q')
"""

RACE_LAP_SUMMARY = f"SELECT * EXCLUDE (total_ms) FROM {race_summary_sql('driver')}"

QUALI_GRID = f"SELECT * FROM {quali_summary_sql('driver')}"

QUALI_LAP_RANKS = f"""
SELECT *,
    CASE WHEN best_lap_s IS NOT NULL THEN row_number() OVER (
        PARTITION BY {RACE_KEY} ORDER BY best_lap_s NULLS LAST, driver_number, lap_number)
    END AS lap_rank
FROM (
    SELECT {RACE_KEY}, driver_number, lap_number, lap_ms / 1000 AS lap_s,
        min(lap_ms) OVER (PARTITION BY {RACE_KEY}, driver_number) / 1000 AS best_lap_s
    FROM {LAPS} WHERE session_type = 'Q')
"""

RACE_DATA_READINESS = f"""
WITH qualified AS (SELECT DISTINCT {RACE_KEY}, driver FROM quali_results),
raced AS (SELECT DISTINCT {RACE_KEY}, driver FROM laps WHERE session_type = 'R'),
classified AS (SELECT DISTINCT {RACE_KEY}, driver FROM race_results),
entered AS (SELECT * FROM qualified INTERSECT SELECT * FROM raced),
counted AS (
    SELECT {RACE_KEY},
        count(*) FILTER (source = 'calendar') AS listings,
        count(*) FILTER (source = 'qualified') AS quali_drivers,
        count(*) FILTER (source = 'raced') AS lap_drivers,
        count(*) FILTER (source = 'classified') AS result_drivers,
        count(*) FILTER (source = 'entered') AS entrants,
        count(*) FILTER (source = 'missing') AS missing_results
    FROM (
        SELECT {RACE_KEY}, 'calendar' AS source FROM race_calendar
        UNION ALL SELECT {RACE_KEY}, 'laps' FROM laps
        UNION ALL SELECT {RACE_KEY}, 'qualified' FROM qualified
        UNION ALL SELECT {RACE_KEY}, 'raced' FROM raced
        UNION ALL SELECT {RACE_KEY}, 'classified' FROM classified
        UNION ALL SELECT {RACE_KEY}, 'entered' FROM entered
        UNION ALL SELECT {RACE_KEY}, 'missing'
            FROM (SELECT * FROM entered EXCEPT SELECT * FROM classified))
    GROUP BY ALL)
SELECT * EXCLUDE (listings),
    CASE WHEN listings = 0 THEN 'not_in_calendar'
        WHEN quali_drivers = 0 THEN 'no_qualifying'
        WHEN lap_drivers = 0 THEN 'no_race_laps'
        WHEN result_drivers = 0 THEN 'no_results'
        WHEN entrants = 0 THEN 'no_entrants'
        WHEN missing_results > 0 THEN 'driver_without_result'
        ELSE 'ready' END AS status
FROM counted
"""

TYRE_STINT_SUMMARY = f"""
WITH raced AS (SELECT * FROM {LAPS} WHERE session_type = 'R'),
out_laps AS (
    SELECT {RACE_KEY}, driver_number, lap_number + 1 AS lap_number, true AS leaves_pits
    FROM raced WHERE pit_in_ms IS NOT NULL),
flying AS (
    SELECT *, CASE WHEN lap_number > 1 AND pit_in_ms IS NULL AND leaves_pits IS NULL
        THEN lap_ms END AS flying_ms
    FROM raced LEFT JOIN out_laps USING ({RACE_KEY}, driver_number, lap_number)),
racing AS (
    SELECT *, CASE WHEN 100 * flying_ms <= 115 * min(flying_ms) OVER own_stint
        THEN flying_ms / 1000 END AS lap_s
    FROM flying WINDOW own_stint AS (PARTITION BY {RACE_KEY}, driver_number, stint))
SELECT {RACE_KEY}, driver_number, stint,
    arg_min(nullif({normalize_driver("compound")}, 'NAN'), lap_number) AS compound,
    min(lap_number) AS first_lap, count(*) AS lap_count, avg(lap_s) AS avg_lap_s,
    nullif(regr_slope(lap_s, tyre_life), 'NaN'::DOUBLE) AS wear_s_per_lap
FROM racing WHERE stint IS NOT NULL
GROUP BY {RACE_KEY}, driver_number, stint
"""

MEASURED_OVERTAKING = f"""
WITH on_track AS (
    SELECT * FROM {LAPS}
    WHERE session_type = 'R' AND track_position IS NOT NULL AND pit_in_ms IS NULL),
previous AS (
    SELECT {RACE_KEY}, driver_number, lap_number + 1 AS lap_number, track_position AS earlier
    FROM on_track),
compared AS (
    SELECT {RACE_KEY},
        rank() OVER (PARTITION BY {RACE_KEY}, lap_number ORDER BY earlier)
        - rank() OVER (PARTITION BY {RACE_KEY}, lap_number ORDER BY track_position) AS gained
    FROM on_track JOIN previous USING ({RACE_KEY}, driver_number, lap_number))
SELECT series_id, event_name, overtaking_tier, overtaking_difficulty,
    count(DISTINCT (season, round_no)) AS races, count(*) AS compared_laps,
    100 * avg(greatest(gained, 0)) AS gains_per_100_laps
FROM compared
JOIN {CALENDAR} USING ({RACE_KEY})
JOIN ({EVENT_CIRCUIT_ATTRIBUTES}) USING ({RACE_KEY})
GROUP BY series_id, event_name, overtaking_tier, overtaking_difficulty
"""

RECONCILE_LIVE_LAPS = f"""
WITH placed AS (
    SELECT poll_id, season, round_no
    FROM timing_polls JOIN race_calendar USING (series_id)
    WHERE sessions[1].session_name = 'Race'
        AND starts_with(event_name, sessions[1].circuit_short_name)
        AND polled_at BETWEEN starts_at AND starts_at + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY starts_at DESC, round_no, season) = 1),
live AS (
    SELECT {RACE_KEY}, driver_number, lap_number, lap_ms AS live_ms, pit_in, true AS is_live
    FROM {LAP_REPORTS} JOIN placed USING (poll_id)
    QUALIFY row_number() OVER (
        PARTITION BY {RACE_KEY}, driver_number, lap_number
        ORDER BY polled_at DESC, poll_id DESC, record_no DESC) = 1),
landed AS (SELECT * FROM {LAPS} SEMI JOIN live USING ({RACE_KEY}) WHERE session_type = 'R')
SELECT {RACE_KEY}, driver_number,
    count(*) FILTER (is_live AND session_type IS NOT NULL) AS shared_laps,
    count(*) FILTER (session_type IS NULL) AS live_only,
    count(*) FILTER (is_live IS NULL) AS landed_only,
    avg(abs(live_ms - lap_ms)) AS mean_gap_ms,
    count(session_type) FILTER (pit_in <> (pit_in_ms IS NOT NULL)) AS pit_conflicts
FROM live FULL JOIN landed USING ({RACE_KEY}, driver_number, lap_number)
GROUP BY ALL
"""

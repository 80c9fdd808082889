"""SQL equivalents of the plans in :mod:`gridcast.plans.lookups`."""

from gridcast.plans.common_sql import (
    CALENDAR,
    ENTRANT_KEY,
    QUALIFYING,
    RACE_KEY,
    WHITESPACE_CHARS,
)

FLATTEN_STANDINGS = r"""
WITH lists AS (
    SELECT doc_id, series_id, season, json_extract(
        CASE WHEN json_valid(body) THEN body END,
        '$.MRData.StandingsTable.StandingsLists[0].DriverStandings[*]') AS entries
    FROM standings_docs),
fields AS (
    SELECT doc_id, series_id, season, entry_no,
        entry ->> '$.Driver.driverId' AS driver_id, entry ->> '$.Driver.code' AS code,
        entry ->> '$.points' AS written, entry ->> '$.Constructors[0].name' AS team_name
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no
        FROM lists))
SELECT doc_id, entry_no, series_id, season, coalesce(code, upper(driver_id[:3])) AS driver,
    try_cast(written AS DOUBLE) AS points, team_name
FROM fields
QUALIFY bool_and(
    driver_id IS NOT NULL AND team_name IS NOT NULL
    AND coalesce(regexp_full_match(written, '[+-]?[0-9]+(\.[0-9]+)?'), false)
) OVER (PARTITION BY doc_id ORDER BY entry_no)
"""

_ENTRIES = f"""(
    SELECT entries.*, fetched_at
    FROM ({FLATTEN_STANDINGS}) entries JOIN standings_docs USING (doc_id))"""

_LATEST_ENTRIES = f"""(
    SELECT * FROM {_ENTRIES}
    QUALIFY rank() OVER (
        PARTITION BY series_id, season ORDER BY fetched_at DESC, doc_id DESC) = 1)"""

CONSTRUCTOR_TOTALS = f"""
SELECT series_id, season, team_name, doc_id, count(*) AS drivers, sum(points) AS points
FROM {_LATEST_ENTRIES} GROUP BY ALL
"""


def build_season_points_sql(drivers: str) -> str:
    """Build a query for each driver's season points and the season's mean constructor total."""
    return f"""
        WITH entries AS {_LATEST_ENTRIES}
        SELECT {ENTRANT_KEY}, coalesce(own, 0) AS driver_points, coalesce(mean, 0) AS constructor_points
        FROM {drivers}
        LEFT JOIN (
            SELECT series_id, season, driver, arg_max(points, entry_no) AS own
            FROM entries GROUP BY ALL) USING (series_id, season, driver)
        LEFT JOIN (
            SELECT series_id, season, sum(points) / count(DISTINCT team_name) AS mean
            FROM entries GROUP BY ALL) USING (series_id, season)"""


STANDINGS_FEATURES = build_season_points_sql(QUALIFYING)

STANDINGS_AS_OF_RACE = f"""
WITH entries AS {_ENTRIES},
known AS (
    SELECT {RACE_KEY}, doc_id FROM race_calendar JOIN entries USING (series_id, season)
    WHERE fetched_at < starts_at
    QUALIFY row_number() OVER (PARTITION BY {RACE_KEY} ORDER BY fetched_at DESC, doc_id DESC) = 1)
SELECT {ENTRANT_KEY}, doc_id, coalesce(own, 0) AS driver_points
FROM {QUALIFYING}
LEFT JOIN known USING ({RACE_KEY})
LEFT JOIN (SELECT doc_id, driver, arg_max(points, entry_no) AS own FROM entries GROUP BY ALL)
    USING (doc_id, driver)
"""

EVENT_CIRCUIT_ATTRIBUTES = f"""
WITH races AS (
    SELECT {RACE_KEY}, regexp_extract(event_name, '[^{WHITESPACE_CHARS}]+') AS first_word,
        (SELECT min(priority) FROM circuits
         WHERE contains(lower(event_name), lower(circuit_key))) AS hit,
        (SELECT min(priority) FROM circuits WHERE is_default) AS fallback
    FROM {CALENDAR})
SELECT {RACE_KEY}, circuit_key, hit IS NOT NULL AS circuit_matched, length_km, corners,
    overtaking_difficulty, first_word, coalesce(tiers.overtaking_tier, 3) AS overtaking_tier,
    tiers.overtaking_tier IS NOT NULL AS tier_matched
FROM races
LEFT JOIN circuits ON priority = coalesce(hit, fallback)
LEFT JOIN overtaking_tiers tiers USING (first_word)
"""

RESOLVE_EVENT_BY_ROUND = f"""
SELECT request_id, named.event_name,
    (SELECT min(round_no) FROM race_calendar earlier
     WHERE earlier.series_id = named.series_id AND earlier.season = named.season - 1
        AND earlier.event_name = named.event_name) AS previous_round
FROM race_requests LEFT JOIN {CALENDAR} named USING ({RACE_KEY})
WHERE round_no IS NOT NULL
"""

RESOLVE_EVENT_BY_NAME = f"""
SELECT request_id, count(event_name) AS matches, min(named.round_no) AS round_no,
    arg_min(event_name, named.round_no) AS event_name
FROM race_requests typed
LEFT JOIN {CALENDAR} named ON named.series_id = typed.series_id AND named.season = typed.season
    AND contains(lower(event_name), lower(event_text))
WHERE event_text <> '' GROUP BY request_id
"""

EXPAND_ROUND_REQUESTS = f"""
WITH tokens AS (
    SELECT request_id, series_id, season,
        unnest(regexp_extract_all(round_spec, '[^{WHITESPACE_CHARS}]+')) AS token
    FROM race_requests),
valid AS (
    SELECT *, string_split(token, '-') AS bounds FROM tokens
    QUALIFY bool_and(regexp_full_match(token, '[0-9]{{1,6}}(-[0-9]{{1,6}})?'))
        OVER (PARTITION BY request_id)),
named AS (
    SELECT DISTINCT request_id, series_id, season,
        unnest(generate_series(bounds[1]::INT, bounds[-1]::INT))::INT AS round_no
    FROM valid)
SELECT request_id, round_no, series_id, season, found IS NOT NULL AS has_results
FROM named LEFT JOIN (SELECT DISTINCT {RACE_KEY}, true AS found FROM race_results) USING ({RACE_KEY})
"""

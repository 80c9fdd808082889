"""Reference SQL for :mod:`gridcast.plans.features`."""

from gridcast.plans.common_sql import (
    CALENDAR,
    EDITIONS,
    ENTRANT_KEY,
    QUALIFYING,
    RACE_KEY,
    RESULTS,
    quali_summary_sql,
    race_summary_sql,
)
from gridcast.plans.lookups_sql import EVENT_CIRCUIT_ATTRIBUTES, build_season_points_sql

_DRIVER_EVENT_KEY = "series_id, event_name, driver"
_HISTORY_COLUMNS = ["hist_lap_s", "hist_pit_stops", "hist_stints"]
_BEST_SEGMENT = "least(q1_ms, q2_ms, q3_ms) / 1000"


def _impute_history_sql(partition_by: str, fallback: str) -> str:
    return ", ".join(
        f"coalesce({name}, avg({name}) OVER (PARTITION BY {partition_by}), {fallback}) AS {name}"
        for name in _HISTORY_COLUMNS
    )


def entrants(races: str) -> str:
    """Build a subquery for race entrants, excluding races where any entrant lacks a result."""
    return f"""(
        SELECT {ENTRANT_KEY}, event_name, grid_position, {_BEST_SEGMENT} AS best_quali_s, avg_lap_s,
            pit_stops, max_stint AS stints, overtaking_tier, finish_position
        FROM {races}
        JOIN {QUALIFYING} USING ({RACE_KEY})
        JOIN {race_summary_sql("driver")} USING ({ENTRANT_KEY})
        JOIN ({EVENT_CIRCUIT_ATTRIBUTES}) USING ({RACE_KEY})
        LEFT JOIN {RESULTS} result USING ({ENTRANT_KEY})
        QUALIFY bool_and(result.driver_number IS NOT NULL) OVER (PARTITION BY {RACE_KEY}))"""


_EDITION_ENTRANTS = (
    f"(SELECT * FROM {entrants(EDITIONS)} WHERE season BETWEEN 2021 AND 2024)"
)

PRIOR_SEASON_FEATURES = f"""
WITH history AS (
    SELECT series_id, season + 1 AS season, event_name, driver_number, avg_lap_s, pit_stops,
        mean_stint
    FROM {EDITIONS} JOIN {race_summary_sql("driver_number")} USING ({RACE_KEY})),
filled AS (
    SELECT {RACE_KEY}, driver_number, best_lap_s AS quali_lap_s, pit_stops IS NOT NULL AS has_history,
        coalesce(grid_rank, avg(grid_rank) OVER (PARTITION BY {RACE_KEY})) AS grid_rank,
        coalesce(avg_lap_s, avg(avg_lap_s) OVER (PARTITION BY {RACE_KEY})) AS hist_lap_s,
        coalesce(pit_stops, 1)::DOUBLE AS hist_pit_stops, coalesce(mean_stint, 1) AS hist_stints
    FROM {quali_summary_sql("driver_number")}
    JOIN {CALENDAR} USING ({RACE_KEY})
    LEFT JOIN history USING (series_id, season, event_name, driver_number))
SELECT *,
    CASE WHEN hist_lap_s IS NOT NULL THEN grid_rank / 2 + row_number() OVER (
        PARTITION BY {RACE_KEY} ORDER BY round(hist_lap_s, 9), driver_number) END AS proxy_label
FROM filled
"""

WEIGHTED_HISTORY = f"""
SELECT {_DRIVER_EVENT_KEY}, count(*) AS seasons,
    coalesce(sum(weight * avg_lap_s), 0) AS hist_lap_s,
    coalesce(sum(weight * pit_stops), 0) AS hist_pit_stops,
    coalesce(sum(weight * mean_stint), 0) AS hist_stints,
    sum(weight * avg_lap_s) / sum(weight) FILTER (avg_lap_s IS NOT NULL) AS normalized_lap_s
FROM {EDITIONS}
JOIN {race_summary_sql("driver")} USING ({RACE_KEY})
JOIN (VALUES (2022, 0.6::DOUBLE), (2023, 0.3), (2024, 0.1)) weights (season, weight) USING (season)
GROUP BY ALL
"""

HYBRID_FEATURES = f"""
WITH drivers AS (
    SELECT * FROM {quali_summary_sql("driver")} JOIN {CALENDAR} USING ({RACE_KEY}) WHERE season = 2025),
filled AS (
    SELECT {ENTRANT_KEY}, grid_rank, {_impute_history_sql(RACE_KEY, "0")}, driver_points, constructor_points,
        length_km, corners, overtaking_difficulty
    FROM drivers
    JOIN ({build_season_points_sql("drivers")}) USING ({ENTRANT_KEY})
    JOIN ({EVENT_CIRCUIT_ATTRIBUTES}) USING ({RACE_KEY})
    LEFT JOIN ({WEIGHTED_HISTORY}) USING ({_DRIVER_EVENT_KEY}))
SELECT *, grid_rank / 2 + row_number() OVER (
    PARTITION BY {RACE_KEY} ORDER BY round(hist_lap_s, 9), driver) AS proxy_label
FROM filled
"""

CIRCUIT_TRAINING_SETS = (
    f"SELECT * FROM {entrants(CALENDAR)} WHERE season BETWEEN 2021 AND 2024"
)

MEAN_HISTORY = f"""
SELECT {_DRIVER_EVENT_KEY}, count(*) AS editions, avg(avg_lap_s) AS hist_lap_s,
    avg(pit_stops) AS hist_pit_stops, avg(stints) AS hist_stints
FROM {_EDITION_ENTRANTS} GROUP BY ALL
"""

HISTORY_TRAINING_SETS = f"""
SELECT {ENTRANT_KEY}, event_name, grid_position, best_quali_s,
    {_impute_history_sql("series_id, event_name", "NULL")}, overtaking_tier, finish_position
FROM {_EDITION_ENTRANTS} JOIN ({MEAN_HISTORY}) USING ({_DRIVER_EVENT_KEY})
"""

UPCOMING_FEATURES = f"""
SELECT {ENTRANT_KEY}, editions IS NULL AS newcomer, coalesce(grid_position, 0) AS grid_position,
    coalesce({_BEST_SEGMENT}, 0) AS best_quali_s, {_impute_history_sql(RACE_KEY, "0")}, overtaking_tier
FROM {QUALIFYING}
JOIN {CALENDAR} USING ({RACE_KEY})
JOIN ({EVENT_CIRCUIT_ATTRIBUTES}) USING ({RACE_KEY})
LEFT JOIN ({MEAN_HISTORY}) USING ({_DRIVER_EVENT_KEY})
WHERE season = 2025
"""

EARLIER_SEASONS_HISTORY = f"""
WITH qualifiers AS (SELECT * FROM {QUALIFYING} JOIN {CALENDAR} USING ({RACE_KEY})),
races AS (SELECT * FROM {race_summary_sql("driver")} JOIN {CALENDAR} USING ({RACE_KEY}))
SELECT own.series_id, own.season, own.round_no, own.driver, count(past.season) AS past_races,
    max(past.season) AS last_season, avg(avg_lap_s) AS hist_lap_s,
    avg(pit_stops) AS hist_pit_stops, avg(max_stint) AS hist_stints
FROM qualifiers own
LEFT JOIN races past ON past.series_id = own.series_id AND past.event_name = own.event_name
    AND past.driver = own.driver AND past.season < own.season
GROUP BY ALL
"""

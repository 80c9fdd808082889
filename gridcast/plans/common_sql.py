"""Pieces of DuckDB SQL that the plain statements of several queries share.

The statements favour being obviously right over being fast. Tests compare each query with them.
"""

RACE_KEY = "series_id, season, round_no"
ENTRANT_KEY = f"{RACE_KEY}, driver"
WHITESPACE_CHARS = r"\s\v\x{85}\p{Z}"

TEN_FEATURES = [
    "grid_position",
    "hist_lap_s",
    "hist_pit_stops",
    "hist_stints",
    "driver_points",
    "constructor_points",
    "length_km",
    "corners",
    "overtaking_difficulty",
    "form_boost",
]
ALL_FINITE = " AND ".join(f"isfinite({name})" for name in TEN_FEATURES)

CALENDAR = "(SELECT DISTINCT * FROM race_calendar)"
QUALIFYING = "(SELECT DISTINCT * FROM quali_results)"
RESULTS = "(SELECT DISTINCT * FROM race_results)"
LAPS = "(SELECT DISTINCT * FROM laps)"

EDITIONS = """(
    SELECT series_id, season, event_name, min(round_no) AS round_no
    FROM race_calendar GROUP BY ALL)"""

LATEST_RUN = f"""(
    SELECT * FROM (SELECT DISTINCT * FROM forecasts)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY {RACE_KEY}))"""


def trim_whitespace(text: str) -> str:
    """The text without white space at either end."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_driver(text: str) -> str:
    """A driver as trimmed upper-case text, null if blank."""
    return f"nullif(upper({trim_whitespace(text)}), '')"


def finite_or_null(value: str) -> str:
    """The value if it is finite, else null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def min_per_driver(table: str, value: str, name: str) -> str:
    """A subquery with each cleaned driver's lowest value in a race."""
    return f"""(
        SELECT {ENTRANT_KEY}, min(value) AS {name}
        FROM (SELECT {RACE_KEY}, {normalize_driver("driver")} AS driver, {value} AS value FROM {table})
        WHERE driver IS NOT NULL GROUP BY ALL)"""


def race_metrics_sql(matched: str, race: str = RACE_KEY) -> str:
    """A subquery with the measures of each race of matched drivers."""
    picks = ", ".join(
        f"""100 * count(*) FILTER (predicted <= {k} AND actual <= {k}) / least({k}, count(*))
            AS {name}"""
        for name, k in {"winner_pct": 1, "top3_pct": 3, "top10_pct": 10}.items()
    )
    return f"""(
        SELECT {race}, count(*) AS matched, avg(abs(score - finish_position)) AS mae,
            100 * (1 - mae / 20) AS raw_accuracy_pct,
            greatest(raw_accuracy_pct, 0) AS accuracy_pct, {picks}
        FROM (
            SELECT *,
                row_number() OVER (PARTITION BY {race} ORDER BY score, driver) AS predicted,
                row_number() OVER (PARTITION BY {race} ORDER BY finish_position, driver) AS actual
            FROM {matched})
        GROUP BY {race})"""


def race_summary_sql(key: str) -> str:
    """A subquery with the summary of the race laps of each driver or car."""
    return f"""(
        SELECT {RACE_KEY}, {key}, count(*) AS lap_count, count(lap_ms) AS timed_laps,
            avg(lap_ms) / 1000 AS avg_lap_s, count(pit_in_ms) AS pit_stops,
            avg(stint) AS mean_stint, max(stint) AS max_stint, sum(lap_ms) AS total_ms
        FROM {LAPS} WHERE session_type = 'R' GROUP BY ALL)"""


def quali_summary_sql(key: str) -> str:
    """A subquery with the best qualifying lap and both ranks of each driver or car."""
    return f"""(
        SELECT *,
            CASE WHEN best_lap_s IS NOT NULL THEN row_number() OVER by_time END::INT AS driver_rank,
            CASE WHEN best_lap_s IS NOT NULL
                THEN 1 + sum(lap_count) OVER by_time - lap_count END::BIGINT AS grid_rank
        FROM (
            SELECT {RACE_KEY}, {key}, count(*) AS lap_count, min(lap_ms) / 1000 AS best_lap_s
            FROM {LAPS} WHERE session_type = 'Q' GROUP BY ALL)
        WINDOW by_time AS (PARTITION BY {RACE_KEY} ORDER BY best_lap_s NULLS LAST, {key}))"""


SCORES = min_per_driver(LATEST_RUN, finite_or_null("predicted_position"), "score")
FINISHES = min_per_driver("race_results", "finish_position", "finish_position")
MATCHED = f"""(
    SELECT * FROM {SCORES} JOIN {FINISHES} USING ({ENTRANT_KEY})
    WHERE score IS NOT NULL AND finish_position IS NOT NULL)"""

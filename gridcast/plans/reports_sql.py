"""Plain SQL equivalents of the reports in :mod:`gridcast.plans.reports`."""

from gridcast.plans.common_sql import (
    CALENDAR,
    EDITIONS,
    ENTRANT_KEY,
    FINISHES,
    LATEST_RUN,
    MATCHED,
    RACE_KEY,
    RESULTS,
    SCORES,
    min_per_driver,
    quali_summary_sql,
    race_summary_sql,
    race_metrics_sql,
    trim_whitespace,
)


def _build_rank_sql(order_by: str) -> str:
    return (
        f"row_number() OVER (PARTITION BY {RACE_KEY} ORDER BY {order_by}, driver)::INT"
    )


RANK_BASELINE_ACCURACY = f"""
WITH history AS (
    SELECT series_id, season + 1 AS season, event_name, driver,
        (2 * total_ms + timed_laps) // (2 * timed_laps) AS rounded_ms
    FROM {EDITIONS} JOIN {race_summary_sql("driver")} USING ({RACE_KEY}) WHERE timed_laps > 0),
paced AS (
    SELECT {ENTRANT_KEY}, driver_rank,
        coalesce(rounded_ms, avg(rounded_ms) OVER (PARTITION BY {RACE_KEY}), 0) AS pace
    FROM {quali_summary_sql("driver")}
    JOIN {CALENDAR} USING ({RACE_KEY})
    LEFT JOIN history USING (series_id, season, event_name, driver)
    WHERE driver_rank IS NOT NULL),
scored AS (SELECT {ENTRANT_KEY}, {_build_rank_sql("pace")} + driver_rank / 2 AS score FROM paced),
finished AS (
    SELECT * FROM scored JOIN {RESULTS} USING ({ENTRANT_KEY}) WHERE finish_position IS NOT NULL)
SELECT season, count(*) AS races, avg(mae) AS mae, avg(winner_pct) AS winner_pct,
    avg(top3_pct) AS top3_pct, avg(top10_pct) AS top10_pct
FROM {race_metrics_sql("finished")} GROUP BY season
"""

MATCH_FORECASTS = f"""
SELECT *, score - finish_position AS error, {_build_rank_sql("score")} AS predicted_rank,
    {_build_rank_sql("finish_position")} AS actual_rank
FROM {MATCHED}
"""

FORECAST_RACE_REPORT = f"SELECT * FROM {race_metrics_sql(MATCHED)}"

FORECAST_COVERAGE = f"""
WITH races AS (
    SELECT * FROM (SELECT DISTINCT {RACE_KEY}, true AS forecast FROM forecasts)
    FULL JOIN (SELECT DISTINCT {RACE_KEY}, true AS classified FROM race_results) USING ({RACE_KEY})),
drivers AS (SELECT * FROM {SCORES} FULL JOIN {FINISHES} USING ({ENTRANT_KEY}))
SELECT {RACE_KEY},
    count(score + finish_position) AS matched,
    count(score) - matched AS forecast_only,
    count(finish_position) - matched AS result_only,
    CASE WHEN count(forecast) = 0 THEN 'no_forecast'
        WHEN count(classified) = 0 THEN 'no_result'
        WHEN matched = 0 THEN 'no_overlap'
        WHEN forecast_only + result_only > 0 THEN 'partial'
        ELSE 'complete' END AS status
FROM races LEFT JOIN drivers USING ({RACE_KEY}) GROUP BY {RACE_KEY}
"""

PREDICTED_TOP_TEN = f"""
SELECT {RACE_KEY}, predicted_rank, driver, score,
    CASE WHEN predicted_rank = 1 THEN 'winner' WHEN predicted_rank <= 3 THEN 'podium'
        ELSE 'top10' END AS pick,
    finish_position,
    finish_position <= CASE pick WHEN 'winner' THEN 1 WHEN 'podium' THEN 3 ELSE 10 END AS came_true
FROM (SELECT *, {_build_rank_sql("score")} AS predicted_rank FROM {SCORES} WHERE score IS NOT NULL)
LEFT JOIN {FINISHES} USING ({ENTRANT_KEY})
WHERE predicted_rank <= 10
"""

SEASON_RUNNING_ACCURACY = f"""
SELECT {RACE_KEY}, count(*) OVER so_far AS races, avg(mae) OVER so_far AS mae,
    avg(winner_pct) OVER so_far AS winner_pct, avg(top3_pct) OVER so_far AS top3_pct,
    avg(top10_pct) OVER so_far AS top10_pct
FROM {race_metrics_sql(MATCHED)}
WINDOW so_far AS (PARTITION BY series_id, season ORDER BY round_no)
"""

FORECAST_VERSUS_GRID = f"""
WITH ranked AS (
    SELECT {RACE_KEY}, {_build_rank_sql("score")} AS by_score, {_build_rank_sql("slot")} AS by_grid,
        {_build_rank_sql("finish_position")} AS by_finish
    FROM {MATCHED}
    JOIN {min_per_driver("quali_results", "grid_position", "slot")} USING ({ENTRANT_KEY})
    WHERE slot IS NOT NULL),
errors AS (
    SELECT {RACE_KEY}, avg(abs(by_score - by_finish)) AS forecast, avg(abs(by_grid - by_finish)) AS grid
    FROM ranked GROUP BY ALL)
SELECT series_id, season, count(*) AS races, avg(forecast) AS forecast_mae, avg(grid) AS grid_mae,
    count(*) FILTER (forecast < grid) AS forecast_better,
    count(*) FILTER (grid < forecast) AS grid_better
FROM errors GROUP BY ALL
"""

BLEND_WEIGHT_SWEEP = f"""
WITH weighted AS (
    SELECT *, unnest(range(0, 101, 10))::INT AS net_pct
    FROM {LATEST_RUN} JOIN {RESULTS} USING ({ENTRANT_KEY})
    WHERE isfinite(tree_score) AND isfinite(net_score) AND finish_position IS NOT NULL),
errors AS (
    SELECT {RACE_KEY}, net_pct, count(*) AS drivers,
        avg(abs((net_pct * net_score + (100 - net_pct) * tree_score) / 100 - finish_position))
            AS mae
    FROM weighted GROUP BY ALL)
SELECT season, net_pct, count(*) AS races, sum(drivers)::BIGINT AS drivers, avg(mae) AS mae
FROM errors GROUP BY ALL
"""

POSITION_CONFUSION = f"""
SELECT predicted_rank, finish_position, count(*) AS drivers,
    count(*) / sum(count(*)) OVER (PARTITION BY predicted_rank) AS share
FROM ({MATCH_FORECASTS}) GROUP BY predicted_rank, finish_position
"""

PENDING_UPDATES = f"""
SELECT series_id, season, event_name, count(*) AS races, min(round_no) AS first_round
FROM {CALENDAR}
SEMI JOIN forecasts USING ({RACE_KEY})
SEMI JOIN (SELECT * FROM race_results WHERE finish_position IS NOT NULL) USING ({RACE_KEY})
ANTI JOIN update_ledger USING (series_id, season, event_name)
GROUP BY ALL
"""

_EVENT_KEY = f"lower({trim_whitespace('event_name')})"

AUDIT_UPDATE_LEDGER = f"""
WITH listed AS (
    SELECT series_id, season, list(event_name) AS names, list({_EVENT_KEY}) AS event_keys
    FROM race_calendar GROUP BY ALL),
logged AS (SELECT DISTINCT *, {_EVENT_KEY} AS event_key FROM update_ledger)
SELECT series_id, season, event_key, count(*) AS updates, count(DISTINCT event_name) AS spellings,
    count(DISTINCT model_type) AS model_types, min(logged_at) AS first_logged,
    max(logged_at) AS last_logged, count(*) > 1 AS learned_twice,
    CASE WHEN bool_or(event_name IN names) THEN 'exact'
        WHEN bool_or(event_key IN event_keys) THEN 'loose' ELSE 'none' END AS name_match
FROM logged LEFT JOIN listed USING (series_id, season)
GROUP BY series_id, season, event_key
"""

UPDATE_GAIN_REPORT = """
SELECT series_id, season, model_type, count(*) AS updates, count(*) FILTER (known) AS measured,
    avg(mae_before) FILTER (known) AS mean_before, avg(mae_after) FILTER (known) AS mean_after,
    count(*) FILTER (known AND mae_after < mae_before) AS improved,
    count(*) FILTER (known AND mae_after > mae_before) AS worsened
FROM (SELECT DISTINCT *, isfinite(mae_before) AND isfinite(mae_after) AS known FROM update_ledger)
GROUP BY ALL
"""

"""DuckDB SQL queries that reproduce the final results of :mod:`gridcast.streaming.races`."""

from gridcast.plans.common_sql import LAPS, MATCHED, RACE_KEY, race_metrics_sql

STREAM_LAP_SUMMARY = f"""
SELECT {RACE_KEY}, session_type, driver_number, count(*) AS lap_count,
    avg(lap_ms) / 1000 AS avg_lap_s, min(lap_ms) / 1000 AS best_lap_s,
    count(pit_in_ms) AS pit_stops, avg(stint) AS mean_stint, max(stint) AS max_stint
FROM {LAPS} GROUP BY ALL
"""

STREAM_RACE_EVALUATION = f"""
SELECT series_id, season, count(*) AS races, avg(mae) AS mae,
    avg(raw_accuracy_pct) AS accuracy_pct, avg(winner_pct) AS winner_pct,
    avg(top3_pct) AS top3_pct, avg(top10_pct) AS top10_pct
FROM {race_metrics_sql(MATCHED)} GROUP BY ALL
"""

"""SQL equivalents of the plans in :mod:`gridcast.plans.forecasts`."""

from gridcast.plans.common_sql import (
    ALL_FINITE,
    ENTRANT_KEY,
    LATEST_RUN,
    RACE_KEY,
    RESULTS,
    SCORES,
    TEN_FEATURES,
    finite_or_null,
)

PREDICTION_STORE_UPSERT = f"""
SELECT {ENTRANT_KEY}, run_id, issued_at, {finite_or_null("predicted_position")} AS predicted_position
FROM {LATEST_RUN}
"""

IMPUTE_FORECAST_FEATURES = f"""
SELECT {ENTRANT_KEY},
    coalesce(grid, avg(grid) OVER (PARTITION BY {RACE_KEY}), 0) AS grid_position,
    coalesce(lap, avg(lap) OVER (PARTITION BY {RACE_KEY}), 0) AS hist_lap_s,
    coalesce(stops, 1) AS hist_pit_stops, coalesce(stints, 1) AS hist_stints,
    (4 - list_count([grid, lap, stops, stints]))::INT AS filled
FROM (
    SELECT {ENTRANT_KEY}, {finite_or_null("grid_position")} AS grid, {finite_or_null("hist_lap_s")} AS lap,
        {finite_or_null("hist_pit_stops")} AS stops, {finite_or_null("hist_stints")} AS stints
    FROM {LATEST_RUN})
"""

LABELLED_UPDATE_ROWS = f"""
SELECT {ENTRANT_KEY}, run_id, {", ".join(TEN_FEATURES)}, finish_position
FROM {LATEST_RUN} JOIN {RESULTS} USING ({ENTRANT_KEY})
WHERE finish_position IS NOT NULL AND {ALL_FINITE}
"""

FEATURES_WITH_RESULT = f"""
SELECT {ENTRANT_KEY}, run_id, {", ".join(f"{finite_or_null(name)} AS {name}" for name in TEN_FEATURES)}
FROM {LATEST_RUN} SEMI JOIN race_results USING ({ENTRANT_KEY})
"""

TRAINABLE_RACES = f"""
SELECT {RACE_KEY}, count(driver_number) AS matched, count(finish_position) AS labelled,
    count(DISTINCT finish_position) AS distinct_labels, distinct_labels > 1 AS trees_ok,
    matched > 0 AND labelled = matched AS net_ok
FROM {LATEST_RUN} LEFT JOIN {RESULTS} USING ({ENTRANT_KEY})
GROUP BY {RACE_KEY}
"""

SOFT_UPDATE_TARGETS = f"""
SELECT {ENTRANT_KEY}, finish_position,
    0.75 * {finite_or_null("tree_score")} + 0.25 * finish_position AS tree_target,
    0.75 * {finite_or_null("net_score")} + 0.25 * finish_position AS net_target
FROM {LATEST_RUN} JOIN {RESULTS} USING ({ENTRANT_KEY})
WHERE finish_position IS NOT NULL
"""

_Z_SCORE_EXPRESSIONS = ", ".join(
    f"""({name} - (SELECT coalesce(avg({name}), 0) FROM past)) / (
        SELECT CASE WHEN count(DISTINCT {name}) > 1 THEN stddev_pop({name}) ELSE 1 END FROM past
    ) AS z_{name}""" for name in TEN_FEATURES
)

STANDARDIZE_FEATURES = f"""
WITH usable AS (SELECT * FROM {LATEST_RUN} WHERE {ALL_FINITE}),
past AS (SELECT * FROM usable WHERE season <= 2024)
SELECT {ENTRANT_KEY}, {_Z_SCORE_EXPRESSIONS} FROM usable
"""

BLEND_SCORES = f"""
WITH flagged AS (
    SELECT {ENTRANT_KEY},
        count({finite_or_null("tree_score")}) OVER (PARTITION BY {RACE_KEY}) > 0 AS has_tree,
        count({finite_or_null("net_score")}) OVER (PARTITION BY {RACE_KEY}) > 0 AS has_net,
        CASE WHEN has_tree THEN {finite_or_null("tree_score")} ELSE 0 END AS tree,
        CASE WHEN has_net THEN {finite_or_null("net_score")} ELSE 0 END AS net
    FROM {LATEST_RUN})
SELECT {ENTRANT_KEY}, has_tree::INT + has_net::INT AS models, 0.5 * net + 0.5 * tree AS even_blend,
    0.6 * net + 0.4 * tree AS hybrid_blend
FROM flagged
"""

PREDICTED_CLASSIFICATION = f"""
SELECT *,
    row_number() OVER (PARTITION BY {RACE_KEY} ORDER BY score NULLS LAST, driver)::INT AS predicted_rank
FROM {SCORES}
"""

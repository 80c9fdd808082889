"""SQL equivalents of the plans in :mod:`gridcast.plans.files`."""

from gridcast.plans.common_sql import (
    RACE_KEY,
    normalize_driver,
    finite_or_null,
    race_metrics_sql,
    trim_whitespace,
)


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""


def _cell(header: str) -> str:
    return f"cells[list_position(header, {header})]"


def _numeric_cell(header: str) -> str:
    return finite_or_null(f"try_cast({trim_whitespace(_cell(header))} AS DOUBLE)")


_FILES = rf"""(
    SELECT *,
        list_filter(header, lambda name: contains(lower(name), 'driver'))[1] AS driver_column,
        CASE WHEN 'FinishPosition' IN header THEN 'FinishPosition'
            WHEN 'Position' IN header THEN 'Position' END AS finish_column
    FROM (
        SELECT series_id, folder, file_name, {_fields("all_lines[1]")} AS header,
            all_lines[2:] AS lines
        FROM (
            SELECT *, regexp_extract_all(csv_text, '(?:"[^"]*"|[^\r\n])+') AS all_lines
            FROM race_files)))"""

_LINES = f"""(
    SELECT *, {normalize_driver(_cell("driver_column"))} AS driver
    FROM (
        SELECT *, {_fields("line")} AS cells
        FROM (
            SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
            FROM {_FILES} WHERE driver_column IS NOT NULL)))"""

READ_PREDICTION_FILES = rf"""
SELECT series_id, file_name, line_no, try_cast(file_name[:4] AS INT) AS season,
    replace(file_name[16:-5], '_', ' ') AS event_name, driver_column, driver,
    {_numeric_cell("'PredictedPosition'")} AS predicted_position,
    {_numeric_cell("'GridPosition'")} AS grid_position,
    {_numeric_cell("'HistAvgLapTime'")} AS hist_lap_s,
    {_numeric_cell("'HistPitStops'")} AS hist_pit_stops,
    {_numeric_cell("'HistStints'")} AS hist_stints
FROM {_LINES}
WHERE folder = 'predictions/csv' AND regexp_full_match(file_name, '[0-9]{{4}}_predicted_.+\.csv')
"""

READ_RESULT_FILES = rf"""
SELECT series_id, file_name, line_no, try_cast(file_name[:4] AS INT) AS season,
    replace(file_name[6:-13], '_', ' ') AS event_name, driver_column, finish_column, driver,
    {_numeric_cell("finish_column")} AS finish_position
FROM {_LINES}
WHERE folder = 'actual_results' AND regexp_full_match(file_name, '[0-9]{{4}}_.+_results\.csv')
    AND finish_column IS NOT NULL
"""

RACE_FILE_STATUS = f"""
WITH files AS (
    SELECT * FROM {_FILES}
    LEFT JOIN (
        SELECT series_id, folder, file_name, list(driver) AS drivers
        FROM {_LINES} WHERE driver IS NOT NULL GROUP BY ALL) USING (series_id, folder, file_name)),
predictions AS (
    SELECT *, replace(replace(file_name, '_predicted_', '_'), '.csv', '_results.csv') AS result_file
    FROM files WHERE folder = 'predictions/csv' AND ends_with(file_name, '.csv'))
SELECT own.series_id, own.file_name, result_file,
    replace(string_split(replace(own.file_name, '.csv', ''), '_predicted_')[-1], '_', ' ')
        AS event_name,
    CASE WHEN partner.file_name IS NULL THEN 'no_result_file'
        WHEN own.driver_column IS NULL OR partner.driver_column IS NULL
            OR NOT 'PredictedPosition' IN own.header OR partner.finish_column IS NULL
            THEN 'missing_columns'
        WHEN list_has_any(own.drivers, partner.drivers) THEN 'ok'
        ELSE 'no_overlap' END AS status
FROM predictions own
LEFT JOIN files partner ON partner.series_id = own.series_id
    AND partner.folder = 'actual_results' AND partner.file_name = result_file
"""

_MATCHED_DRIVERS = f"""(
    SELECT own.series_id, own.file_name, own.season, own.event_name, own.driver,
        min(predicted_position) AS score, min(finish_position) AS finish_position
    FROM ({READ_PREDICTION_FILES}) own
    JOIN ({READ_RESULT_FILES}) partner ON partner.series_id = own.series_id
        AND partner.driver = own.driver
        AND partner.file_name = own.file_name[:5] || own.file_name[16:-5] || '_results.csv'
    WHERE predicted_position IS NOT NULL AND finish_position IS NOT NULL
    GROUP BY ALL)"""

_RACE_METRICS = race_metrics_sql(
    _MATCHED_DRIVERS, "series_id, file_name, season, event_name"
)

EVALUATE_RACES = f"SELECT * EXCLUDE (raw_accuracy_pct) FROM {_RACE_METRICS}"

EVALUATE_SEASON = f"""
SELECT series_id, season, metric, count(*) AS races, avg(value) AS average
FROM (
    SELECT series_id, season,
        unnest(['MAE', 'Accuracy(%)', 'Winner(%)', 'Top3(%)', 'Top10(%)']) AS metric,
        unnest([mae, raw_accuracy_pct, winner_pct, top3_pct, top10_pct]) AS value
    FROM {_RACE_METRICS})
GROUP BY ALL
"""

RESULT_FILE_DISCREPANCIES = f"""
WITH kept AS (
    SELECT series_id, file_name, season, driver, min(finish_position) AS finish
    FROM ({READ_RESULT_FILES})
    WHERE driver IS NOT NULL AND finish_position IS NOT NULL GROUP BY ALL),
races AS (
    SELECT series_id, season || '_' || replace(event_name, ' ', '_') || '_results.csv' AS file_name,
        min(round_no) AS round_no
    FROM race_calendar GROUP BY ALL),
classified AS (
    SELECT {RACE_KEY}, {normalize_driver("known_as")} AS driver, min(finish_position) AS official
    FROM (
        SELECT {RACE_KEY}, unnest([driver, driver_number]) AS known_as, finish_position
        FROM race_results)
    GROUP BY ALL)
SELECT series_id, file_name, season, round_no, count(*) FILTER (finish = official) AS agreeing,
    count(*) FILTER (finish <> official) AS differing,
    count(*) FILTER (official IS NULL) AS unofficial, max(abs(finish - official)) AS largest_gap
FROM kept LEFT JOIN races USING (series_id, file_name) LEFT JOIN classified USING ({RACE_KEY}, driver)
GROUP BY ALL
"""

"""Declared schemas of the landed tables. Any table may contain exact duplicate rows."""

SCHEMAS = {
    # One row per race, session ('R' race, 'Q' qualifying, 'S' sprint), car and lap.
    "laps": """
        series_id bigint, season int, round_no int, session_type string, driver string,
        driver_number string, lap_number int, lap_ms bigint, stint int, pit_in_ms bigint""",
    # One row per race.
    "race_calendar": """
        series_id bigint, season int, round_no int, event_name string, starts_at timestamp""",
    # One row per race and driver.
    "quali_results": """
        series_id bigint, season int, round_no int, driver string, driver_number string,
        grid_position int, q1_ms bigint, q2_ms bigint, q3_ms bigint""",
    # One row per race and driver.
    "race_results": """
        series_id bigint, season int, round_no int, driver string, driver_number string,
        team_name string, finish_position int, grid int, points double""",
    # One row per download of a season's standings; the body is JSON.
    "standings_docs": """
        doc_id bigint, series_id bigint, season int, fetched_at timestamp, body string""",
    # One row per poll of a series' live feed; the payload is a JSON array of flat records.
    "timing_polls": """
        poll_id bigint, series_id bigint, polled_at timestamp,
        sessions array<struct<circuit_short_name: string, session_name: string, year: int,
                              meeting_key: bigint, status: string>>,
        payload string""",
    # One row per forecast run and driver; within a race, later runs have higher ids.
    "forecasts": """
        run_id bigint, series_id bigint, season int, round_no int, issued_at timestamp,
        driver string, grid_position double, hist_lap_s double, hist_pit_stops double,
        hist_stints double, driver_points double, constructor_points double, length_km double,
        corners double, overtaking_difficulty double, form_boost double, tree_score double,
        net_score double, predicted_position double""",
    # One row per file in a series' working folders.
    "race_files": """
        series_id bigint, folder string, file_name string, modified_at timestamp,
        csv_text string""",
    # One row per past model update.
    "update_ledger": """
        series_id bigint, logged_at string, season int, event_name string, model_type string,
        mae_before double, mae_after double""",
    # One row per job invocation, with the raw user input.
    "race_requests": """
        request_id bigint, series_id bigint, season int, run_mode string, round_no int,
        event_text string, round_spec string, requested_at timestamp""",
    # Circuit lookup; keys are matched as substrings of event names, in priority order.
    "circuits": """
        priority bigint, circuit_key string, length_km double, corners int,
        overtaking_difficulty double, is_default boolean""",
    # Overtaking tier from 1 (easy) to 5 (hard), keyed by the first word of the event name.
    "overtaking_tiers": "first_word string, overtaking_tier int",
}

# Additional lap columns, required only by the tyre and overtaking reports.
LAP_DETAILS = "compound string, tyre_life int, track_position int"

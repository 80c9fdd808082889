"""Entity key columns and default seasons for jobs."""

SEASON_KEY = ["series_id", "season"]
RACE_KEY = [*SEASON_KEY, "round_no"]
ENTRANT_KEY = [*RACE_KEY, "driver"]
CAR_KEY = [*RACE_KEY, "driver_number"]

# An event recurs across seasons with varying round numbers; an edition is one season's occurrence.
EVENT_KEY = ["series_id", "event_name"]
EDITION_KEY = [*SEASON_KEY, "event_name"]

# Identifies a session in the live timing feed.
LIVE_SESSION_KEY = ["series_id", "meeting_key", "session_name"]

HISTORY_SEASONS = (2021, 2022, 2023, 2024)
TARGET_SEASON = 2025

SEED = 42

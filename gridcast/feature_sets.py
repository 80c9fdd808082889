"""Ordered feature columns for each model."""

FINISH = "finish_position"
PROXY_LABEL = "proxy_label"

HISTORY = ["hist_lap_s", "hist_pit_stops", "hist_stints"]
STANDINGS = ["driver_points", "constructor_points"]
CIRCUIT = ["length_km", "corners", "overtaking_difficulty"]

# Derived from lap data only.
PRIOR_SEASON_FEATURES = ["grid_rank", *HISTORY]
HYBRID_FEATURES = [*PRIOR_SEASON_FEATURES, *STANDINGS, *CIRCUIT]

# Derived from qualifying results, for single-event models.
UPCOMING_FEATURES = ["grid_position", "best_quali_s", *HISTORY, "overtaking_tier"]
RACE_DAY_FEATURES = [
    "grid_position",
    "best_quali_s",
    "avg_lap_s",
    "pit_stops",
    "stints",
    "overtaking_tier",
]

# Supplied by forecasters, in prediction files and in the forecasts table.
CORE_FEATURES = ["grid_position", *HISTORY]
FORECAST_FEATURES = [*CORE_FEATURES, *STANDINGS, *CIRCUIT, "form_boost"]

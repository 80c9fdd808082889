"""Test helper that copies a dataset and injects synthetic data quality issues."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from gridcast.feature_sets import FORECAST_FEATURES
from gridcast.sources.schemas import SCHEMAS

NULLABLE_COLUMNS = {
    "laps": ["lap_ms", "stint", "pit_in_ms"],
    "race_calendar": ["starts_at"],
    "quali_results": ["grid_position", "q1_ms", "q2_ms", "q3_ms"],
    "race_results": ["team_name", "finish_position", "grid", "points"],
    "standings_docs": ["body"],
    "timing_polls": ["sessions", "payload"],
    "forecasts": [*FORECAST_FEATURES, "tree_score", "net_score", "predicted_position"],
    "race_files": ["csv_text"],
    "update_ledger": ["mae_before", "mae_after"],
    "race_requests": ["round_no", "event_text", "round_spec"],
}

# Primary keys of the tables that may contain duplicates. Only exact duplicates share a key.
_RACE = ["series_id", "season", "round_no"]
PRIMARY_KEYS = {
    "laps": [*_RACE, "session_type", "driver_number", "lap_number"],
    "race_calendar": _RACE,
    "quali_results": [*_RACE, "driver"],
    "race_results": [*_RACE, "driver"],
    "timing_polls": ["poll_id"],
    "forecasts": ["run_id", "driver"],
    "update_ledger": ["series_id", "logged_at", "event_name", "model_type"],
}


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy all tables, shuffling rows and injecting nulls, non-finite values and duplicates."""
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        if name in PRIMARY_KEYS:
            table = table.filter(
                ~table.select(PRIMARY_KEYS[name]).to_pandas().duplicated().to_numpy()
            )
        for column in NULLABLE_COLUMNS.get(name, []):
            values = table[column]
            edge_values = (
                [None, math.nan, -math.inf] if values.type == pa.float64() else [None]
            )
            for value in edge_values:
                mask = rng.random(len(table)) < 0.03 / len(edge_values)
                values = pc.if_else(mask, pa.scalar(value, values.type), values)
            table = table.set_column(table.column_names.index(column), column, values)
        indices = np.arange(len(table))
        if name in PRIMARY_KEYS:
            hot_key_indices = np.full(len(table) // 3, rng.choice(indices))
            indices = np.r_[
                indices, rng.choice(indices, len(table) // 10), hot_key_indices
            ]
        pq.write_table(table.take(rng.permutation(indices)), target / f"{name}.parquet")

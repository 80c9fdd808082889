"""Model feature tables. ``races_df`` holds the calendar rows to build features for."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.feature_sets import (
    HISTORY,
    HYBRID_FEATURES,
    PRIOR_SEASON_FEATURES,
    PROXY_LABEL,
    RACE_DAY_FEATURES,
    UPCOMING_FEATURES,
)
from gridcast.keys import CAR_KEY, ENTRANT_KEY, RACE_KEY
from gridcast.operators.calendar import get_named_races, attach_event_name
from gridcast.operators.circuits import attach_circuit, attach_overtaking
from gridcast.operators.cleaning import fill_constants, impute_mean
from gridcast.operators.entrants import SEGMENTS, summarize_qualifying
from gridcast.operators.history import (
    SEASON_WEIGHTS,
    attach_history,
    attach_prior_season,
    compute_weighted_history,
    with_mean_history,
)
from gridcast.operators.laps import grid_rank
from gridcast.operators.ranking import row_number_by, proxy_label
from gridcast.operators.standings import attach_season_standings

# Default values for drivers with no pit stop or stint history.
DEFAULT_STRATEGY = {"hist_pit_stops": 1.0, "hist_stints": 1.0}


def build_prior_season_features(
    races_df: DataFrame, laps_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Build grid rank, prior-season event history and the proxy label per qualifying car."""
    cars_df = attach_event_name(grid_rank(laps_df, "driver_number"), races_df)
    features_df = attach_prior_season(cars_df, laps_df, calendar_df, "driver_number")
    features_df = impute_mean(
        fill_constants(features_df, DEFAULT_STRATEGY), ["grid_rank", "hist_lap_s"]
    )
    return proxy_label(features_df, "driver_number").select(
        *CAR_KEY,
        "event_name",
        F.col("best_lap_s").alias("quali_lap_s"),
        "has_history",
        *PRIOR_SEASON_FEATURES,
        PROXY_LABEL,
    )


def compute_baseline_scores(laps_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute a heuristic ``score``: prior-season pace rank plus half the grid position."""
    drivers_df = attach_event_name(
        grid_rank(laps_df).filter(F.col("driver_rank").isNotNull()), calendar_df
    )
    features_df = attach_prior_season(drivers_df, laps_df, calendar_df)
    features_df = features_df.withColumn("pace", F.floor(F.col("hist_lap_ms") + 0.5))
    score = row_number_by("pace") + F.col("driver_rank") / 2
    return impute_mean(features_df, ["pace"], fallback=0.0).select(
        *ENTRANT_KEY, score.alias("score")
    )


def build_hybrid_features(
    races_df: DataFrame,
    laps_df: DataFrame,
    calendar_df: DataFrame,
    standings_df: DataFrame,
    circuits_df: DataFrame,
    weights: Mapping[int, float] = SEASON_WEIGHTS,
) -> DataFrame:
    """Build grid rank, weighted history, standings, circuit data and proxy label per qualifier."""
    drivers_df = grid_rank(laps_df).join(
        attach_circuit(get_named_races(races_df), circuits_df), RACE_KEY
    )
    features_df = attach_history(
        drivers_df, compute_weighted_history(laps_df, calendar_df, weights)
    )
    features_df = impute_mean(
        attach_season_standings(features_df, standings_df), HISTORY, fallback=0.0
    )
    return proxy_label(features_df).select(
        *ENTRANT_KEY, "event_name", *HYBRID_FEATURES, PROXY_LABEL
    )


def build_race_day_features(entrants_df: DataFrame, tiers_df: DataFrame) -> DataFrame:
    """Build qualifying and same-race pace features per entrant, with the finish position."""
    features_df = attach_overtaking(entrants_df, tiers_df)
    return features_df.select(
        *ENTRANT_KEY, "event_name", *RACE_DAY_FEATURES, "finish_position"
    )


def build_history_training_features(
    entrants_df: DataFrame, tiers_df: DataFrame
) -> DataFrame:
    """Build qualifying features, mean event history and finish position per past entrant."""
    features_df = attach_overtaking(with_mean_history(entrants_df), tiers_df)
    return features_df.select(
        *ENTRANT_KEY, "event_name", *UPCOMING_FEATURES, "finish_position"
    )


def build_upcoming_features(
    races_df: DataFrame,
    qualifying_df: DataFrame,
    history_df: DataFrame,
    tiers_df: DataFrame,
) -> DataFrame:
    """Build the pre-race features of :func:`build_history_training_features` per qualifier.

    Missing driver history is imputed with race means. Remaining null features are filled with 0.
    """
    features_df = attach_history(
        attach_event_name(summarize_qualifying(qualifying_df), races_df), history_df
    )
    features_df = impute_mean(attach_overtaking(features_df, tiers_df), HISTORY)
    return fill_constants(features_df, dict.fromkeys(UPCOMING_FEATURES, 0)).select(
        *ENTRANT_KEY,
        "event_name",
        *SEGMENTS,
        F.col("editions").isNull().alias("newcomer"),
        *UPCOMING_FEATURES,
    )

"""Historical aggregates, feature tables and training sets from laps, qualifying and results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridcast.feature_sets import FINISH, UPCOMING_FEATURES
from gridcast.keys import ENTRANT_KEY, EVENT_KEY, HISTORY_SEASONS, TARGET_SEASON
from gridcast.operators import features, history
from gridcast.operators.calendar import (
    select_first_editions,
    select_history,
    attach_event_name,
)
from gridcast.operators.entrants import select_finishes, build_race_entrants
from gridcast.operators.splits import with_folds, with_holdout
from gridcast.session import truncate_lineage, resolve_output_folder
from gridcast.sources.csv_tables import write_training_set
from gridcast.sources.tables import RaceTables


def load_entrants(tables: RaceTables, races: DataFrame) -> DataFrame:
    """Load entrants for the calendar rows in ``races``, skipping races with incomplete data."""
    return build_race_entrants(races, tables.laps, tables.qualifying, tables.results)


def load_edition_entrants(
    tables: RaceTables, seasons: Sequence[int] = HISTORY_SEASONS
) -> DataFrame:
    """Load entrants for every event edition in the given seasons."""
    return load_entrants(
        tables, select_first_editions(select_history(tables.calendar, seasons))
    )


def prior_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main model's four features and proxy label per car and qualifying session."""
    tables = RaceTables(spark, data_dir)
    features_df = features.build_prior_season_features(
        tables.calendar, tables.laps, tables.calendar
    )
    return features_df.drop("event_name")


def weighted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace, pit stops and stints per driver and event, weighted over three seasons."""
    tables = RaceTables(spark, data_dir)
    return history.compute_weighted_history(tables.laps, tables.calendar)


def hybrid_features(
    spark: SparkSession, data_dir: str, *, season: int = TARGET_SEASON
) -> DataFrame:
    """Build the hybrid model's nine features and proxy label for every qualifier in a season."""
    tables = RaceTables(spark, data_dir)
    races = select_history(tables.calendar, [season])
    return features.build_hybrid_features(
        races, tables.laps, tables.calendar, tables.standings, tables.circuits
    ).drop("event_name")


def circuit_training_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = HISTORY_SEASONS,
    event: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build and write each event's training set: qualifying, pace, overtaking tier and finish."""
    tables = RaceTables(spark, data_dir)
    entrants = load_entrants(tables, select_history(tables.calendar, seasons, event))
    features_df = truncate_lineage(
        features.build_race_day_features(entrants, tables.tiers)
    )
    output_dir = resolve_output_folder(spark, "circuit_training_sets", output)
    write_training_set(features_df, f"{output_dir}/circuit_training")
    return features_df


def mean_history(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = HISTORY_SEASONS
) -> DataFrame:
    """Compute each driver's mean pace, pit stops and stints over an event's past editions."""
    return history.compute_mean_history(
        load_edition_entrants(RaceTables(spark, data_dir), seasons)
    )


def history_training_sets(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = HISTORY_SEASONS
) -> DataFrame:
    """Build training data for post-qualifying prediction from past entrants and their event means."""
    tables = RaceTables(spark, data_dir)
    return features.build_history_training_features(
        load_edition_entrants(tables, seasons), tables.tiers
    )


def upcoming_features(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = TARGET_SEASON,
    seasons: Sequence[int] = HISTORY_SEASONS,
) -> DataFrame:
    """Build a season's inference features from qualifying and history, including newcomers."""
    tables = RaceTables(spark, data_dir)
    races = select_history(tables.calendar, [season])
    historical_means = history.compute_mean_history(
        load_edition_entrants(tables, seasons)
    )
    features_df = features.build_upcoming_features(
        races, tables.qualifying, historical_means, tables.tiers
    )
    return features_df.select(*ENTRANT_KEY, "newcomer", *UPCOMING_FEATURES)


def earlier_seasons_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each qualifier's event history from earlier seasons only, to avoid data leakage."""
    tables = RaceTables(spark, data_dir)
    return history.compute_earlier_seasons_history(
        tables.qualifying, tables.laps, tables.calendar
    )


def assign_folds(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = HISTORY_SEASONS
) -> DataFrame:
    """Split each event's past finishes into five cross-validation folds of near-equal size."""
    tables = RaceTables(spark, data_dir)
    finishers = tables.results.dropna(subset=[FINISH]).select(*ENTRANT_KEY).distinct()
    event_finishers = attach_event_name(
        finishers, select_history(tables.calendar, seasons)
    )
    return with_folds(event_finishers, EVENT_KEY).select(
        *ENTRANT_KEY, "event_name", "fold"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of all finishes, stratified by finish position."""
    finishers = select_finishes(
        RaceTables(spark, data_dir).results.dropna(subset=[FINISH])
    )
    return with_holdout(finishers, FINISH).select(
        *ENTRANT_KEY, FINISH, "class_rows", "held_out"
    )

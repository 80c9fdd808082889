"""Driver history features computed from earlier editions of an event."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.feature_sets import HISTORY
from gridcast.keys import EDITION_KEY, ENTRANT_KEY, EVENT_KEY, RACE_KEY
from gridcast.operators.calendar import (
    select_first_editions,
    select_history,
    attach_event_name,
)
from gridcast.operators.cleaning import impute_mean
from gridcast.operators.laps import race_summary
from gridcast.operators.skew import lookup_join

# Season weights for the hybrid model's history; the oldest season has the highest weight.
SEASON_WEIGHTS = {2022: 0.6, 2023: 0.3, 2024: 0.1}

# Maps each history feature to the entrant column that it averages.
_HISTORY_SOURCE_COLUMNS = {
    "hist_lap_s": "avg_lap_s",
    "hist_pit_stops": "pit_stops",
    "hist_stints": "stints",
}


def attach_history(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Left join each driver's event history; drivers without history get nulls."""
    return lookup_join(df, history_df, [*EVENT_KEY, "driver"])


def attach_prior_season(
    df: DataFrame, laps_df: DataFrame, calendar_df: DataFrame, key_col: str = "driver"
) -> DataFrame:
    """Left join the race summary of the same event exactly one season earlier."""
    prior_season_df = (
        race_summary(laps_df, key_col)
        .join(select_first_editions(calendar_df), RACE_KEY)
        .select(
            *EVENT_KEY,
            (F.col("season") + 1).alias("season"),
            key_col,
            F.col("avg_lap_ms").alias("hist_lap_ms"),
            F.col("avg_lap_s").alias("hist_lap_s"),
            F.col("pit_stops").cast("double").alias("hist_pit_stops"),
            F.col("mean_stint").alias("hist_stints"),
        )
    )
    joined_df = df.join(prior_season_df, [*EDITION_KEY, key_col], "left")
    return joined_df.withColumn("has_history", F.col("hist_pit_stops").isNotNull())


def compute_weighted_history(
    laps_df: DataFrame,
    calendar_df: DataFrame,
    weights: Mapping[int, float] = SEASON_WEIGHTS,
) -> DataFrame:
    """Compute the weighted sum of the given seasons' race summaries per event and driver.

    Weights are not renormalized for missed seasons, which biases new drivers' lap times low.
    ``normalized_lap_s`` corrects for this bias.
    """
    weight = F.create_map(*[F.lit(item) for pair in weights.items() for item in pair])
    weight = weight[F.col("season")]
    source_cols = {**_HISTORY_SOURCE_COLUMNS, "hist_stints": "mean_stint"}
    timed_weight_sum = F.sum(F.when(F.col("avg_lap_s").isNotNull(), weight))
    return (
        race_summary(laps_df)
        .join(select_first_editions(select_history(calendar_df, weights)), RACE_KEY)
        .groupBy(*EVENT_KEY, "driver")
        .agg(
            F.count("*").alias("seasons"),
            *[
                F.coalesce(F.sum(weight * F.col(source)), F.lit(0.0)).alias(name)
                for name, source in source_cols.items()
            ],
            F.try_divide(F.sum(weight * F.col("avg_lap_s")), timed_weight_sum).alias(
                "normalized_lap_s"
            ),
        )
    )


def compute_mean_history(entrants_df: DataFrame) -> DataFrame:
    """Average over the editions entered per event and driver (an unweighted mean of means)."""
    return entrants_df.groupBy(*EVENT_KEY, "driver").agg(
        F.count("*").alias("editions"),
        *[
            F.avg(source).alias(name)
            for name, source in _HISTORY_SOURCE_COLUMNS.items()
        ],
    )


def with_mean_history(entrants_df: DataFrame) -> DataFrame:
    """Add the :func:`compute_mean_history` averages to each row, imputing nulls with event means.

    ``entrants_df`` holds one race per event and season, which bounds each event's partition size.
    """
    driver_window = Window.partitionBy(*EVENT_KEY, "driver")
    means = {
        name: F.avg(source).over(driver_window)
        for name, source in _HISTORY_SOURCE_COLUMNS.items()
    }
    return impute_mean(
        entrants_df.repartition(*EVENT_KEY).withColumns(means), HISTORY, by=EVENT_KEY
    )


def compute_earlier_seasons_history(
    qualifying_df: DataFrame, laps_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Compute each qualifier's means over all races of the event in strictly earlier seasons.

    Past races are pre-aggregated by season, so each qualifier joins to one row per earlier season
    regardless of how often the event was held.
    """
    season_totals_df = (
        attach_event_name(
            race_summary(laps_df).withColumnRenamed("max_stint", "stints"), calendar_df
        )
        .groupBy(*EDITION_KEY, "driver")
        .agg(
            F.count("*").alias("races"),
            *[
                F.sum(source).alias(f"{name}_sum")
                for name, source in _HISTORY_SOURCE_COLUMNS.items()
            ],
            *[
                F.count(source).alias(f"{name}_count")
                for name, source in _HISTORY_SOURCE_COLUMNS.items()
            ],
        )
    )
    qualifiers_df = attach_event_name(
        qualifying_df.select(*ENTRANT_KEY).distinct(), calendar_df
    )
    key_conditions = [
        F.col(f"now.{name}") == F.col(f"past.{name}") for name in [*EVENT_KEY, "driver"]
    ]
    is_earlier_season = F.col("past.season") < F.col("now.season")
    return (
        qualifiers_df.alias("now")
        .join(
            season_totals_df.alias("past"), [*key_conditions, is_earlier_season], "left"
        )
        .groupBy(*[f"now.{name}" for name in ENTRANT_KEY])
        .agg(
            F.coalesce(F.sum("races"), F.lit(0)).alias("past_races"),
            F.max("past.season").alias("last_season"),
            *[
                F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in HISTORY
            ],
        )
    )

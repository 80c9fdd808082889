"""Queries on the model update ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.feature_sets import FINISH
from gridcast.functions.text import trim_whitespace
from gridcast.keys import EDITION_KEY, RACE_KEY, SEASON_KEY
from gridcast.operators.calendar import get_named_races
from gridcast.operators.cleaning import all_finite


def get_trained_editions(
    ledger_df: DataFrame, model_type: str | None = None
) -> DataFrame:
    """Return the editions already used for training, optionally filtered by ``model_type``."""
    if model_type is not None:
        ledger_df = ledger_df.filter(F.col("model_type") == model_type)
    return ledger_df.select(*EDITION_KEY).distinct()


def get_pending_editions(
    calendar_df: DataFrame,
    forecasts_df: DataFrame,
    results_df: DataFrame,
    ledger_df: DataFrame,
    model_type: str | None = None,
) -> DataFrame:
    """Return editions with a forecast and a finish that are not in :func:`get_trained_editions`."""
    return (
        get_named_races(calendar_df)
        .join(forecasts_df.select(*RACE_KEY).distinct(), RACE_KEY)
        .join(results_df.dropna(subset=[FINISH]).select(*RACE_KEY).distinct(), RACE_KEY)
        .groupBy(*EDITION_KEY)
        .agg(F.count("*").alias("races"), F.min("round_no").alias("first_round"))
        .join(get_trained_editions(ledger_df, model_type), EDITION_KEY, "left_anti")
    )


def audit_ledger(ledger_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Summarize updates and the calendar match type per season and normalized event name."""
    join_key = [*SEASON_KEY, "event_key"]
    event_key = F.lower(trim_whitespace("event_name")).alias("event_key")
    exact_names_df = calendar_df.select(
        *EDITION_KEY, F.lit(True).alias("exact")
    ).distinct()
    normalized_names_df = calendar_df.select(
        *SEASON_KEY, event_key, F.lit(True).alias("loose")
    ).distinct()
    name_match = (
        F.when(F.col("exact"), "exact").when(F.col("loose"), "loose").otherwise("none")
    )
    return (
        ledger_df.distinct()
        .groupBy(*EDITION_KEY, "model_type")
        .agg(
            F.count("*").alias("updates"),
            F.min("logged_at").alias("first_logged"),
            F.max("logged_at").alias("last_logged"),
        )
        .join(exact_names_df, EDITION_KEY, "left")
        .groupBy(*SEASON_KEY, event_key)
        .agg(
            F.sum("updates").alias("updates"),
            F.count_distinct("event_name").alias("spellings"),
            F.count_distinct("model_type").alias("model_types"),
            F.min("first_logged").alias("first_logged"),
            F.max("last_logged").alias("last_logged"),
            F.bool_or("exact").alias("exact"),
        )
        .join(normalized_names_df, join_key, "left")
        .withColumns({"learned_twice": F.col("updates") > 1, "name_match": name_match})
        .drop("exact", "loose")
    )


def summarize_update_gains(ledger_df: DataFrame) -> DataFrame:
    """Summarize MAE changes per season and model type, using the updates with finite metrics."""
    mae_before = F.col("mae_before")
    mae_after = F.col("mae_after")
    has_metrics = all_finite(["mae_before", "mae_after"])
    return (
        ledger_df.distinct()
        .groupBy(*SEASON_KEY, "model_type")
        .agg(
            F.count("*").alias("updates"),
            F.count_if(has_metrics).alias("measured"),
            F.avg(F.when(has_metrics, mae_before)).alias("mean_before"),
            F.avg(F.when(has_metrics, mae_after)).alias("mean_after"),
            F.count_if(has_metrics & (mae_after < mae_before)).alias("improved"),
            F.count_if(has_metrics & (mae_after > mae_before)).alias("worsened"),
        )
    )

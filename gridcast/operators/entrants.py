"""Join qualifying, laps and results into one row per race and driver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.feature_sets import FINISH
from gridcast.functions.numbers import finite
from gridcast.functions.times import millis_to_seconds
from gridcast.keys import ENTRANT_KEY, RACE_KEY
from gridcast.operators.calendar import attach_event_name
from gridcast.operators.cleaning import union_seasons
from gridcast.operators.laps import RACE_SESSION, race_summary

SEGMENTS = {"q1_s": "q1_ms", "q2_s": "q2_ms", "q3_s": "q3_ms"}


def summarize_qualifying(qualifying: DataFrame) -> DataFrame:
    """Return one row per qualifier with grid position, and segment and best times in seconds."""
    segment_times = [
        millis_to_seconds(F.col(ms_col)).alias(name)
        for name, ms_col in SEGMENTS.items()
    ]
    return (
        qualifying.dropDuplicates(ENTRANT_KEY)
        .select(*ENTRANT_KEY, "grid_position", *segment_times)
        .withColumn("best_quali_s", F.least(*SEGMENTS))
    )


def normalize_results(results: DataFrame) -> DataFrame:
    """Deduplicate results to one row per classified driver and set non-finite points to null."""
    return results.select(
        *ENTRANT_KEY,
        "driver_number",
        "team_name",
        FINISH,
        "grid",
        finite(F.col("points")).alias("points"),
    ).distinct()


def select_finishes(results: DataFrame, position_col: str = FINISH) -> DataFrame:
    """Return one row per classified driver with ``position_col``, which may be null.

    The output is hinted to use a sort-merge join: results compress so well that the planner would
    otherwise broadcast millions of rows.
    """
    return (
        results.groupBy(*ENTRANT_KEY)
        .agg(F.min(position_col).alias(position_col))
        .hint("shuffle_merge")
    )


def join_quali_race(qualifiers: DataFrame, laps: DataFrame) -> DataFrame:
    """Join qualifiers to their race pace, pit stops and stints, dropping those who did not race."""
    pace_df = race_summary(laps).select(
        *ENTRANT_KEY, "avg_lap_s", "pit_stops", F.col("max_stint").alias("stints")
    )
    return qualifiers.join(pace_df, ENTRANT_KEY)


def attach_finish(entrants: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``finish_position``, dropping every race in which an entrant is not classified."""
    classified_df = select_finishes(results).withColumn("_classified", F.lit(True))
    all_classified = F.bool_and(F.col("_classified").isNotNull()).over(
        Window.partitionBy(*RACE_KEY)
    )
    return (
        entrants.join(classified_df, ENTRANT_KEY, "left")
        .withColumn("_classified", all_classified)
        .filter("_classified")
        .drop("_classified")
    )


def build_race_entrants(
    races: DataFrame, laps: DataFrame, qualifying: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each driver's qualifying, race pace and finish for ``races`` with complete data."""
    qualifiers_df = attach_event_name(summarize_qualifying(qualifying), races)
    return attach_finish(join_quali_race(qualifiers_df, laps), results)


def check_race_readiness(
    calendar: DataFrame, laps: DataFrame, qualifying: DataFrame, results: DataFrame
) -> DataFrame:
    """Count each race's drivers per source and report why :func:`build_race_entrants` would skip it."""
    presence_df = union_seasons(
        calendar.select(*RACE_KEY, F.lit(True).alias("listed")),
        qualifying.select(*ENTRANT_KEY, F.lit(True).alias("qualified")),
        laps.select(
            *ENTRANT_KEY, (F.col("session_type") == RACE_SESSION).alias("raced")
        ),
        results.select(*ENTRANT_KEY, F.lit(True).alias("classified")),
    )
    flags = ["listed", "qualified", "raced", "classified"]
    is_entrant = F.col("qualified") & F.col("raced")
    counts_df = (
        presence_df.groupBy(*ENTRANT_KEY)
        .agg(*[(F.count_if(flag) > 0).alias(flag) for flag in flags])
        .groupBy(*RACE_KEY)
        .agg(
            F.bool_or("listed").alias("listed"),
            F.count_if("qualified").alias("quali_drivers"),
            F.count_if("raced").alias("lap_drivers"),
            F.count_if("classified").alias("result_drivers"),
            F.count_if(is_entrant).alias("entrants"),
            F.count_if(is_entrant & ~F.col("classified")).alias("missing_results"),
        )
    )
    status = (
        F.when(~F.col("listed"), "not_in_calendar")
        .when(F.col("quali_drivers") == 0, "no_qualifying")
        .when(F.col("lap_drivers") == 0, "no_race_laps")
        .when(F.col("result_drivers") == 0, "no_results")
        .when(F.col("entrants") == 0, "no_entrants")
        .when(F.col("missing_results") > 0, "driver_without_result")
        .otherwise("ready")
    )
    return counts_df.withColumn("status", status).drop("listed")

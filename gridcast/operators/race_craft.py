"""In-race metrics: tyre stints and places gained on track.

The models represent these only as a mean stint number and a fixed rating per circuit. These
operators compute them from laps with tyre and position data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.text import normalize_key
from gridcast.functions.times import millis_to_seconds
from gridcast.keys import CAR_KEY, RACE_KEY
from gridcast.operators.laps import RACE_SESSION, distinct_laps, filter_session_laps
from gridcast.operators.skew import repartition_for_compute

# Sentinel value for an unknown compound, after normalization.
UNKNOWN_COMPOUND = "NAN"

# Lap times above this percentage of the stint's best are outliers not caused by tyre wear.
RACING_PACE_PERCENT = 115

# Approximate maximum number of laps sorted per task.
LAPS_PER_TASK = 1_000_000


def _distinct_race_laps(laps_df: DataFrame, *extra_cols: str) -> DataFrame:
    pit_in = F.col("pit_in_ms").isNotNull().alias("pit_in")
    race_laps_df = filter_session_laps(laps_df, RACE_SESSION)
    return distinct_laps(
        race_laps_df.select(*CAR_KEY, "lap_number", pit_in, *extra_cols), CAR_KEY
    )


def stint_summary(laps_df: DataFrame) -> DataFrame:
    """Summarize each car's stints: compound, length, pace and seconds lost per lap of tyre life.

    Pace and wear use only laps at racing speed, excluding the opening lap, pit in-laps and
    out-laps, and laps far slower than the stint's best. The compound is the stint's first known
    value.
    """
    lap_number = F.col("lap_number")
    pit_in = F.col("pit_in")
    out_lap_number = (
        F.lag(F.when(pit_in, lap_number)).over(
            Window.partitionBy(*CAR_KEY).orderBy(lap_number)
        )
        + 1
    )
    is_flying_lap = (lap_number > 1) & ~pit_in & ~out_lap_number.eqNullSafe(lap_number)
    best_lap_ms = F.min("lap_ms").over(Window.partitionBy(*CAR_KEY, "stint"))
    is_racing_pace = 100 * F.col("lap_ms") <= RACING_PACE_PERCENT * best_lap_ms
    is_known_compound = normalize_key(F.col("compound")) != UNKNOWN_COMPOUND
    return (
        _distinct_race_laps(laps_df, "stint", "compound", "tyre_life", "lap_ms")
        .withColumn("lap_ms", F.when(is_flying_lap, F.col("lap_ms")))
        .dropna(subset=["stint"])
        .withColumn("lap_s", F.when(is_racing_pace, millis_to_seconds(F.col("lap_ms"))))
        .groupBy(*CAR_KEY, "stint")
        .agg(
            F.min_by("compound", F.when(is_known_compound, F.col("lap_number"))).alias(
                "compound"
            ),
            F.min("lap_number").alias("first_lap"),
            F.count("*").alias("lap_count"),
            F.avg("lap_s").alias("avg_lap_s"),
            F.regr_slope("lap_s", "tyre_life").alias("wear_s_per_lap"),
        )
        .withColumn("compound", normalize_key(F.col("compound")))
    )


def places_gained(laps_df: DataFrame, laps_per_task: int = LAPS_PER_TASK) -> DataFrame:
    """Sum ``places_gained`` between consecutive laps and count ``compared_laps`` per race.

    Ranks include only cars that have a position and no pit stop on both laps, so another car's
    pit stop or retirement does not count as a gain.

    Eagerly counts the laps to size the partitions, as shuffle size underestimates the sort cost.
    """
    car_window = Window.partitionBy(*CAR_KEY).orderBy("lap_number")
    # This also deduplicates: only the first row of a lap directly follows the previous lap.
    is_consecutive = F.lag("lap_number").over(car_window) + 1 == F.col("lap_number")
    lap_window = Window.partitionBy(*RACE_KEY, "lap_number")
    previous_rank, current_rank = (
        F.rank().over(lap_window.orderBy(name))
        for name in ("earlier", "track_position")
    )
    on_track_df = laps_df.filter(
        F.col("track_position").isNotNull() & F.col("pit_in_ms").isNull()
    )
    race_laps_df = filter_session_laps(on_track_df, RACE_SESSION).select(
        *CAR_KEY, "lap_number", "track_position"
    )
    return (
        repartition_for_compute(
            race_laps_df, RACE_KEY, -(-race_laps_df.count() // laps_per_task)
        )
        .withColumn(
            "earlier", F.when(is_consecutive, F.lag("track_position").over(car_window))
        )
        .dropna(subset=["earlier"])
        .withColumn("gained", F.greatest(previous_rank - current_rank, F.lit(0)))
        .groupBy(*RACE_KEY)
        .agg(
            F.count("*").alias("compared_laps"), F.sum("gained").alias("places_gained")
        )
    )

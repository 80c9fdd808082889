"""Deduplicate and aggregate laps, the largest table, to one row per race and driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.times import millis_to_seconds
from gridcast.keys import CAR_KEY, RACE_KEY

RACE_SESSION = "R"
QUALIFYING_SESSION = "Q"

CAR_SESSION_KEY = [*RACE_KEY, "session_type", "driver_number"]
LAP_KEY = [*CAR_SESSION_KEY, "lap_number"]

_LAPS_PER_PACK = 128


def filter_session_laps(laps: DataFrame, *session_types: str) -> DataFrame:
    """Filter laps to the given session types."""
    return laps.filter(F.col("session_type").isin(*session_types))


def pack_laps(laps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect distinct laps into a ``laps`` array per car and lap number bucket (``pack``).

    ``by`` must identify a car's session. All other columns go into the array, so select only the
    ones needed first. Duplicates are removed before the shuffle, which sends the key once per
    bucket and co-locates a car's laps. This takes half the time of a plain ``distinct``.
    """
    lap_struct = F.struct(
        "lap_number", *[c for c in laps.columns if c not in [*by, "lap_number"]]
    )
    bucket = F.floor(F.col("lap_number") / _LAPS_PER_PACK).alias("pack")
    return laps.groupBy(*by, bucket).agg(F.collect_set(lap_struct).alias("laps"))


def unpack_laps(packed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_laps` back to one row per lap."""
    return packed_df.select("*", F.inline_outer("laps")).drop("pack", "laps")


def distinct_laps(
    laps: DataFrame, by: Sequence[str] = (*CAR_SESSION_KEY, "driver")
) -> DataFrame:
    """Remove duplicate lap rows."""
    return unpack_laps(pack_laps(laps, by))


def normalize_laps(laps: DataFrame) -> DataFrame:
    """Add each lap's time in seconds and a 0/1 pit entry flag."""
    return laps.withColumns(
        {
            "lap_s": millis_to_seconds(F.col("lap_ms")),
            "pit_flag": F.col("pit_in_ms").isNotNull().cast("int"),
        }
    )


def lap_summary(deduplicated_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate pace, pit stops and stint numbers per group of already deduplicated laps.

    Times are averaged as integer milliseconds, so the means do not depend on row order.
    """
    return deduplicated_df.groupBy(*by).agg(
        F.count("*").alias("lap_count"),
        F.count("lap_ms").alias("timed_laps"),
        F.avg("lap_ms").alias("avg_lap_ms"),
        millis_to_seconds(F.avg("lap_ms")).alias("avg_lap_s"),
        millis_to_seconds(F.min("lap_ms")).alias("best_lap_s"),
        F.count("pit_in_ms").alias("pit_stops"),
        F.avg("stint").alias("mean_stint"),
        F.max("stint").alias("max_stint"),
    )


def race_summary(laps: DataFrame, key_col: str = "driver") -> DataFrame:
    """Compute the :func:`lap_summary` of race laps per driver or car."""
    car_key = list(dict.fromkeys([*CAR_KEY, key_col]))
    race_laps_df = filter_session_laps(laps, RACE_SESSION)[
        [*car_key, "lap_number", "lap_ms", "stint", "pit_in_ms"]
    ]
    return lap_summary(distinct_laps(race_laps_df, car_key), [*RACE_KEY, key_col])


def quali_summary(laps: DataFrame, key_col: str = "driver") -> DataFrame:
    """Compute the qualifying ``lap_count`` and ``best_lap_s`` per driver or car.

    Lap numbers are counted with a bitmap of 64-bit words. Duplicates affect neither the bitmap nor
    the minimum, so laps are aggregated before the shuffle without a deduplication pass. The result
    is partitioned by race, which the ranking and the calendar join reuse.
    """
    word_index = F.shiftright("lap_number", 6)
    bit_mask = F.expr("shiftleft(1L, lap_number & 63)")
    return (
        filter_session_laps(laps, QUALIFYING_SESSION)
        .groupBy(*dict.fromkeys([*CAR_KEY, key_col]), word_index)
        .agg(
            F.bit_count(F.bit_or(bit_mask)).alias("laps"),
            F.min("lap_ms").alias("best_ms"),
        )
        .repartition(*RACE_KEY)
        .groupBy(*RACE_KEY, key_col)
        .agg(
            F.sum("laps").alias("lap_count"),
            millis_to_seconds(F.min("best_ms")).alias("best_lap_s"),
        )
    )


def grid_rank(laps: DataFrame, key_col: str = "driver") -> DataFrame:
    """Return :func:`quali_summary` with two ranks by best lap, both null without a timed lap.

    ``driver_rank`` counts drivers. ``grid_rank`` counts lap rows, which is the scale that the
    models use: if the fastest driver has five laps, the next driver has rank 6.
    """
    rank_window = Window.partitionBy(*RACE_KEY).orderBy(
        F.asc_nulls_last("best_lap_s"), key_col
    )
    preceding_lap_count = F.sum("lap_count").over(rank_window) - F.col("lap_count")
    has_timed_lap = F.col("best_lap_s").isNotNull()
    return quali_summary(laps, key_col).withColumns(
        {
            "driver_rank": F.when(has_timed_lap, F.row_number().over(rank_window)),
            "grid_rank": F.when(has_timed_lap, preceding_lap_count + 1),
        }
    )


def with_best_lap(laps: DataFrame) -> DataFrame:
    """Return each qualifying lap with its car's ``best_lap_s`` and a ``lap_rank`` by that time.

    Each car's laps are numbered starting at its grid rank, which avoids sorting the whole session.
    """
    cars_df = grid_rank(laps, "driver_number").select(
        *CAR_KEY, "best_lap_s", "grid_rank"
    )
    lap_times_df = filter_session_laps(laps, QUALIFYING_SESSION).select(
        *CAR_KEY, "lap_number", "lap_ms"
    )
    bucket_window = Window.partitionBy(*CAR_KEY).orderBy("pack")
    first_rank = (
        F.col("grid_rank") + F.sum(F.size("laps")).over(bucket_window) - F.size("laps")
    )
    return (
        pack_laps(lap_times_df, CAR_KEY)
        .join(cars_df, CAR_KEY)
        .withColumn("first_rank", first_rank)
        .select("*", F.posexplode(F.sort_array("laps")).alias("index", "lap"))
        .select(
            *CAR_KEY,
            "lap.lap_number",
            millis_to_seconds(F.col("lap.lap_ms")).alias("lap_s"),
            "best_lap_s",
            (F.col("first_rank") + F.col("index")).alias("lap_rank"),
        )
    )

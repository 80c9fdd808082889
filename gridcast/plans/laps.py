"""Ingest, aggregate and validate lap data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.times import millis_to_seconds
from gridcast.keys import CAR_KEY, ENTRANT_KEY, EVENT_KEY, RACE_KEY, SEASON_KEY
from gridcast.operators import laps, live_races, polls, race_craft
from gridcast.operators.calendar import get_named_races, attach_event_name
from gridcast.operators.circuits import attach_circuit, attach_overtaking
from gridcast.operators.entrants import check_race_readiness
from gridcast.session import truncate_lineage, resolve_output_folder
from gridcast.sources.csv_tables import report_skipped
from gridcast.sources.tables import RaceTables, write_partitions


def ingest_laps(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write cleaned race and qualifying laps to a table partitioned by season and session type."""
    tables = RaceTables(spark, data_dir)
    path = f"{resolve_output_folder(spark, 'ingest_laps', output)}/laps"
    raw_laps = tables.checked_scan("laps")
    session_laps = laps.filter_session_laps(
        raw_laps, laps.RACE_SESSION, laps.QUALIFYING_SESSION
    )
    packed_laps = laps.pack_laps(session_laps, [*laps.CAR_SESSION_KEY, "driver"])
    enriched_laps = laps.unpack_laps(
        attach_event_name(packed_laps, tables.calendar, "left")
    )
    clean_laps = laps.normalize_laps(enriched_laps).select(
        *laps.LAP_KEY, "driver", "event_name", "lap_s", "stint", "pit_flag"
    )
    sort_columns = ["series_id", "round_no", "driver_number", "lap_number"]
    write_partitions(clean_laps, path, ["season", "session_type"], sort_columns)
    return (
        spark.read.schema(clean_laps.schema).parquet(path).select(*clean_laps.columns)
    )


def race_lap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lap counts, mean lap time, pit stops and mean/max stint per driver and race."""
    return laps.race_summary(RaceTables(spark, data_dir).laps).select(
        *ENTRANT_KEY,
        "lap_count",
        "timed_laps",
        "avg_lap_s",
        "pit_stops",
        "mean_stint",
        "max_stint",
    )


def quali_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's best qualifying lap, ranked among drivers and among lap rows."""
    return laps.grid_rank(RaceTables(spark, data_dir).laps)


def quali_lap_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifying lap with its car's best lap time and its rank by that time."""
    return laps.with_best_lap(RaceTables(spark, data_dir).laps)


def race_data_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's driver count per source and whether it is ready for training."""
    tables = RaceTables(spark, data_dir)
    return check_race_readiness(
        tables.calendar, tables.laps, tables.qualifying, tables.results
    )


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate race lap time quantiles and the mean (skewed by slow laps) per season."""
    percentiles = [10, 50, 90, 99]
    race_laps = laps.filter_session_laps(
        RaceTables(spark, data_dir).laps, laps.RACE_SESSION
    )
    timed_laps = race_laps.filter(F.col("lap_ms").isNotNull()).select(
        *CAR_KEY, "lap_number", "lap_ms"
    )
    quantiles = F.percentile_approx("lap_ms", [pct / 100 for pct in percentiles])
    return (
        laps.distinct_laps(timed_laps, CAR_KEY)
        .groupBy(*SEASON_KEY)
        .agg(
            F.count("*").alias("timed_laps"),
            millis_to_seconds(F.avg("lap_ms")).alias("mean_lap_s"),
            *[
                quantiles[index].alias(f"p{pct}_ms")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def tyre_stint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound, length, pace and wear of each tyre stint in each race."""
    return race_craft.stint_summary(RaceTables(spark, data_dir).detailed_laps)


def measured_overtaking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's on-track position gains with the overtaking ratings the models use."""
    tables = RaceTables(spark, data_dir)
    race_circuits = attach_circuit(get_named_races(tables.calendar), tables.circuits)
    return (
        race_craft.places_gained(tables.detailed_laps)
        .join(attach_overtaking(race_circuits, tables.tiers), RACE_KEY)
        .groupBy(*EVENT_KEY, "overtaking_tier", "overtaking_difficulty")
        .agg(
            F.count("*").alias("races"),
            F.sum("compared_laps").alias("compared_laps"),
            (100 * F.sum("places_gained") / F.sum("compared_laps")).alias(
                "gains_per_100_laps"
            ),
        )
    )


def reconcile_live_laps(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reconcile live and batch laps per car for each race covered by the live feed.

    Live race polls that match no calendar race are reported in ``polls_without_race``.
    """
    tables = RaceTables(spark, data_dir)
    sessions = live_races.filter_race_polls(tables.polls)
    poll_races = truncate_lineage(
        live_races.match_polls_to_races(sessions, tables.calendar)
    )
    unmatched_polls = poll_races.filter(F.col("round_no").isNull()).drop(
        "season", "round_no"
    )
    report_skipped(
        unmatched_polls,
        resolve_output_folder(spark, "reconcile_live_laps", output),
        "polls_without_race",
    )
    return live_races.compare_laps(
        truncate_lineage(live_races.get_latest_live_laps(sessions, poll_races)),
        tables.laps,
    )


def approx_distinct_timing_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's lap record count and approximate distinct lap count per series.

    Polls are reduced to lap hashes before the shuffle that deduplicates them.
    """
    sessions = polls.live_only(
        polls.parse_poll_sessions(RaceTables(spark, data_dir).polls)
    )
    session_hash = F.xxhash64(F.to_json(F.struct("meeting_key", "session_name")))
    valid_laps = F.filter(
        "records",
        lambda lap: lap["driver_number"].isNotNull() & lap["lap_number"].isNotNull(),
    )
    lap_hashes = F.transform(
        valid_laps, lambda lap: F.xxhash64(lap["driver_number"], lap["lap_number"])
    )
    sketch = F.hll_sketch_agg(F.xxhash64("session", "lap"), 14)
    return (
        polls.with_records(sessions)
        .select(
            "poll_id",
            "series_id",
            session_hash.alias("session"),
            lap_hashes.alias("laps"),
        )
        .distinct()
        .withColumn("lap", F.explode("laps"))
        .groupBy("series_id")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_estimate(sketch).alias("distinct_laps"),
        )
    )

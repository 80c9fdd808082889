"""Match the live feed, which has circuits and timestamps but no round numbers, to landed races.

The planner estimates parsed polls as smaller than their compressed files and would broadcast them.
To prevent this, the joins here either use sort-merge or can broadcast only a list of races.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.keys import CAR_KEY, RACE_KEY
from gridcast.operators import polls
from gridcast.operators.laps import RACE_SESSION, distinct_laps, filter_session_laps

# The feed's name for a race session, and how long after the race start a poll can still match it.
LIVE_RACE_NAME = "Race"
_DAY_MICROS = 24 * 3600 * 10**6

_RACE_LAP_KEY = [*CAR_KEY, "lap_number"]


def _day(timestamp_col: str) -> Column:
    return F.floor(F.unix_micros(timestamp_col) / _DAY_MICROS)


def filter_race_polls(polls_df: DataFrame) -> DataFrame:
    """Return the polls whose session is an ongoing race."""
    live_df = polls.live_only(polls.parse_poll_sessions(polls_df))
    return live_df.filter(F.col("session_name") == LIVE_RACE_NAME)


def match_polls_to_races(sessions_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return each distinct poll with its race's ``season`` and ``round_no``, null if unmatched.

    A poll matches the latest race in its series that started up to 24 hours earlier and whose name
    starts with the poll's circuit. Ties go to the lowest round. The join is binned by day, so each
    poll is compared with only two days of races.
    """
    poll_cols = ["poll_id", "series_id", "polled_at", "circuit_short_name"]
    race_struct = F.struct(
        (-F.unix_micros("starts_at")).alias("earliness"), "round_no", "season"
    )
    races_df = (
        calendar_df.dropna(subset=["starts_at"])
        .distinct()
        .select(
            F.col("series_id").alias("race_series"),
            "event_name",
            race_struct.alias("race"),
            F.explode(F.array(_day("starts_at"), _day("starts_at") + 1)).alias("day"),
        )
    )
    join_conditions = [
        F.col("series_id") == F.col("race_series"),
        _day("polled_at") == F.col("day"),
        (F.unix_micros("polled_at") + F.col("race.earliness")).between(0, _DAY_MICROS),
        F.col("event_name").startswith(F.col("circuit_short_name")),
    ]
    candidates_df = (
        sessions_df.select(*poll_cols)
        .distinct()
        .join(races_df.hint("shuffle_merge"), join_conditions, "left")
    )
    best_match_df = candidates_df.groupBy(*poll_cols).agg(F.min("race").alias("race"))
    return best_match_df.select(*poll_cols, "race.season", "race.round_no")


def get_latest_live_laps(
    sessions_df: DataFrame, matched_polls_df: DataFrame
) -> DataFrame:
    """Return the latest report of each lap in the races matched by :func:`match_polls_to_races`."""
    races_df = (
        matched_polls_df.select("poll_id", "season", "round_no")
        .dropna()
        .hint("shuffle_merge")
    )
    return polls.latest_reports(
        polls.extract_reported_laps(sessions_df).join(races_df, "poll_id"),
        _RACE_LAP_KEY,
    )


def compare_laps(live_df: DataFrame, laps_df: DataFrame) -> DataFrame:
    """Reconcile live and landed laps per car, for races that have live laps.

    Counts the laps in both sources or only one, and reports lap time and pit stop discrepancies.
    """
    races_df = live_df.select(*RACE_KEY).distinct()
    race_laps_df = filter_session_laps(laps_df, RACE_SESSION).join(
        races_df, RACE_KEY, "left_semi"
    )
    has_pit_stop = F.col("pit_in_ms").isNotNull().alias("stopped")
    landed_df = race_laps_df.select(
        *_RACE_LAP_KEY, F.col("lap_ms").alias("landed_ms"), has_pit_stop
    )
    is_live = F.col("poll_id").isNotNull()
    is_landed = F.col("stopped").isNotNull()
    return (
        live_df.join(distinct_laps(landed_df, CAR_KEY), _RACE_LAP_KEY, "full")
        .groupBy(*CAR_KEY)
        .agg(
            F.count_if(is_live & is_landed).alias("shared_laps"),
            F.count_if(~is_landed).alias("live_only"),
            F.count_if(~is_live).alias("landed_only"),
            F.avg(F.abs(F.col("lap_ms").cast("double") - F.col("landed_ms"))).alias(
                "mean_gap_ms"
            ),
            F.count_if(F.col("pit_in") != F.col("stopped")).alias("pit_conflicts"),
        )
    )

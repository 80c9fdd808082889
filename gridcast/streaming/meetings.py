"""Per-series meeting state, maintained across micro-batches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.operators.polls import with_previous_meeting
from gridcast.operators.pruning import build_pruning_predicate
from gridcast.operators.skew import lookup_join
from gridcast.session import truncate_lineage
from gridcast.sources.keyed_table import KeyedTable

_CURRENT_SCHEMA = (
    "series_id bigint, polled_at timestamp, poll_id bigint, meeting_key bigint"
)
_POLL_SCHEMA = f"{_CURRENT_SCHEMA}, circuit_short_name string, session_name string"
_HISTORY_SCHEMA = f"{_POLL_SCHEMA}, previous_meeting_key bigint, day bigint"
_SERIES_KEY = ["series_id"]


def _poll_sort_key() -> Column:
    return F.struct("polled_at", "poll_id")


def _day(timestamp_column: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_column) / 86_400)


def build_history_pruning_filter(late_series: DataFrame) -> Column:
    """Build a literal predicate that prunes other series and earlier days from a history scan."""
    first_day = late_series.agg(F.min(_day("since.polled_at"))).first()[0]
    return build_pruning_predicate(late_series, _SERIES_KEY) & (
        F.col("day") >= first_day
    )


class MeetingLog:
    """Stores each live poll's previous meeting, plus the ``current`` meeting keyed by series.

    In-order polls need only the current state. A late poll triggers reprocessing of its series'
    ``history`` from its timestamp onward. Earlier polls are not read, because the first reprocessed
    poll already holds its previous meeting. State is written last, so batch replays are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._columns = StructType.fromDDL(_POLL_SCHEMA).names
        self.current = KeyedTable(
            spark, f"{folder}/current", _SERIES_KEY, StructType.fromDDL(_CURRENT_SCHEMA)
        )
        self.history = KeyedTable(
            spark,
            f"{folder}/history",
            [*_SERIES_KEY, "day", "poll_id"],
            StructType.fromDDL(_HISTORY_SCHEMA),
            index_by=[*_SERIES_KEY, "day"],
        )

    def add(self, live_polls: DataFrame) -> None:
        """Merge a batch of live polls, which may be out of order or duplicated."""
        polls = truncate_lineage(live_polls.select(*self._columns).distinct())
        series_starts = polls.groupBy(*_SERIES_KEY).agg(
            F.min(_poll_sort_key()).alias("since")
        )
        current_state = self.current.rows_for(polls, _SERIES_KEY)
        series_starts = series_starts.join(
            current_state, _SERIES_KEY, "left"
        ).withColumn("late", F.col("since") <= _poll_sort_key())
        series_starts = truncate_lineage(series_starts)
        late_series = series_starts.filter("late").select(*_SERIES_KEY, "since")
        initial_state = series_starts.filter(~F.col("late")).select(
            *_SERIES_KEY, "since", "meeting_key"
        )
        if not late_series.isEmpty():
            affected_polls = truncate_lineage(self._from_then_on(late_series))
            initial_meeting = F.min_by("previous_meeting_key", _poll_sort_key())
            initial_state = initial_state.union(
                affected_polls.groupBy(*_SERIES_KEY, "since").agg(initial_meeting)
            )
            polls = polls.union(affected_polls.select(*self._columns)).distinct()

        upserted = self.history.upsert(_with_previous_meeting(polls, initial_state))
        latest_poll = F.max_by(
            F.struct(*self.current.schema.names), _poll_sort_key()
        ).alias("last")
        self.current.upsert(
            upserted.groupBy(*_SERIES_KEY).agg(latest_poll).select("last.*")
        )

    def _from_then_on(self, late_series: DataFrame) -> DataFrame:
        pruning_filter = build_history_pruning_filter(late_series)

        def filter_affected_days(df: DataFrame) -> DataFrame:
            joined = lookup_join(
                df.filter(pruning_filter), late_series, _SERIES_KEY, "inner"
            )
            return joined.filter(F.col("day") >= _day("since.polled_at"))

        return self.history.rows_where(filter_affected_days).filter(
            _poll_sort_key() >= F.col("since")
        )


def _with_previous_meeting(polls: DataFrame, initial_state: DataFrame) -> DataFrame:
    """Add each poll's previous meeting, using ``initial_state`` for the first poll per series."""
    seed_time = (F.col("since.polled_at") - timedelta(seconds=1)).alias("polled_at")
    seed_rows = initial_state.select(*_SERIES_KEY, seed_time, "meeting_key")
    enriched = with_previous_meeting(
        polls.unionByName(seed_rows, allowMissingColumns=True)
    )
    return enriched.dropna(subset=["poll_id"]).withColumn("day", _day("polled_at"))

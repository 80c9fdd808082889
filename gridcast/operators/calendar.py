"""Calendar lookups for event names and the editions of an event."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.keys import EDITION_KEY, RACE_KEY


def get_named_races(calendar: DataFrame) -> DataFrame:
    """Return one row per calendar race, with its ``event_name``."""
    return calendar.select(*RACE_KEY, "event_name").distinct()


def attach_event_name(
    df: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``event_name``. Races not in the calendar are dropped, or kept with ``how='left'``."""
    return df.join(get_named_races(calendar), RACE_KEY, how)


def select_history(
    calendar: DataFrame, seasons: Iterable[int], event_name: str | None = None
) -> DataFrame:
    """Filter the calendar to the given seasons and, optionally, an exact event name."""
    history_df = calendar.filter(F.col("season").isin(list(seasons)))
    return (
        history_df
        if event_name is None
        else history_df.filter(F.col("event_name") == event_name)
    )


def select_first_editions(calendar: DataFrame) -> DataFrame:
    """Return one race per event and season, choosing the lowest round number."""
    return calendar.groupBy(*EDITION_KEY).agg(F.min("round_no").alias("round_no"))

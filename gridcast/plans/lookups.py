"""Look up standings and circuits, and resolve user requests to races."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.feature_sets import CIRCUIT, STANDINGS
from gridcast.keys import ENTRANT_KEY, RACE_KEY, SEASON_KEY
from gridcast.operators import events, standings
from gridcast.operators.calendar import get_named_races
from gridcast.operators.circuits import attach_circuit, attach_overtaking
from gridcast.operators.requests import expand_rounds
from gridcast.operators.skew import lookup_join
from gridcast.session import truncate_lineage
from gridcast.sources.tables import RaceTables


def flatten_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all standings documents to the driver, points and constructor of each valid entry."""
    parsed_docs = standings.parse_standings_documents(
        RaceTables(spark, data_dir).standings
    )
    return standings.explode_standings_entries(parsed_docs)


def constructor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points per constructor from each season's latest parseable standings."""
    parsed_docs = standings.parse_standings_documents(
        RaceTables(spark, data_dir).standings
    )
    entries = standings.explode_standings_entries(
        standings.select_latest_standings(parsed_docs)
    )
    return standings.constructor_points(entries)


def standings_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifier's points and the mean constructor total from the latest standings."""
    tables = RaceTables(spark, data_dir)
    qualifiers = tables.qualifying.select(*ENTRANT_KEY).distinct()
    enriched = standings.attach_season_standings(qualifiers, tables.standings)
    return enriched.select(*ENTRANT_KEY, *STANDINGS)


def standings_as_of_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualifier's points from the latest standings fetched before the race start."""
    tables = RaceTables(spark, data_dir)
    parsed_docs = truncate_lineage(
        standings.parse_standings_documents(tables.standings)
    )
    as_of_docs = standings.standings_as_of_start(tables.calendar, parsed_docs)
    points = parsed_docs.select("doc_id", standings.points_by_driver())
    points_by_race = lookup_join(as_of_docs, points, ["doc_id"], "inner")
    qualifiers = tables.qualifying.select(*ENTRANT_KEY).distinct()
    enriched = standings.attach_driver_points(qualifiers, points_by_race, RACE_KEY)
    return enriched.select(*ENTRANT_KEY, "doc_id", "driver_points")


def event_circuit_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's circuit and overtaking tier, each flagged as matched or defaulted."""
    tables = RaceTables(spark, data_dir)
    races = attach_circuit(get_named_races(tables.calendar), tables.circuits)
    tier_columns = ["first_word", "overtaking_tier", "tier_matched"]
    enriched = attach_overtaking(races, tables.tiers)
    return enriched.select(
        *RACE_KEY, "circuit_key", "circuit_matched", *CIRCUIT, *tier_columns
    )


def resolve_event_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested round to its event and that event's round in the previous season."""
    tables = RaceTables(spark, data_dir)
    resolved = events.resolve_by_round(
        tables.requests.dropna(subset=["round_no"]), tables.calendar
    )
    return resolved.select("request_id", "event_name", "previous_round")


def resolve_event_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first event whose name contains each request's text, and the match count."""
    tables = RaceTables(spark, data_dir)
    resolved = events.resolve_by_name(tables.requests, tables.calendar)
    return resolved.select("request_id", "matches", "round_no", "event_name")


def resolve_event_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's text to an event, using fuzzy matching to handle misspellings."""
    tables = RaceTables(spark, data_dir)
    resolved = events.resolve_fuzzy(tables.requests, tables.calendar)
    return resolved.select(
        "request_id", "method", "round_no", "event_name", "similarity"
    )


def history_rounds_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round in each historical season whose event matches each request's regex."""
    tables = RaceTables(spark, data_dir)
    return events.resolve_by_pattern(tables.requests, tables.calendar)


def expand_round_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand requested lists and ranges to one row per round, flagging rounds with results."""
    tables = RaceTables(spark, data_dir)
    races_with_results = tables.results.select(
        *RACE_KEY, F.lit(True).alias("classified")
    ).distinct()
    has_results = F.col("classified").isNotNull().alias("has_results")
    rounds = expand_rounds(tables.requests).join(races_with_results, RACE_KEY, "left")
    return rounds.select("request_id", "round_no", *SEASON_KEY, has_results)

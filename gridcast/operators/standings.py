"""Parse downloaded championship standings JSON into points per driver and constructor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.documents import once, parse_json_strict
from gridcast.functions.text import driver_code
from gridcast.keys import RACE_KEY, SEASON_KEY
from gridcast.operators.cleaning import fill_constants
from gridcast.operators.skew import with_previous_non_null, lookup_join

# The schemas cover only the fields that are read. Entries are parsed individually so that a
# malformed entry cannot invalidate the ones before it.
DOCUMENT_SCHEMA = """
    struct<MRData: struct<StandingsTable: struct<StandingsLists: array<struct<
        DriverStandings: array<string>>>>>>"""
ENTRY_SCHEMA = """
    points string, Driver struct<driverId: string, code: string>,
    Constructors array<struct<name: string>>"""
_POINTS_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"


def _parse_entry(raw: Column) -> Column:
    """Parse an entry into a struct of driver, points and constructor, or null if it is invalid."""
    team_name = F.get(raw["Constructors"], 0)["name"]
    has_required_fields = raw["Driver"]["driverId"].isNotNull() & team_name.isNotNull()
    entry = F.struct(
        driver_code(raw["Driver"]).alias("driver"),
        raw["points"].try_cast("double").alias("points"),
        team_name.alias("team_name"),
    )
    return F.when(has_required_fields & raw["points"].rlike(_POINTS_PATTERN), entry)


def parse_standings_documents(docs: DataFrame) -> DataFrame:
    """Parse each document's first standings list into ``entries``.

    The list is truncated at the first invalid entry. Documents left with no entries are dropped.
    """
    standings_lists = parse_json_strict("body", DOCUMENT_SCHEMA)["MRData"][
        "StandingsTable"
    ]["StandingsLists"]
    raw = F.transform(
        F.get(standings_lists, 0)["DriverStandings"],
        lambda entry: F.from_json(entry, ENTRY_SCHEMA),
    )
    entries = F.transform(raw, _parse_entry)
    invalid_flags = F.array_append(
        F.transform("entries", lambda entry: entry.isNull()), True
    )
    return (
        docs.select("doc_id", *SEASON_KEY, "fetched_at", once(entries).alias("entries"))
        .filter(F.get("entries", 0).isNotNull())
        .withColumn(
            "entries", F.slice("entries", 1, F.array_position(invalid_flags, True) - 1)
        )
    )


def select_latest_standings(parsed_docs: DataFrame) -> DataFrame:
    """Return the most recently fetched parsed document for each season."""
    latest = F.max_by(F.struct("doc_id", "entries"), F.struct("fetched_at", "doc_id"))
    return (
        parsed_docs.groupBy(*SEASON_KEY)
        .agg(latest.alias("newest"))
        .select(*SEASON_KEY, "newest.*")
    )


def explode_standings_entries(parsed_docs: DataFrame) -> DataFrame:
    """Explode each parsed document into one row per entry, numbered from 1."""
    exploded = parsed_docs.select(
        "doc_id", *SEASON_KEY, F.posexplode("entries").alias("index", "entry")
    )
    return exploded.select(
        "doc_id", (F.col("index") + 1).alias("entry_no"), *SEASON_KEY, "entry.*"
    )


def constructor_points(entries: DataFrame) -> DataFrame:
    """Sum points per document and constructor, using each driver's first listed constructor."""
    return entries.groupBy(*SEASON_KEY, "team_name", "doc_id").agg(
        F.count("*").alias("drivers"), F.sum("points").alias("points")
    )


def points_by_driver() -> Column:
    """Build a driver-to-points map from ``entries``, keeping the last entry for duplicate codes."""
    reversed_entries = F.reverse("entries")
    drivers = F.array_distinct(reversed_entries["driver"])
    indices = F.transform(
        drivers,
        lambda driver: F.array_position(reversed_entries["driver"], driver).cast("int"),
    )
    points = F.transform(
        indices, lambda index: F.element_at(reversed_entries["points"], index)
    )
    return F.map_from_arrays(drivers, points).alias("points_by_driver")


def attach_driver_points(
    df: DataFrame, standings: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``driver_points`` (0 for unlisted drivers) and any other columns of ``standings``.

    ``standings`` must have one :func:`points_by_driver` map per join key, such as a season or race.
    """
    points = F.coalesce(F.col("points_by_driver")[F.col("driver")], F.lit(0.0))
    joined = lookup_join(df, standings, on)
    return joined.withColumn("driver_points", points).drop("points_by_driver")


def constructor_mean() -> Column:
    """Return the mean of the constructors' point totals in a document's ``entries``."""
    total = F.aggregate("entries.points", F.lit(0.0), lambda acc, points: acc + points)
    return (total / F.size(F.array_distinct("entries.team_name"))).alias(
        "constructor_points"
    )


def attach_season_standings(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add driver and constructor points from the season's latest document, ignoring race dates."""
    latest = select_latest_standings(parse_standings_documents(docs))
    standings = latest.select(*SEASON_KEY, points_by_driver(), constructor_mean())
    return fill_constants(
        attach_driver_points(df, standings, SEASON_KEY), {"constructor_points": 0.0}
    )


def standings_as_of_start(calendar: DataFrame, parsed_docs: DataFrame) -> DataFrame:
    """As-of join each race that has a start time to the last ``doc_id`` fetched before it."""
    starts = (
        calendar.select(*RACE_KEY, F.col("starts_at").alias("at")).dropna().distinct()
    )
    fetches = parsed_docs.select(*SEASON_KEY, F.col("fetched_at").alias("at"), "doc_id")
    # Race starts have a null doc_id, so they sort before documents with the same timestamp.
    timeline = starts.unionByName(fetches, allowMissingColumns=True)
    filled = with_previous_non_null(
        timeline, SEASON_KEY, "at", ["doc_id"], F.col("doc_id"), "known_doc"
    )
    return filled.filter(F.col("doc_id").isNull()).select(
        *RACE_KEY, F.col("known_doc").alias("doc_id")
    )

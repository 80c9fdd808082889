"""Tests for parsing standings, using synthetic documents, some deliberately malformed."""

import json
from datetime import UTC, datetime, timedelta

from gridcast.operators import standings
from tests.helpers import make_df, values

NOON = datetime(2024, 5, 5, 12, tzinfo=UTC)


def entry(code, points, *teams, driver_id="someone"):
    return {
        "points": points,
        "Driver": {"driverId": driver_id, "code": code},
        "Constructors": [{"name": team} for team in teams],
    }


def body(*standings_lists):
    table = {
        "StandingsLists": [{"DriverStandings": entries} for entries in standings_lists]
    }
    return json.dumps({"MRData": {"total": "1", "StandingsTable": table}})


def documents(spark, *bodies):
    return make_df(
        spark, "standings_docs", "doc_id body", list(enumerate(bodies)), fetched_at=NOON
    )


def parse_standings_entries(docs_df):
    return standings.explode_standings_entries(
        standings.parse_standings_documents(docs_df)
    )


def test_points_per_driver_and_constructor(spark):
    entries = [
        entry("AAA", "25", "Red"),
        entry(None, "18", "Red", "Blue", driver_id="bravo"),
        entry("AAA", "15.5", "Blue"),
    ]
    docs_df = documents(spark, body([entry("OLD", "1", "Red")]), body(entries), None)
    quali_df = make_df(spark, "quali_results", "driver", [("AAA",), ("BRA",), ("OLD",)])
    enriched_df = standings.attach_season_standings(quali_df, docs_df)
    assert values(enriched_df, "driver driver_points constructor_points") == [
        ("AAA", 15.5, 29.25),
        ("BRA", 18, 29.25),
        ("OLD", 0, 29.25),
    ]


def test_parsing_stops_at_first_invalid_entry(spark):
    valid = entry("AAA", "+1.5", "Équipe")
    invalid_entries = [
        entry("BBB", "12,5", "Red"),
        entry("BBB", "1e2", "Red"),
        entry("BBB", "3\n", "Red"),
        entry("BBB", None, "Red"),
        entry("BBB", "3"),
        entry("BBB", "3", "Red", driver_id=None),
        {**valid, "Driver": "not an object"},
        {**valid, "Constructors": {"name": "not a list"}},
        "not an object",
        None,
    ]
    docs_df = documents(
        spark, *[body([valid, invalid, valid]) for invalid in invalid_entries]
    )
    assert values(
        parse_standings_entries(docs_df), "doc_id entry_no points team_name"
    ) == [(doc_id, 1, 1.5, "Équipe") for doc_id in range(len(invalid_entries))]


def test_invalid_documents_yield_no_entries(spark):
    entries = [entry("AAA", "1", "Red")]
    invalid_bodies = [
        None,
        "",
        "<html>",
        "[]",
        body(),
        body([], entries),
        body(entries)[:-1],
        body(entries) + "x",
    ]
    assert parse_standings_entries(
        documents(spark, *invalid_bodies, body(entries) + ',"x":1')
    ).isEmpty()


def test_first_list_is_parsed_when_later_list_is_malformed(spark):
    docs_df = documents(spark, body([entry("AAA", 7, "Red")], "not a list"))
    assert values(parse_standings_entries(docs_df), "driver points") == [("AAA", 7)]


def test_as_of_join_uses_latest_document_before_race_start(spark):
    minute = timedelta(minutes=1)
    fetches = [(5, NOON), (9, NOON), (1, NOON + 2 * minute)]
    docs_df = make_df(
        spark,
        "standings_docs",
        "doc_id fetched_at",
        fetches,
        body=body([entry("A", "1", "Red")]),
    )
    start_times = [
        NOON,
        NOON + minute,
        NOON + 2 * minute,
        NOON + timedelta(days=9),
        None,
    ]
    calendar_df = make_df(
        spark, "race_calendar", "round_no starts_at", list(enumerate(start_times))
    )
    as_of_df = standings.standings_as_of_start(
        calendar_df, standings.parse_standings_documents(docs_df)
    )
    assert values(as_of_df, "round_no doc_id") == [(0, None), (1, 9), (2, 9), (3, 1)]

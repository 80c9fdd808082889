"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from gridcast.keys import RACE_KEY
from gridcast.operators.forecasts import select_latest_run
from gridcast.operators.pruning import filter_by_keys
from gridcast.plans import features, files, laps, lookups, reports
from gridcast.sources.tables import RaceTables
from tests.helpers import make_df


@pytest.fixture
def explain(spark, tiny_dir, capsys):
    def get_formatted_plan(query):
        query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def find_scan_nodes(plan, table):
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


@pytest.mark.parametrize(
    "query",
    [features.hybrid_features, features.mean_history, features.weighted_history],
)
def test_session_and_season_filters_are_pushed_down_to_lap_scans(explain, query):
    scans = find_scan_nodes(explain(query), "laps")
    assert scans
    for scan in scans:
        pushed_filters = re.search("PushedFilters: (.*)", scan)[1]
        assert "EqualTo(session_type," in pushed_filters
        assert re.search(r"(In|EqualTo)\(season,", pushed_filters)


def test_filter_by_keys_pushes_down_range_predicates(explain):
    def read_laps_for_two_rounds(spark, data_dir):
        races_df = make_df(spark, "race_calendar", "round_no", zip([2, 4]))
        return filter_by_keys(RaceTables(spark, data_dir).laps, races_df, RACE_KEY)

    (scan,) = find_scan_nodes(explain(read_laps_for_two_rounds), "laps")
    assert (
        "GreaterThanOrEqual(round_no,2)" in scan
        and "LessThanOrEqual(season,2024)" in scan
    )


def test_scans_prune_unused_columns(explain):
    (lap_scan,) = find_scan_nodes(explain(laps.quali_grid), "laps")
    assert "stint" not in lap_scan and "pit_in_ms" not in lap_scan
    (forecast_scan,) = find_scan_nodes(
        explain(reports.forecast_race_report), "forecasts"
    )
    assert "hist_lap_s" not in forecast_scan and "tree_score" not in forecast_scan


@pytest.mark.parametrize("query", [laps.race_lap_summary, laps.quali_grid])
def test_laps_are_aggregated_before_shuffle(explain, query):
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", explain(query))
    assert len(exchange_inputs) == 2
    assert not any("lap_number" in columns for columns in exchange_inputs)


def test_documents_are_parsed_once(explain):
    assert explain(lookups.flatten_standings).count('{"document":') == 1
    assert (
        explain(files.read_prediction_files).count("regexp_extract_all(regexp_replace(")
        == 1
    )


def test_top_ten_uses_window_group_limit(explain):
    assert "WindowGroupLimit" in explain(reports.predicted_top_ten)


def test_select_latest_run_uses_single_shuffle(explain):
    plan = explain(
        lambda spark, data_dir: select_latest_run(RaceTables(spark, data_dir).forecasts)
    )
    assert plan.count(") Exchange\n") == 1 and "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "query", [lookups.standings_as_of_race, features.hybrid_features]
)
def test_lookup_tables_are_not_replicated_before_join(explain, query):
    assert not re.search(r"explode\((\[|sequence|org.apache)", explain(query))

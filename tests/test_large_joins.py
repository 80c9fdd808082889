"""Tests that tables that grow with the input are not broadcast or sorted in too few partitions."""

from itertools import product

from gridcast.operators import live_races, race_craft
from gridcast.operators.forecasts import select_labelled_forecasts
from gridcast.plans import files, forecasts
from gridcast.session import truncate_lineage
from gridcast.sources.tables import RaceTables
from tests.helpers import assert_same_rows, make_df, values


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_live_and_landed_laps_are_not_broadcast(spark, tiny_dir):
    tables = RaceTables(spark, tiny_dir)
    race_polls_df = live_races.filter_race_polls(tables.polls)
    matched_df = live_races.match_polls_to_races(race_polls_df, tables.calendar)
    live_laps_df = live_races.get_latest_live_laps(
        race_polls_df, truncate_lineage(matched_df)
    )
    assert "Broadcast" not in get_physical_plan(matched_df) + get_physical_plan(
        live_laps_df
    )
    comparison_plan = get_physical_plan(
        live_races.compare_laps(truncate_lineage(live_laps_df), tables.laps)
    )
    assert "BuildLeft" not in comparison_plan


def test_result_file_discrepancies_avoids_broadcast_join(spark, tiny_dir):
    assert "Broadcast" not in get_physical_plan(
        files.result_file_discrepancies(spark, tiny_dir)
    )


def test_ranking_partitions_scale_with_lap_count(spark, tiny_dir):
    laps_df = RaceTables(spark, tiny_dir).detailed_laps
    baseline_df, doubled_df = (
        race_craft.places_gained(df, 500) for df in (laps_df, laps_df.union(laps_df))
    )
    assert (
        doubled_df.rdd.getNumPartitions()
        >= 2 * baseline_df.rdd.getNumPartitions() - 1
        > 8
    )
    assert_same_rows(doubled_df, baseline_df)


def test_labelling_does_not_broadcast_forecasts_or_results(spark, tiny_dir):
    assert "Broadcast" not in get_physical_plan(
        forecasts.labelled_update_rows(spark, tiny_dir)
    )


def test_labelling_partitions_scale_with_forecast_count(spark, monkeypatch):
    monkeypatch.setattr("gridcast.operators.forecasts.TASK_ROWS", 200, raising=False)
    result_rows = [
        (race, f"D{position:02}", position)
        for race, position in product(range(100), range(20))
    ]
    forecast_rows = [
        (race, driver, run, float(run))
        for (race, driver, _), run in product(result_rows, (1, 2))
    ]
    forecasts_df = make_df(
        spark,
        "forecasts",
        "round_no driver run_id grid_position",
        forecast_rows + forecast_rows[:40],
    )
    results_df = make_df(
        spark,
        "race_results",
        "round_no driver finish_position",
        result_rows + result_rows[:20],
    )

    labelled_df = select_labelled_forecasts(forecasts_df, results_df, ["grid_position"])
    assert max(labelled_df.rdd.glom().map(len).collect()) <= 200
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(labelled_df)
    actual = values(labelled_df, "round_no driver finish_position grid_position")
    assert sorted(actual) == [(*row, 2.0) for row in result_rows]

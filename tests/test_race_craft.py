"""Tests for tyre wear, overtakes and live lap reconciliation using hand-checkable synthetic races."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from gridcast.operators import race_craft
from gridcast.plans.laps import reconcile_live_laps
from gridcast.sources.csv_tables import read_table_csv
from gridcast.sources.schemas import LAP_DETAILS, SCHEMAS
from tests.helpers import make_df, append_table_file, records, values

DETAILED_LAPS_SCHEMA = f"{SCHEMAS['laps']}, {LAP_DETAILS}"
START = datetime(2024, 5, 5, 23, tzinfo=UTC)


def test_tyre_wear_excludes_opening_pit_and_outlier_laps(spark):
    stint1_ms = [95_000, 90_000, 90_200, 90_400, 97_000]
    stint2_ms = [99_000, 89_100, 89_200, 3_600_000, None, 89_500]
    laps = [
        (1 + i, ms, 1, 1 + i, 5 if i == 4 else None, "nan")
        for i, ms in enumerate(stint1_ms)
    ]
    laps += [
        (6 + i, ms, 2, 1 + i, None, " soft" if i else None)
        for i, ms in enumerate(stint2_ms)
    ]
    columns = "lap_number lap_ms stint tyre_life pit_in_ms compound"
    laps_df = make_df(
        spark,
        DETAILED_LAPS_SCHEMA,
        columns,
        laps + laps[:3],
        session_type="R",
        driver_number="7",
    )
    stints_df = race_craft.stint_summary(laps_df)
    assert values(stints_df, "stint compound first_lap lap_count") == [
        (1, None, 1, 5),
        (2, "SOFT", 6, 6),
    ]
    assert values(stints_df, "stint avg_lap_s wear_s_per_lap") == [
        pytest.approx((1, 90.2, 0.2)),
        pytest.approx((2, 267.8 / 3, 0.1)),
    ]


def test_places_gained_counts_only_on_track_overtakes(spark):
    second_laps = {
        1: [("1", 3, 5), ("2", 1, None), ("3", 2, None)],
        2: [("2", 1, None), ("3", 2, None)],
        3: [("1", 1, None), ("2", 3, None), ("3", 2, None)],
    }
    laps = [
        (round_no, 1, str(car), car, None)
        for round_no in second_laps
        for car in (1, 2, 3)
    ]
    laps += [
        (round_no, 2, *lap)
        for round_no, race_laps in second_laps.items()
        for lap in race_laps
    ]
    columns = "round_no lap_number driver_number track_position pit_in_ms"
    gains_df = race_craft.places_gained(
        make_df(spark, DETAILED_LAPS_SCHEMA, columns, laps, session_type="R")
    )
    leader_pits, leader_retires, overtake = values(
        gains_df, "round_no compared_laps places_gained"
    )
    assert (leader_pits, leader_retires, overtake) == ((1, 2, 0), (2, 2, 0), (3, 3, 1))


def test_live_laps_are_matched_to_latest_race_at_same_circuit(spark, tmp_path):
    def poll(poll_id, offset_hours, *laps, circuit="Harbour"):
        fields = ("driver_number", "lap_number", "lap_ms", "pit_in")
        session = {
            "circuit_short_name": circuit,
            "session_name": "Race",
            "status": "ongoing",
        }
        payload = json.dumps([dict(zip(fields, lap)) for lap in laps])
        return poll_id, START + timedelta(hours=offset_hours), [session], payload

    races = [(1, START - timedelta(hours=1)), (2, START), (3, START), (4, None)]
    append_table_file(
        tmp_path,
        "race_calendar",
        records("round_no starts_at", races, event_name="Harbour Cup"),
    )
    polls = [
        poll(1, 0, (7, 1, 1, False), (7, 2, "90", "true"), (9, 1, 90, True)),
        poll(2, 24, ("7", 1, 94, True), (7, "3", 90, False)),
        poll(3, 24.01, (7, 3, 90, False)),
        poll(4, 1, (7, 3, 90, False), circuit="harbour"),
    ]
    append_table_file(
        tmp_path,
        "timing_polls",
        records("poll_id polled_at sessions payload", polls + polls),
    )
    laps = [(2, "7", 1), (2, "7", 2), (2, "7", 3), (2, "8", 1), (1, "7", 1)]
    append_table_file(
        tmp_path,
        "laps",
        records("round_no driver_number lap_number", laps, session_type="R", lap_ms=90),
    )

    reconciled_df = reconcile_live_laps(spark, tmp_path, output=tmp_path)
    assert values(reconciled_df, " ".join(reconciled_df.columns[2:])) == [
        (2, "7", 2, 0, 1, 4, 1),
        (2, "8", 0, 0, 1, None, 0),
        (2, "9", 0, 1, 0, None, 0),
    ]
    assert values(
        read_table_csv(spark, f"{tmp_path}/polls_without_race"), "poll_id"
    ) == [(3,), (4,)]

"""Tests for the files written by the ingestion and export jobs."""

from pathlib import Path

import pyarrow.compute as pc

from gridcast.plans import features, laps
from gridcast.sources.csv_tables import read_table_csv
from tests.helpers import assert_same_rows, csv_tables, records, sample, values


def test_lap_ingestion_is_idempotent(spark, tiny_dir, tmp_path):
    first_result = laps.ingest_laps(spark, tiny_dir, output=tmp_path).toArrow()
    assert_same_rows(laps.ingest_laps(spark, tiny_dir, output=tmp_path), first_result)
    session_partitions = {
        path.name for path in (tmp_path / "laps" / "season=2023").iterdir()
    }
    assert session_partitions == {"session_type=Q", "session_type=R"}


def test_training_export_filters_by_event_and_seasons(spark, tiny_dir, tmp_path):
    all_events_df = features.circuit_training_sets(spark, tiny_dir).filter(
        "season >= 2022"
    )
    event = values(all_events_df, "event_name")[-1][0]
    event_df = features.circuit_training_sets(
        spark, tiny_dir, seasons=[2022, 2023, 2024], event=event, output=tmp_path
    )
    assert_same_rows(event_df, all_events_df.filter(all_events_df.event_name == event))
    tables = csv_tables(tmp_path / "circuit_training")
    assert len({Path(name).name for name in tables}) == 1
    assert sum(len(lines) - 1 for lines in tables.values()) == event_df.count()

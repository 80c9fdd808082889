"""Tests that tables written and read directly by tasks match Spark's built-in CSV source."""

import pytest
from pyspark.errors import PySparkException

from gridcast.sources import csv_tables
from tests.helpers import assert_same_rows, make_df, values

SCHEMA = (
    "series_id bigint, season int, round_no int, place int, score double, driver string"
)

# Synthetic edge cases for CSV quoting, escaping, whitespace and null handling.
TEXTS = [
    " São, Q ",
    'a "b"',
    "line\nbreak",
    "back\\slash\\",
    "",
    None,
    "#1",
    "\t",
    "end ",
]


def make_edge_case_df(spark):
    scores = [1e-9, None, 2.5]
    rows = [
        ([1, 2, None][n % 3], n, scores[n // 3], text) for n, text in enumerate(TEXTS)
    ]
    return make_df(spark, SCHEMA, "round_no place score driver", rows)


def read_folder_contents(folder):
    files = folder.rglob("*.csv")
    return sorted(
        (str(path.parent.relative_to(folder)), path.read_bytes()) for path in files
    )


def test_multi_file_table_is_fully_overwritten(spark, tmp_path):
    for df in (make_edge_case_df(spark), make_edge_case_df(spark).filter("place = 0")):
        csv_tables.write_partitions_csv(
            df, f"{tmp_path}/all", ["season"], file_by=["place"]
        )
        assert_same_rows(
            csv_tables.read_table_csv(spark, f"{tmp_path}/all", df.schema), df
        )


def test_race_tables_round_trip_without_driver_side_file_listing(spark, tmp_path):
    df = make_edge_case_df(spark)
    for expected_df in (df.limit(0), df):
        csv_tables.write_race_tables(expected_df, f"{tmp_path}/races", ["place"])
        actual_df = csv_tables.read_race_tables(spark, f"{tmp_path}/races", df.schema)
        assert actual_df.inputFiles() == []
        assert_same_rows(actual_df, expected_df)
    with pytest.raises(PySparkException, match="another layout"):
        csv_tables.read_race_tables(
            spark, f"{tmp_path}/races", df.drop("score").schema
        ).collect()

"""Tests for column functions on synthetic values, including malformed input."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridcast.functions import documents, names, numbers, text, times
from tests.helpers import make_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, inputs, data_type="string"):
        df = make_df(
            spark, f"value {data_type}", "value", [(value,) for value in inputs]
        )
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_normalize_key_trims_unicode_whitespace_and_uppercases(apply):
    raw_keys = [" abc\t", "\xa0édo　", "a b", " \t\n", "", None]
    assert apply(text.normalize_key, raw_keys) == [
        "ABC",
        "ÉDO",
        "A B",
        None,
        None,
        None,
    ]
    assert apply(text.normalize_key, [44], "int") == ["44"]


def test_first_word_skips_leading_space(apply):
    assert apply(text.first_word, ["  Port\tAsh", "São Q", " "]) == ["Port", "São", ""]


def test_parse_number_accepts_only_finite_decimals(apply):
    assert apply(numbers.parse_number, ["3", " 3.0\t", "-.5", "1e2", "4."]) == [
        3,
        3,
        -0.5,
        100,
        4,
    ]
    invalid_inputs = ["", "nan", "inf", "DNF", "3d", "0x1p1", "1e999", "1,5", None]
    assert apply(numbers.parse_number, invalid_inputs) == [None] * len(invalid_inputs)


def test_strict_bigint_cast_accepts_only_in_range_integers(apply):
    inputs = ["7", "-7", "7.0", "true", '"7"', "9" * 30]
    parsed = apply(
        lambda json_col: documents.cast_variant_strict(
            F.parse_json(json_col), "bigint"
        ),
        inputs,
    )
    assert parsed == [7, -7, None, None, None, None]


def test_non_finite_values_become_null(apply):
    inputs = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(numbers.finite, inputs, "double") == [1.5, None, None, None, None]


def test_blending_computes_weighted_average_and_validates_weight(spark):
    tree_score, net_score = F.lit(4.0), F.lit(9.0)
    blended_df = spark.range(1).select(
        numbers.blend_predictions(tree_score, net_score),
        numbers.blend_predictions(tree_score, net_score, 0.6),
        numbers.blend_target(F.lit(10.0), F.lit(2), 0.25),
    )
    assert tuple(blended_df.first()) == pytest.approx((6.5, 7.0, 8.0))
    with pytest.raises(ValueError, match="between 0 and 1"):
        numbers.blend_target(tree_score, net_score, 1.5)


def test_duration_seconds_includes_minutes_and_fractional_seconds(apply):
    durations = [timedelta(minutes=1, seconds=31.456), timedelta(days=1), None]
    assert apply(times.duration_seconds, durations, "interval day to second") == [
        91.456,
        86400,
        None,
    ]


def test_formats_timestamps_in_utc_truncated_to_seconds(apply):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 59, 999999, UTC),
        datetime(2024, 11, 3, 4, 0, 0, 0, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    expected = [timestamp.strftime("%Y-%m-%d %H:%M:%S") for timestamp in timestamps]
    assert apply(times.utc_text, [*timestamps, None], "timestamp") == [*expected, None]


def test_race_slug_in_default_and_strict_modes(apply):
    assert apply(names.race_slug, [" São Q (wet)"]) == ["_São_Q_(wet)"]
    assert apply(lambda name: names.race_slug(name, strict=True), ["São Q_a-1."]) == [
        "SoQ_a-1"
    ]


def test_folder_labels_are_path_safe_and_unique(apply):
    events = ["A_Cup", "A Cup", "São", "So", "", "..", "a/b", "x" * 300, "x" * 301]
    labels = apply(names.folder_label, events)
    assert labels[0] == "A_Cup"
    assert len(set(labels)) == len(events)
    assert all(
        label.isascii() and "/" not in label and 0 < len(label) < 128
        for label in labels
    )


def test_parses_race_from_file_name(apply):
    def parse_race(file_name):
        return F.struct(
            *names.race_from_filename(file_name, names.PREDICTION_FILE).values()
        )

    (race,) = apply(parse_race, ["2024_predicted_São Q_Cup.csv"])
    assert tuple(race) == (2024, "São Q_Cup", "São Q Cup")


def split_csv(document):
    def parse_fields(line):
        return F.transform(documents.split_csv_fields(line), documents.csv_value)

    return F.transform(documents.split_csv_lines(document), parse_fields)


def test_csv_parsing_matches_stdlib_reader(apply):
    rng = random.Random(1)
    texts = []
    for _ in range(300):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        for _ in range(rng.randrange(5)):
            field_lengths = [rng.randrange(4) for _ in range(rng.randrange(5))]
            writer.writerow(
                ["".join(rng.choices('aé ,"\n\r', k=n)) for n in field_lengths]
            )
        texts.append(buffer.getvalue())
    texts += ['5" tyre,b\nc,d', 'a,"never closed\nb']
    expected = [
        [row for row in csv.reader(io.StringIO(t, newline="")) if row] for t in texts
    ]
    assert apply(split_csv, texts) == expected


def test_csv_parsing_handles_long_fields_and_byte_order_mark(apply):
    note = 'a ""b"", ' * 30_000
    (lines,) = apply(split_csv, [f'﻿Driver,Note\nAAA,"{note}"'])
    assert lines == [["Driver", "Note"], ["AAA", note.replace('""', '"')]]


def test_parse_json_strict_rejects_malformed_input_and_trailing_content(apply):
    texts = [" [1, 2] ", "[1, 2", "[1] x", "[1]}", "['1']", "", "null", None]
    texts += ['[1],"b":2', '[1],"complete":true}', "[1],[2]", "[1]]"]
    parsed = apply(
        lambda json_col: documents.parse_json_strict(json_col, "array<int>"), texts
    )
    assert parsed == [[1, 2], *[None] * 11]

"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest

from gridcast.plans import laps, reports
from gridcast.plans.common_sql import LAPS, MATCHED
from gridcast.streaming.feed_sql import LIVE_RECORDS
from tests.helpers import run_sql


def assert_is_quantile(estimate, sorted_values, percentile):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance
        <= percentile / 100 * len(sorted_values)
        <= max_rank + tolerance
    )


def test_lap_time_quantiles(spark, awkward_dir):
    exact_sql = f"""
        SELECT list(lap_ms ORDER BY lap_ms) AS times FROM {LAPS}
        WHERE session_type = 'R' AND lap_ms IS NOT NULL
        GROUP BY series_id, season ORDER BY series_id, season"""
    approx_rows = sorted(laps.approx_lap_time_quantiles(spark, awkward_dir).collect())
    for row, times in zip(
        approx_rows, run_sql(awkward_dir, exact_sql)["times"].to_pylist(), strict=True
    ):
        assert (row.timed_laps, row.mean_lap_s) == (
            len(times),
            pytest.approx(fmean(times) / 1000),
        )
        for percentile in (10, 50, 90, 99):
            assert_is_quantile(row[f"p{percentile}_ms"], times, percentile)


def test_forecast_error_quantiles(spark, awkward_dir):
    exact_sql = f"""
        SELECT list_sort(list(abs(score - finish_position))) AS found FROM {MATCHED}
        GROUP BY season ORDER BY season"""
    approx_rows = sorted(
        reports.approx_forecast_error_quantiles(spark, awkward_dir).collect()
    )
    for row, errors in zip(
        approx_rows, run_sql(awkward_dir, exact_sql)["found"].to_pylist(), strict=True
    ):
        assert (row.matched, row.mae) == (len(errors), pytest.approx(fmean(errors)))
        for percentile in (50, 90, 99):
            assert_is_quantile(row[f"p{percentile}_error"], errors, percentile)


def test_distinct_timing_laps(spark, awkward_dir):
    exact_sql = f"""
        SELECT series_id, count(*) AS records, count(DISTINCT (
            meeting_key, session_name, record['driver_number'], record['lap_number'])) AS laps
        FROM {LIVE_RECORDS}
        WHERE record['driver_number'] IS NOT NULL AND record['lap_number'] IS NOT NULL
        GROUP BY series_id ORDER BY series_id"""
    approx_rows = sorted(laps.approx_distinct_timing_laps(spark, awkward_dir).collect())
    for row, expected in zip(
        approx_rows, run_sql(awkward_dir, exact_sql).to_pylist(), strict=True
    ):
        assert (row.series_id, row.records) == (
            expected["series_id"],
            expected["records"],
        )
        assert row.distinct_laps == pytest.approx(expected["laps"], rel=0.05, abs=2)

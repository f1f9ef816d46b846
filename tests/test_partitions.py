"""Queries over a time range read only the days that can match."""

from __future__ import annotations

import contextlib
import io

import pytest

from sensorlens.operators import filters
from sensorlens.plans import columns, common, filtering, timeseries

QUERIES = [filtering.filter_compare, filtering.filter_time_range, filtering.filter_relative_range, filtering.filter_expression,
           filtering.cross_filter, filtering.virtual_dataset, timeseries.join_time_offsets, timeseries.period_over_period,
           columns.filter_holiday_window]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_day_partitions_are_pruned(spark, small_dir, query):
    scans = [part for part in _plan(query(spark, small_dir)).split("FileScan")[1:] if "metrics-by-day" in part]
    assert scans
    for scan in scans:
        filters = scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
        assert "day#" in filters and "20" in filters  # a bound on the day, not only that it is known


def test_ranges_keep_every_row_they_hold(spark, small_dir):
    since, until = "2026-07-01 12:00:00", "2026-07-03 00:00:00"
    within = lambda df: df.where(f"date >= '{since}' AND date < '{until}'")
    few = common.metrics_within(spark, small_dir, (since, until))
    assert within(few).count() == within(common.metrics(spark, small_dir)).count() > 0
    assert {str(r.day) for r in few.select("day").distinct().collect()} <= {"2026-07-01", "2026-07-02", "2026-07-03"}


@pytest.mark.parametrize("grain", ["PT1H", "P1D", "P1W", "P1W_SUNDAY", "P1W_ENDING_SATURDAY", "P1M", "P3M", "P1Y"])
def test_bucketed_ranges_find_all_their_days(spark, small_dir, grain):
    rows = common.metrics_within(spark, small_dir, (None, None))
    count = lambda partition: filters.filter_time_range(rows, "date", "2026-05-06 12:00:00", "2026-07-08 12:00:00", grain, partition).count()
    assert count("day") == count(None)

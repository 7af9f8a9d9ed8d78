"""Odd pages and files, statistics, and plans of range reads, with rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hourly_archive.functions.urls import tier_from_url
from hourly_archive.operators import revisions, statistics, stored, tiers
from pyspark.sql import functions as F

from .page_fixtures import grid_line

STORED = "series_id string, Date timestamp_ntz, Values double, datatype string"
COMPACT_PAGES = "series_id string, tier string, month date, page_id long, fetched_at timestamp_ntz, lines array<string>"


def hour(day: int, at: int = 0) -> dt.datetime:
    return dt.datetime(2024, 2, day, at)


def test_empty_table_rows_give_no_months(spark):
    html = "<table><tr></tr><tr><td>2020</td><td></td><td>1</td><td>x</td></tr></table>"
    page = spark.createDataFrame([(1, "A", "F", hour(1), html)], "index_id long, series_id string, tier string, fetched_at timestamp_ntz, html string")
    assert [(r.year, r.month_no) for r in tiers.availability_cells(page).collect()] == [(2020, 1)]


def test_url_may_end_in_its_tier(spark):
    urls = spark.createDataFrame([("https://h/hx_final",), ("https://h/hx_final/202001/index.html",), ("https://h/hx_finals",)], "url string")
    assert [r[0] for r in urls.select(tier_from_url(F.col("url"))).collect()] == ["F", "F", None]


def test_period_statistics(spark):
    rows = [("A", hour(1, 0), -60), ("A", hour(1, 1), -60), ("A", hour(2), 30)]
    out = statistics.period_statistics(spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, value int"))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("A", "day", dt.date(2024, 2, 1), 2, 24, -60.0, -60, -60, hour(1), 2),
        ("A", "day", dt.date(2024, 2, 2), 1, 24, 30.0, 30, 30, hour(2), 0),
        ("A", "month", dt.date(2024, 2, 1), 3, 29 * 24, -30.0, -60, 30, hour(1), 2),
        ("A", "year", dt.date(2024, 1, 1), 3, 366 * 24, -30.0, -60, 30, hour(1), 2),
    ]


def test_revision_changes_skip_gaps_and_other_tiers(spark):
    values = [("RT", -5), ("RT", None), ("P", 7), ("RT", -5), ("RT", -9)]
    line = lambda value: [grid_line(1, [value] + [None] * 23)]
    rows = [("A", tier, dt.date(2024, 2, 1), page, hour(page + 1), line(value)) for page, (tier, value) in enumerate(values)]
    out = revisions.page_revision_changes(spark.createDataFrame(rows, COMPACT_PAGES)).collect()
    assert [tuple(r) for r in out] == [("A", dt.date(2024, 2, 1), "RT", hour(1), 4, hour(5), 3, -5, -9)]


def test_range_reads_never_broadcast_the_months_of_requests(spark):
    requests = spark.createDataFrame([(1, "A", dt.date(1957, 1, 1), dt.date(2026, 1, 1))], "request_id long, series_id string, start_date date, end_date date")
    hours = spark.createDataFrame([("A", hour(1), -12.0, "F"), ("B", hour(1), -12.0, "F")], STORED)
    out = stored.slice_range(stored.clean_readings(stored.requested_rows(hours, requests)), requests)
    assert [(r.series_id, r.ts, r.value) for r in out.collect()] == [("A", hour(1), -12)]
    assert "BroadcastHashJoin" not in out._jdf.queryExecution().executedPlan().toString()

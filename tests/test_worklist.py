"""The refresh work list on a small made-up archive."""

from __future__ import annotations

import datetime as dt

import pytest

from hourly_archive.functions.dates import check_date_text
from hourly_archive.operators import requests, tiers, worklist

STORED_SCHEMA = "series_id string, Date timestamp_ntz, `Values` double, datatype string"
REQUEST_SCHEMA = "request_id bigint, series_id string, starttime string, endtime string, requested_at timestamp_ntz"
AS_OF = dt.datetime(2026, 6, 18, 12, 0)


def _month_rows(year, month, tier, skip=()):
    rows, t = [], dt.datetime(year, month, 1)
    while t.month == month:
        if t not in skip:
            rows.append(("S", t, -7.0, tier))
        t += dt.timedelta(hours=1)
    return rows


def test_missing_stale_and_open_months(spark):
    stored = spark.createDataFrame(
        _month_rows(2021, 1, "P") + _month_rows(2021, 2, "P", skip={dt.datetime(2021, 2, 9, 9)}) + _month_rows(2021, 3, "RT"),
        STORED_SCHEMA,
    )
    catalog = tiers.catalog_from_text(
        spark.createDataFrame(
            [("S", "F", "2000-01", "2020-06"), ("S", "P", "2020-07", "2021-12")],
            "series_id string, datatype string, starttime string, endtime string",
        )
    )
    registry = spark.createDataFrame(
        [("S", "demo", "https://example.test/s", "nT", "2000-01", None)],
        "series_id string, label string, base_url string, unit string, first_month string, last_month string",
    )
    valid = requests.valid_requests(
        spark.createDataFrame(
            [(1, "S", "2021-01-01", "2021-04-15", AS_OF), (2, "S", "2026-05-20", "2026-09-01", AS_OF), (3, "S", "2021-1-1", "2021-01-31", AS_OF)],
            REQUEST_SCHEMA,
        )
    )
    rows = worklist.refresh_worklist(stored, catalog, valid, registry, AS_OF).collect()
    got = {(r["month"], r["tier"], tuple(r["reasons"])): r["url"] for r in rows}
    assert got == {
        (dt.date(2021, 2, 1), "P", ("missing",)): "https://example.test/s/hx_provisional/202102/index.html",
        (dt.date(2021, 3, 1), "P", ("stale",)): "https://example.test/s/hx_provisional/202103/index.html",
        (dt.date(2021, 4, 1), "P", ("missing",)): "https://example.test/s/hx_provisional/202104/index.html",
        (dt.date(2026, 5, 1), "RT", ("missing",)): "https://example.test/s/hx_realtime/202605/index.html",
        (dt.date(2026, 6, 1), "RT", ("missing", "open")): "https://example.test/s/hx_realtime/202606/index.html",
    }


def test_scalar_date_check():
    assert check_date_text("2020-1-5") == dt.date(2020, 1, 5)
    for bad in ("2021-02-29", "2020/01/05", " 2020-01-05", "", None):
        with pytest.raises(ValueError):
            check_date_text(bad)

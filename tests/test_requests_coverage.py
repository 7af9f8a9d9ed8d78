"""Request validation, spines and coverage on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hourly_archive.operators import requests

REQUEST_SCHEMA = "request_id bigint, series_id string, starttime string, endtime string, requested_at timestamp_ntz"
STORED_SCHEMA = "series_id string, Date timestamp_ntz, `Values` double, datatype string"
NOW = dt.datetime(2026, 6, 18, 12, 0)


def _requests(spark, rows):
    return spark.createDataFrame([(i, s, a, b, NOW) for i, s, a, b in rows], REQUEST_SCHEMA)


def test_validation_reasons(spark):
    rows = [
        (1, "S", "2020-1-5", "2020-01-06"),
        (2, "S", "2021-02-29", "2021-03-01"),
        (3, "S", "2020/01/05", "2020-01-06"),
        (4, "S", " 2020-01-05", "2020-01-06"),
        (5, "S", "2020-01-05", ""),
        (6, "S", "2020-01-07", "2020-01-05"),
        (7, "S", None, "2020-01-05"),
        (8, "UNKNOWN", "2024-02-29", "2024-02-29"),
    ]
    out = {r["request_id"]: (r["start_date"], r["error"]) for r in requests.validate_requests(_requests(spark, rows)).collect()}
    assert out[1] == (dt.date(2020, 1, 5), None)
    assert out[2][1] == "bad_start" and out[3][1] == "bad_start" and out[4][1] == "bad_start"
    assert out[5][1] == "bad_end"
    assert out[6][1] == "reversed"
    assert out[7][1] == "bad_start"
    assert out[8] == (dt.date(2024, 2, 29), None)


def test_spines_cover_whole_end_day(spark):
    valid = requests.valid_requests(_requests(spark, [(1, "S", "2024-02-29", "2024-02-29"), (2, "S", "2023-12-20", "2024-01-15")]))
    hours = requests.hourly_spine(valid).groupBy("request_id").agg(F.count("*").alias("n"), F.max("ts").alias("last"))
    got = {r["request_id"]: (r["n"], r["last"]) for r in hours.collect()}
    assert got[1] == (24, dt.datetime(2024, 2, 29, 23))
    assert got[2] == (27 * 24, dt.datetime(2024, 1, 15, 23))
    years = sorted(r["year"] for r in requests.touched_years(valid).where("request_id = 2").collect())
    assert years == [2023, 2024]
    months = {r["month"]: r["expected_hours"] for r in requests.monthly_spine(valid).where("request_id = 2").collect()}
    assert months == {dt.date(2023, 12, 1): 12 * 24, dt.date(2024, 1, 1): 15 * 24}


def _stored_full(spark, year_months, skip=(), series="S"):
    rows = []
    for (y, m) in year_months:
        day = dt.datetime(y, m, 1)
        while day.month == m:
            for h in range(24):
                t = day + dt.timedelta(hours=h)
                if t not in skip:
                    rows.append((series, t, -5.0, "F"))
            day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, STORED_SCHEMA)

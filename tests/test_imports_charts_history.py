"""Flat yearly files, chart points, tier histories, storms and forecasts, against rows written by hand."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from hourly_archive.operators import charts, forecast, storm_course, tier_history, yearly_text

FILES = "file_id long, series_id string, path string, body string, modified_at timestamp_ntz"


def test_flat_files_line_by_line(spark):
    """The files' texts, broken lines included, are made up for the test."""
    body = "\r\n".join(
        [
            "Date\tValues\tdatatype",
            "2020-03-01 05:00:00\t-12.0\tF",
            "2020-03-01 05:00:00\t-13\tP",  # the later line of one hour wins
            "2020-03-01 06:00:00\t\tF",
            "2020-03-01 07:00:00\t9999\tF",
            "",
            "Date\tValues\tdatatype",
            "2020-02-30 05:00:00\t1\tF",
            "2020-03-01 24:00:00\t1\tF",
            "2020-03-01 08:30:00\t1\tF",
            "2020/03/01 05:00\t1\tF",
            "2020-03-01 08:00:00\tn/a\tF",
            "2020-03-01 08:00:00\t.0\tF",
            " 2020-03-01 08:00:00\t1\tF",
            "2020-03-01 08:00:00\t1\tf",
            "2020-03-01 09:00:00\t-9999.0\tRT",
            "2020-03-01 10:00:00\t1",
        ]
    )
    old, new = dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)
    files = spark.createDataFrame(
        [
            (1, "S", "/a/hx_2020.txt", body, new),
            (2, "S", "/b/hx_2020.txt", "2020-03-01 05:00:00\t5\tF\n2020-03-01 06:00:00\t6\tF", old),
            (3, "T", "/b/hx_2020.txt", "2020-03-01 05:00:00\t5\tF\n2020-03-01 06:00:00\t6\tF\r", old),
            (4, "T", "/c", None, new),
            (5, "T", "/c", "", new),
        ],
        FILES,
    )
    lines = yearly_text.file_lines(files)
    rejected = {(r.file_id, r.line_no) for r in yearly_text.rejected_lines(lines).collect()}
    assert rejected == {(1, n) for n in (8, 9, 10, 11, 12, 13, 14, 15, 17)} | {(3, 2)}
    at = lambda h: dt.datetime(2020, 3, 1, h)
    expected = {("S", at(5), -13, "P", 1), ("S", at(6), 6, "F", 2), ("S", at(9), -9999, "RT", 1), ("T", at(5), 5, "F", 3)}
    assert {tuple(r) for r in yearly_text.newest_lines(lines).collect()} == expected


def test_files_of_one_block_are_cut_by_several_tasks(spark):
    rows = [(i, "S", "/a/hx_2020.txt", "2020-03-01 05:00:00\t5\tF", dt.datetime(2021, 1, 1)) for i in range(600)]
    lines = yearly_text.file_lines(spark.createDataFrame(rows, FILES).coalesce(1))
    assert lines.select(F.spark_partition_id()).distinct().count() > 1 and lines.count() == 600


def test_chart_keeps_ends_and_extremes(spark):
    start = dt.datetime(2024, 1, 1)
    values = [3, 9, 9, -7, -7, 4, 5, 6]
    rows = [("S", start + dt.timedelta(hours=h), v, "F") for h, v in enumerate(values)]
    readings = spark.createDataFrame([*rows, ("T", start, 1, "F")], "series_id string, ts timestamp_ntz, value int, tier string")
    day = dt.date(2024, 1, 1)
    requests = spark.createDataFrame(
        [(1, "S", day, day), (2, "T", day, day), (3, "U", day, day)], "request_id long, series_id string, start_date date, end_date date"
    )
    found = {(r.request_id, r.column_no, r.ts.hour, r.value) for r in charts.range_chart_points(readings, requests, width=1).collect()}
    assert found == {(1, 0, 0, 3), (1, 0, 1, 9), (1, 0, 3, -7), (1, 0, 7, 6), (2, 0, 0, 1)}
    whole = charts.range_chart_points(readings, requests, width=7).where("request_id = 1").collect()
    assert {(r.column_no, r.value) for r in whole} == {(min(h, 6), v) for h, v in enumerate(values)}


def index_page(year: int, months: list[int]) -> str:
    cells = "".join(f"<td>{m if m in months else '&nbsp;'}</td>" for m in range(1, 13))
    return f"<table><tr><td>{year}</td><td></td>{cells}</tr></table>"


def test_months_move_between_tiers(spark):
    at = lambda n: dt.datetime(2024, n, 1)
    pages = [
        (1, "S", "RT", "u", index_page(2024, [1, 2]), at(3)),
        (2, "S", "RT", "u", "<p>error</p>", at(4)),
        (3, "S", "RT", "u", index_page(2024, [2]), at(5)),  # January is listed nowhere for a month
        (4, "S", "P", "u", index_page(2024, [1]), at(6)),
        (5, "S", "F", "u", index_page(2024, [1]), at(7)),
        (6, "S", "F", "u", index_page(2024, [2]), at(8)),  # January falls back to P
        (7, "S", "F", "u", index_page(2024, [2]), at(9)),
        (9, "S", "RT", "u", index_page(2024, [3]), at(9)),
        (8, "S", "RT", "u", index_page(2024, [4]), at(9)),  # outranked by the greater index_id
    ]
    schema = "index_id long, series_id string, tier string, url string, html string, fetched_at timestamp_ntz"
    rows = tier_history.tier_history(spark.createDataFrame(pages, schema)).collect()
    found = {(r.month.month, r.tier, r.valid_from.month, r.valid_to and r.valid_to.month) for r in rows}
    assert found == {
        (1, "RT", 3, 6), (1, "P", 6, 7), (1, "F", 7, 8), (1, "P", 8, None),
        (2, "RT", 3, 8), (2, "F", 8, None),
        (3, "RT", 9, None),
    }


def hourly(spark, values_by_series, start):
    rows = [(s, start + dt.timedelta(hours=h), v, "F") for s, values in values_by_series.items() for h, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, value int, tier string")


def test_storm_profile(spark):
    values = [-10] * 200
    values[50], values[60], values[110], values[120] = -80, -70, -60, -60  # 60 and 120 follow a lower and an equal one
    values[51] = None
    rows = {r.offset_hours: r for r in storm_course.storm_profile(hourly(spark, {"S": values, "T": [-49] * 30}, dt.datetime(2024, 1, 1))).collect()}
    assert set(rows) == set(range(-24, 121)) and rows[0].n_storms == 2 == max(r.n_storms for r in rows.values())
    assert (rows[0].mean_value, rows[0].median_value, rows[0].min_value, rows[0].max_value) == (-70.0, -70.0, -80, -60)
    assert (rows[1].n_storms, rows[1].mean_value) == (1, -10.0) and rows[10].min_value == -70 and rows[120].n_storms == 1


def test_forecasts_know_nothing_of_their_day(spark):
    """Values drift back to their level, as after a storm."""
    rng = random.Random(2)
    values = {}
    for series in "AB":
        value, values[series] = 0.0, []
        for _ in range(24 * 60):
            value = value * 0.9 + rng.gauss(0, 5) - (60 if rng.random() < 0.01 else 0)
            values[series].append(None if rng.random() < 0.1 else round(value) - 20)
    start, first = dt.datetime(2024, 1, 1), dt.date(2024, 2, 10)
    readings = hourly(spark, values, start)
    rows = forecast.forecast_days(readings, first)
    errors = forecast.forecast_errors(rows, readings).first()
    assert errors.forecast_error < 0.85 * errors.last_error
    found = {(r.series_id, r.ts): r.forecast for r in rows.collect()}
    assert len(found) == 2 * 24 * 21 and None not in found.values()  # the day after the last reading too
    changed_from = dt.datetime(2024, 2, 20)
    changed = readings.withColumn("value", F.when(F.col("ts") >= changed_from, 500).otherwise(F.col("value")))
    again = {(r.series_id, r.ts): r.forecast for r in forecast.forecast_days(changed, first).collect()}
    same = [key for key in found if key[1] < changed_from + dt.timedelta(days=1)]
    assert all(abs(again[key] - found[key]) < 1e-9 for key in same) and again != found
    alone = forecast.forecast_days(readings, dt.date(2024, 1, 1)).collect()
    assert alone and all(r.forecast == r.last for r in alone)

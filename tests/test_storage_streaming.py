"""The year-partitioned archive, the text forms, and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hourly_archive import jobs
from hourly_archive.model import READINGS_SCHEMA
from hourly_archive.sources import text_files

from .page_fixtures import month_page_html, page_url, pages_frame, ts

STORED_SCHEMA = "series_id string, Date timestamp_ntz, `Values` double, datatype string"


def _readings(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_catalog_and_monthly_file_round_trips(spark, scratch):
    catalog = spark.createDataFrame([("S", "F", "1957-01", "2016-12"), ("S", "P", "2017-01", "2021-12")], "series_id string, datatype string, starttime string, endtime string")
    text_files.write_catalog(catalog, f"{scratch}/catalog")
    assert sorted(tuple(r) for r in text_files.read_catalog(spark, f"{scratch}/catalog").collect()) == sorted(tuple(r) for r in catalog.collect())
    header = [open(os.path.join(d, f)).readline().strip() for d, _, fs in os.walk(f"{scratch}/catalog".replace("file:", "")) for f in fs if f.endswith(".csv")]
    assert header and set(header) == {"datatype,starttime,endtime"}
    rows = spark.createDataFrame(
        [("S", dt.date(2026, 6, 1), dt.datetime(2026, 6, 1, h), None if h % 3 == 0 else -h) for h in range(24)],
        "series_id string, month date, Date timestamp_ntz, value int",
    )
    text_files.write_monthly_files(rows, f"{scratch}/monthly")
    files = [os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/monthly".replace("file:", "")) for f in fs if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "Date\tvalue" and lines[1] == "2026-06-01 00:00:00\t" and lines[2] == "2026-06-01 01:00:00\t-1"
    assert lines[1:] == sorted(lines[1:])
    assert sorted(tuple(r) for r in text_files.read_monthly_files(spark, f"{scratch}/monthly").collect()) == sorted(tuple(r) for r in rows.collect())


def _landing_pages(spark):
    rows = [
        (1, "S", page_url("RT", "202401"), 200, month_page_html(2024, 1, lambda d, h: -d), ts("2024-01-20 00:00:00")),
        (2, "S", page_url("P", "202401"), 200, month_page_html(2024, 1, lambda d, h: -d - 1), ts("2024-06-01 00:00:00")),
        (3, "S", page_url("RT", "202401"), 200, month_page_html(2024, 1, lambda d, h: 9999 if d == 2 else -d), ts("2024-02-03 00:00:00")),
        (4, "S", page_url("RT", "202402"), 503, "<html>busy</html>", ts("2024-02-04 00:00:00")),
        (5, "S", page_url("F", "202312"), 200, month_page_html(2023, 12, lambda d, h: h), ts("2025-06-01 00:00:00")),
    ]
    return pages_frame(spark, rows)


def _write_landing(df, folder, order):
    for i, page_id in enumerate(order):
        df.where(F.col("page_id") == page_id).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch-{i}")


def test_scan_archive_prunes_year_partitions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = jobs.scan_archive(spark, folder)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PartitionFilters: [" in line and "year#" in line]
    assert scans and all("INSET" in line or " IN (" in line for line in scans)


def test_plans_have_no_python_or_cartesian(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name in ("page_readings", "refresh_worklist", "missing_hours", "upsert_readings", "tier_intervals", "range_chart_data"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)

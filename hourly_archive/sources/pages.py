"""Scanning landed monthly pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourly_archive.functions.urls import month_from_url, tier_from_url
from hourly_archive.model import MONTH_PAGES_SCHEMA


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages (a Parquet table with the ``month_pages`` columns) with
    the tier and month their url names: page_id, series_id, url, status,
    html, fetched_at, tier, month.  Copies of a landing are kept; the month
    aliases ``presentmonth`` and ``lastmonth`` resolve against fetched_at."""
    pages = spark.read.schema(MONTH_PAGES_SCHEMA).parquet(path)
    return pages.withColumns(
        {"tier": tier_from_url(F.col("url")), "month": month_from_url(F.col("url"), F.col("fetched_at"))}
    )

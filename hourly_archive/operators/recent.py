"""The open month and the month before it, from real-time pages.

Real-time pages of the open month are re-published as the month fills up;
each usable page covers every hour of its month, with unpublished hours as
9999.  These operators choose, per hour, the reading of the newest page
(latest fetched_at, then greater value, missing lowest), exactly as
``latest_readings`` does for all pages.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import add_hours, timestamp_literal
from hourly_archive.model import STORM_THRESHOLD
from hourly_archive.operators.merge import latest_readings
from hourly_archive.operators.pages import explode_values, page_values, usable_pages, values_published
from hourly_archive.operators.stored import flag_threshold


def open_month(as_of: _dt.datetime) -> _dt.date:
    return _dt.date(as_of.year, as_of.month, 1)


def last_month(as_of: _dt.datetime) -> _dt.date:
    first = open_month(as_of)
    return (first - _dt.timedelta(days=1)).replace(day=1)


def realtime_pages(
    month_pages: DataFrame, months: list[_dt.date], as_of: _dt.datetime | None = None
) -> DataFrame:
    """Compact usable RT pages of the given months, landed no later than ``as_of``."""
    pages = usable_pages(month_pages).where((F.col("tier") == "RT") & F.col("month").isin(months))
    if as_of is not None:
        pages = pages.where(F.col("fetched_at") <= timestamp_literal(as_of))
    return pages


def chosen_hours(month_pages: DataFrame, months: list[_dt.date], as_of: _dt.datetime | None) -> DataFrame:
    """Every hour of the given months for each series with a usable RT page
    of that month, with the newest page's reading (NULL when missing).
    Columns: series_id, month, ts, value, fetched_at, page_id."""
    pages = realtime_pages(month_pages, months, as_of)
    readings = explode_values(pages)
    chosen = latest_readings(readings)
    return chosen.select(
        "series_id",
        F.trunc(F.to_date("ts"), "MM").alias("month"),
        "ts",
        "value",
        "fetched_at",
        "page_id",
    )


def recent_window(month_pages: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Chart data of the last and the current month per series: the chosen
    readings with a value, labelled segment 'current' or 'last'.
    Columns: series_id, ts, value, segment."""
    current = open_month(as_of)
    chosen = chosen_hours(month_pages, [last_month(as_of), current], as_of)
    return chosen.where(F.col("value").isNotNull()).select(
        "series_id",
        "ts",
        "value",
        F.when(F.col("month") == F.lit(current), F.lit("current")).otherwise(F.lit("last")).alias("segment"),
    )


def threshold_flags(month_pages: DataFrame, as_of: _dt.datetime, threshold: int = STORM_THRESHOLD) -> DataFrame:
    """Recent chart data with at_or_below = value <= threshold."""
    return flag_threshold(recent_window(month_pages, as_of), threshold)


def current_month_snapshot(month_pages: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The open month hour by hour for each series with a usable RT page of
    it; missing and not yet published hours are NULL.  Columns: series_id, ts, value."""
    return chosen_hours(month_pages, [open_month(as_of)], as_of).select("series_id", "ts", "value")


def monthly_export_rows(month_pages: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Rows of the monthly files: last and current month, every hour, per
    series with a usable RT page of that month.  Columns: series_id, month, Date, value."""
    chosen = chosen_hours(month_pages, [last_month(as_of), open_month(as_of)], as_of)
    return chosen.select("series_id", "month", F.col("ts").alias("Date"), "value")


def last_valid_reading(snapshot: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Newest non-missing reading on the calendar day of ``as_of`` per series.
    Columns: series_id, ts, value."""
    today = F.lit(as_of.date())
    rows = snapshot.where((F.to_date("ts") == today) & F.col("value").isNotNull())
    best = rows.groupBy("series_id").agg(F.max(F.struct("ts", "value")).alias("r"))
    return best.select("series_id", F.col("r.ts").alias("ts"), F.col("r.value").alias("value"))


def open_month_progress(month_pages: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """How far the newest RT page of the open month (latest fetched_at, then
    greatest page_id) has been published, per series.  Counted on each
    page's own row; only one small struct per page is shuffled.
    Columns: series_id, page_id, fetched_at, n_published, last_ts."""
    pages = realtime_pages(month_pages, [open_month(as_of)], as_of).withColumn(
        "values", page_values(F.col("lines"))
    )
    positions = F.transform("values", lambda v, i: F.when(v.isNotNull(), i))
    last_pos = F.array_max(F.filter(positions, lambda p: p.isNotNull()))
    summary = pages.select(
        "series_id",
        F.struct(
            "fetched_at",
            "page_id",
            values_published(F.col("values")).cast("bigint").alias("n_published"),
            add_hours(F.col("month").cast("timestamp_ntz"), last_pos).alias("last_ts"),
        ).alias("p"),
    )
    newest = summary.groupBy("series_id").agg(F.max("p").alias("p"))
    return newest.select(
        "series_id",
        F.col("p.page_id").alias("page_id"),
        F.col("p.fetched_at").alias("fetched_at"),
        F.col("p.n_published").alias("n_published"),
        F.col("p.last_ts").alias("last_ts"),
    )

"""Date-range requests: validation and the calendar spines built from them.

A request names a series and two typed dates; its range runs from the start
day 00:00 through the end day 23:00.  Spines are built month first and hours
within a month second, so no single array grows beyond 744 elements however
long a range is, and the hour rows of a long range are spread over tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import (
    add_hours,
    days_in_month,
    hour_offsets,
    month_key,
    month_sequence,
    previous_month,
)
from hourly_archive.functions.dates import parse_request_date


def validate_requests(range_requests: DataFrame, *keep: str) -> DataFrame:
    """Typed dates or a rejection reason per request.

    Columns: request_id, series_id, start_date, end_date, those to ``keep``, error
    ('bad_start', 'bad_end', 'reversed' or NULL).  Unknown series are not an error.
    """
    start = parse_request_date(F.col("starttime"))
    end = parse_request_date(F.col("endtime"))
    checked = range_requests.select(
        "request_id", "series_id", start.alias("start_date"), end.alias("end_date"), *keep
    )
    error = (
        F.when(F.col("start_date").isNull(), F.lit("bad_start"))
        .when(F.col("end_date").isNull(), F.lit("bad_end"))
        .when(F.col("start_date") > F.col("end_date"), F.lit("reversed"))
    )
    return checked.withColumn("error", error)


def valid_requests(range_requests: DataFrame, *keep: str) -> DataFrame:
    """Requests that passed validation: request_id, series_id, start_date, end_date
    and the columns to ``keep``."""
    return (
        validate_requests(range_requests, *keep)
        .where(F.col("error").isNull())
        .select("request_id", "series_id", "start_date", "end_date", *keep)
    )


def monthly_spine(requests: DataFrame) -> DataFrame:
    """One row per request and month holding at least one day of its range.

    ``requests`` are valid requests.  Columns: request_id, series_id, month,
    first_day, last_day (the range within that month), expected_hours.
    """
    months = requests.select(
        "request_id",
        "series_id",
        "start_date",
        "end_date",
        F.explode(month_sequence(F.col("start_date"), F.col("end_date"))).alias("month"),
    )
    first_day = F.greatest(F.col("month"), F.col("start_date"))
    last_day = F.least(F.last_day(F.col("month")), F.col("end_date"))
    return months.select(
        "request_id",
        "series_id",
        "month",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    ).withColumn(
        "expected_hours", ((F.datediff("last_day", "first_day") + 1) * 24).cast("int")
    )


def expand_hours(spine: DataFrame, *keep: str) -> DataFrame:
    """Hours of a monthly spine: one row per hour from first_day 00:00
    through last_day 23:00 of each row."""
    hours = spine.select(
        *keep, "first_day", F.explode(hour_offsets(F.col("expected_hours"))).alias("hour")
    )
    return hours.select(
        *keep, add_hours(F.col("first_day").cast("timestamp_ntz"), F.col("hour")).alias("ts")
    )


def hourly_spine(requests: DataFrame) -> DataFrame:
    """Every expected hour of each valid request: request_id, series_id, ts."""
    return expand_hours(monthly_spine(requests), "request_id", "series_id")


def touched_years(requests: DataFrame) -> DataFrame:
    """Calendar years holding at least one day of each request's range:
    request_id, series_id, year."""
    return requests.select(
        "request_id",
        "series_id",
        F.explode(F.sequence(F.year("start_date"), F.year("end_date"))).alias("year"),
    )


def requested_years(requests: DataFrame) -> list[int]:
    """The years that any request touches, to prune the archive scan.  The calendar
    bounds the list, not the data."""
    return sorted(r[0] for r in touched_years(requests).select("year").distinct().collect())


def calendar_fields(months: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Calendar facts per distinct month: days_in_month, previous_month,
    month_key ('YYYY-MM'), is_open (the month of ``as_of``), is_future."""
    open_month = F.lit(_dt.date(as_of.year, as_of.month, 1))
    return (
        months.select("month")
        .distinct()
        .select(
            "month",
            days_in_month(F.col("month")).alias("days_in_month"),
            previous_month(F.col("month")).alias("previous_month"),
            month_key(F.col("month")).alias("month_key"),
            (F.col("month") == open_month).alias("is_open"),
            (F.col("month") > open_month).alias("is_future"),
        )
    )

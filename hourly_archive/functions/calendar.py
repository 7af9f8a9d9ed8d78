"""Calendar expressions: month starts, month lengths, hour offsets and month keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourly_archive.model import MONTH_TEXT_FORMAT


def as_column(value) -> Column:
    """A column for a column, a name, or a Python date/datetime literal."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        return timestamp_literal(value)
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.col(value)


def timestamp_literal(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal from text ``yyyy-MM-dd HH:mm:ss`` or a naive
    datetime.  Built from text, so no session or process time zone can shift it."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def month_start(col) -> Column:
    """First day (DATE) of the month of a date or timestamp."""
    return F.trunc(F.to_date(as_column(col)), "MM")


def days_in_month(month: Column) -> Column:
    """28 to 31, leap years included."""
    return F.dayofmonth(F.last_day(month))


def previous_month(month: Column) -> Column:
    return F.add_months(month, -1)


def month_key(month: Column) -> Column:
    """The ``YYYY-MM`` text form of a month."""
    return F.date_format(month, MONTH_TEXT_FORMAT)


def month_from_key(text: Column) -> Column:
    """First day of a ``YYYY-MM`` month; NULL when the text is not such a month."""
    well_formed = text.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(well_formed, F.to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd"))


def add_hours(ts: Column, hours: Column) -> Column:
    """``ts`` plus a whole number of hours; keeps TIMESTAMP_NTZ."""
    return F.timestamp_add("HOUR", hours, ts)


def month_sequence(first: Column, last: Column) -> Column:
    """Array of month starts from the month of ``first`` to the month of ``last``."""
    return F.sequence(month_start(first), month_start(last), F.expr("INTERVAL 1 MONTH"))


def hour_offsets(n_hours: Column) -> Column:
    """Array 0 .. n_hours - 1 (empty when n_hours is 0)."""
    return F.when(n_hours > 0, F.sequence(F.lit(0), n_hours - 1)).otherwise(
        F.array().cast("array<int>")
    )

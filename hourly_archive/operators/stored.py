"""Stored readings: clean imports, conflicts, extents and date-range reads.

``stored_hours`` rows (series_id, Date, Values, datatype) come from yearly
files that were imported more than once, so an hour may be stored several
times, in several versions.  ``clean_readings`` turns them into one reading
per series and hour, which is what every range query reads.

Range reads join readings to requests on ``(series_id, month)`` plus a range
filter, never on ``series_id`` alone: the month bucket spreads a hot series
over many join keys, and a request for one day touches one bucket only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import month_start, timestamp_literal
from hourly_archive.functions.ordering import best_tier_key
from hourly_archive.functions.text import mask_missing
from hourly_archive.model import MISSING_TOKEN, STORED_FETCHED_AT, STORM_THRESHOLD
from hourly_archive.operators.requests import expand_hours, monthly_spine


def stored_value(values_col="Values"):
    """Stored ``Values`` as an integer reading; NULL for NULL and 9999."""
    return mask_missing(F.col(values_col).cast("int"), MISSING_TOKEN)


def stored_candidates(stored_hours: DataFrame) -> DataFrame:
    """Every stored row as a merge candidate: series_id, ts, value, tier,
    fetched_at (the epoch, so any landed page is newer)."""
    return stored_hours.select(
        "series_id",
        F.col("Date").alias("ts"),
        stored_value().alias("value"),
        F.col("datatype").alias("tier"),
        timestamp_literal(STORED_FETCHED_AT).alias("fetched_at"),
    )


def clean_readings(stored_hours: DataFrame) -> DataFrame:
    """One reading per (series_id, ts): the best tier wins, then the greater
    value with missing lowest; hours whose winner is missing are dropped.

    Columns: series_id, ts, value, tier.
    """
    rows = stored_candidates(stored_hours)
    best = rows.groupBy("series_id", "ts").agg(F.max(best_tier_key()).alias("w"))
    return best.where(F.col("w.value").isNotNull()).select(
        "series_id", "ts", F.col("w.value").alias("value"), F.col("w.tier").alias("tier")
    )


def with_stored_fetched_at(readings: DataFrame) -> DataFrame:
    return readings.withColumn("fetched_at", timestamp_literal(STORED_FETCHED_AT))


def real_hours(stored_hours: DataFrame) -> DataFrame:
    """series_id and ts of each stored row with a real value (not NULL, not 9999)."""
    real = F.col("Values").isNotNull() & (F.col("Values") != MISSING_TOKEN)
    return stored_hours.where(real).select("series_id", F.col("Date").alias("ts"))


def present_hours(stored_hours: DataFrame) -> DataFrame:
    """Distinct (series_id, ts) that hold a real value."""
    return real_hours(stored_hours).distinct()


def requested_rows(stored_hours: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored rows of the series and months that some request overlaps.

    Apply it before anything is aggregated, so that a short request doesn't cost
    a pass over the whole archive.  The months of all requests can be far more
    rows than the requests, which Spark doesn't foresee; the hint keeps it from
    broadcasting them."""
    months = monthly_spine(requests).select("series_id", "month").distinct()
    rows = stored_hours.withColumn("month", month_start(F.col("Date")))
    return rows.join(months.hint("merge"), ["series_id", "month"], "left_semi").select(*stored_hours.columns)


def stored_conflicts(stored_hours: DataFrame) -> DataFrame:
    """Stored hours held in two or more versions (distinct Values and
    datatype pairs, NULL equal to NULL).  Exact copies alone are no conflict.

    Columns: series_id, ts, n_rows, n_versions, tiers (sorted distinct).
    """
    grouped = stored_hours.groupBy("series_id", F.col("Date").alias("ts")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("Values", "datatype")).alias("n_versions"),
        F.sort_array(F.collect_set("datatype")).alias("tiers"),
    )
    return grouped.where(F.col("n_versions") >= 2)


def series_extent(readings: DataFrame, *keys: str) -> DataFrame:
    """First and last hour and number of readings per group (default: per series)."""
    keys = keys or ("series_id",)
    return readings.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")
    )


def chronological_order(readings: DataFrame) -> DataFrame:
    """Readings sorted by series_id (byte order) and then ts."""
    return readings.orderBy("series_id", "ts")


def _with_month(readings: DataFrame) -> DataFrame:
    return readings.withColumn("month", month_start(F.col("ts")))


def readings_of_months(readings: DataFrame, spine: DataFrame) -> DataFrame:
    """Readings between first_day 00:00 and last_day 23:00 of each row of a monthly
    spine, with the columns of both."""
    joined = spine.hint("merge").join(_with_month(readings), ["series_id", "month"])
    in_range = (F.col("ts") >= F.col("first_day").cast("timestamp_ntz")) & (
        F.col("ts") < F.date_add("last_day", 1).cast("timestamp_ntz")
    )
    return joined.where(in_range)


def slice_range(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Readings of each request's series from its start day 00:00 through its
    end day 23:00.  Columns: request_id, series_id, ts, value, tier."""
    spine = monthly_spine(requests).select("request_id", "series_id", "month", "first_day", "last_day")
    return readings_of_months(readings, spine).select("request_id", "series_id", "ts", "value", "tier")


def range_read_with_gaps(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Every hour of each request's range with the stored value and tier, or
    NULLs where nothing is stored.  Columns: request_id, series_id, ts, value, tier."""
    hours = expand_hours(monthly_spine(requests), "request_id", "series_id")
    return hours.hint("merge").join(readings.select("series_id", "ts", "value", "tier"), ["series_id", "ts"], "left").select(
        "request_id", "series_id", "ts", "value", "tier"
    )


def flag_threshold(readings: DataFrame, threshold: int = STORM_THRESHOLD) -> DataFrame:
    """Adds at_or_below = value <= threshold (the storm line on charts)."""
    return readings.withColumn("at_or_below", F.col("value") <= F.lit(threshold))


def range_chart_data(readings: DataFrame, requests: DataFrame, threshold: int = STORM_THRESHOLD) -> DataFrame:
    """Chart input for each request: its stored readings in range, flagged
    against the storm line.  Columns: request_id, series_id, ts, value, at_or_below."""
    return flag_threshold(slice_range(readings, requests), threshold).select(
        "request_id", "series_id", "ts", "value", "at_or_below"
    )


def chart_extent(chart: DataFrame) -> DataFrame:
    """Axis bounds of each request's chart: first and last hour and row count."""
    return series_extent(chart, "request_id", "series_id")


def storm_periods(readings: DataFrame, threshold: int = STORM_THRESHOLD) -> DataFrame:
    """Runs of consecutive hours at or below the storm line, per series.

    An absent hour ends a run.  Hours of a run share ``ts - n hours``, where n
    numbers the storm hours of the series in time order; the window behind n
    holds one series' storm hours, which the calendar bounds (one reading
    per hour), not the size of the input.  Columns: series_id, start_ts,
    end_ts, n_hours, min_value, min_ts (first hour reaching the minimum).
    """
    storm = readings.where(F.col("value") <= F.lit(threshold)).select("series_id", "ts", "value")
    order = Window.partitionBy("series_id").orderBy("ts")
    runs = storm.withColumn(
        "run", F.timestamp_add("HOUR", -F.row_number().over(order), F.col("ts"))
    )
    grouped = runs.groupBy("series_id", "run").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_hours"),
        F.min(F.struct("value", "ts")).alias("low"),
    )
    return grouped.select(
        "series_id",
        "start_ts",
        "end_ts",
        "n_hours",
        F.col("low.value").alias("min_value"),
        F.col("low.ts").alias("min_ts"),
    )


def monthly_tier_mix(readings: DataFrame) -> DataFrame:
    """Per series and month with stored readings: hours held in each tier and
    hours without a reading, to follow how far final and provisional data
    have replaced real-time data.  Columns: series_id, month, n_f, n_p, n_rt,
    n_missing."""
    by_month = readings.groupBy("series_id", month_start(F.col("ts")).alias("month")).agg(
        *[F.count(F.when(F.col("tier") == tier, F.lit(1))).alias(f"n_{tier.lower()}") for tier in ("F", "P", "RT")],
        F.count(F.lit(1)).alias("n_stored"),
    )
    hours = F.dayofmonth(F.last_day("month")) * 24
    return by_month.select(
        "series_id", "month", "n_f", "n_p", "n_rt", (hours - F.col("n_stored")).cast("bigint").alias("n_missing")
    )

"""Chart data small enough to draw: the readings of a range, reduced to those that a
chart of some width can show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.operators.requests import monthly_spine
from hourly_archive.operators.stored import chart_extent, readings_of_months, slice_range

CHART_WIDTH = 1200


def range_chart_points(readings: DataFrame, requests: DataFrame, width: int = CHART_WIDTH) -> DataFrame:
    """The first, last, lowest and highest reading of each column of each request's chart.

    The chart runs from the request's first reading to its last.  The extents are found
    first and travel with the requests, so the many hours of long ranges are reduced
    where they are read, and only the points kept are shuffled.  Columns: request_id,
    column_no, ts, value."""
    extents = chart_extent(slice_range(readings, requests)).select("request_id", "first_ts", "last_ts")
    spine = monthly_spine(requests).join(extents, "request_id")
    hours_to = lambda ts: F.timestamp_diff("HOUR", F.col("first_ts"), F.col(ts))
    at = F.floor(width * hours_to("ts") / F.greatest(hours_to("last_ts"), F.lit(1)))
    points = readings_of_months(readings, spine).select(
        "request_id", F.least(at, F.lit(width - 1)).cast("int").alias("column_no"), "ts", "value"
    )
    early = -F.unix_seconds(F.col("ts").cast("timestamp"))
    kept = points.groupBy("request_id", "column_no").agg(
        F.min(F.struct("ts", "value")).alias("first"),
        F.max(F.struct("ts", "value")).alias("last"),
        F.min(F.struct("value", "ts")).alias("low"),
        F.max(F.struct(F.col("value"), early.alias("early"), F.col("ts"))).alias("high"),
    )
    point = lambda name: F.struct(F.col(f"{name}.ts").alias("ts"), F.col(f"{name}.value").alias("value"))
    named = F.array_distinct(F.array(*map(point, ("first", "last", "low", "high"))))
    return kept.select("request_id", "column_no", F.inline(named))

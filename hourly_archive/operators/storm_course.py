"""The typical course of a storm: readings around its peaks, lined up by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import add_hours
from hourly_archive.model import STORM_THRESHOLD

HOURS_BEFORE = 24
HOURS_AFTER = 120
#: No reading this near to a peak may be lower.
ALONE_HOURS = 24


def storm_peaks(readings: DataFrame, threshold: int = STORM_THRESHOLD) -> DataFrame:
    """series_id and ts of each storm reading that is lower than all of the 24 hours before
    and not higher than any of the 24 hours after.

    Only storm readings can be as low as one, so the windows hold nothing else."""
    storm = readings.where(F.col("value") <= threshold).select("series_id", "ts", "value")
    hour = F.timestamp_diff("HOUR", F.lit("1900-01-01").cast("timestamp_ntz"), F.col("ts"))
    by_hour = Window.partitionBy("series_id").orderBy("hour")
    near = storm.withColumn("hour", hour).select(
        "*",
        F.min("value").over(by_hour.rangeBetween(-ALONE_HOURS, -1)).alias("before"),
        F.min("value").over(by_hour.rangeBetween(1, ALONE_HOURS)).alias("after"),
    )
    lowest = (F.col("before").isNull() | (F.col("before") > F.col("value"))) & (F.col("after").isNull() | (F.col("after") >= F.col("value")))
    return near.where(lowest).select("series_id", "ts")


def storm_profile(readings: DataFrame, threshold: int = STORM_THRESHOLD) -> DataFrame:
    """Readings of each series from a day before a storm's peak to five days after it.

    Every peak asks for the hours around it, so readings are joined by hour and a reading
    near several peaks counts for each.  Columns: series_id, offset_hours, n_storms,
    mean_value, median_value, min_value, max_value."""
    around = storm_peaks(readings, threshold).select(
        "series_id", "ts", F.explode(F.sequence(F.lit(-HOURS_BEFORE), F.lit(HOURS_AFTER))).alias("offset_hours")
    )
    asked = around.select("series_id", "offset_hours", add_hours(F.col("ts"), F.col("offset_hours")).alias("ts"))
    return (
        asked.join(readings.select("series_id", "ts", "value"), ["series_id", "ts"])
        .groupBy("series_id", "offset_hours")
        .agg(
            F.count("*").alias("n_storms"),
            F.avg("value").alias("mean_value"),
            F.median("value").alias("median_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )

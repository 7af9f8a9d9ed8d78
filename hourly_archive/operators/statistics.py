"""Summaries of readings over calendar periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.model import STORM_THRESHOLD

LEVELS = {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH", "year": "INTERVAL 1 YEAR"}


def period_statistics(readings: DataFrame, threshold: int = STORM_THRESHOLD) -> DataFrame:
    """One row per series, level ('day', 'month', 'year') and period with a reading.

    Hours are added up by day once; months and years add up days, so means are those
    of the hourly values.  Columns: series_id, level, period_start, n_hours,
    expected_hours, mean, min_value, max_value, min_ts (the earliest hour with
    min_value), storm_hours (readings at or below the threshold)."""
    days = readings.groupBy("series_id", F.to_date("ts").alias("day")).agg(
        F.count("value").alias("n_hours"),
        F.sum("value").alias("total"),
        F.min(F.struct("value", "ts")).alias("least"),
        F.max("value").alias("max_value"),
        F.count_if(F.col("value") <= threshold).alias("storm_hours"),
    )
    starts = [F.struct(F.lit(level).alias("level"), F.trunc("day", level).alias("start")) for level in ("month", "year")]
    starts.append(F.struct(F.lit("day").alias("level"), F.col("day").alias("start")))
    periods = days.withColumn("period", F.explode(F.array(*starts))).groupBy("series_id", "period.level", F.col("period.start").alias("period_start"))
    end = F.coalesce(*(F.when(F.col("level") == level, F.to_date(F.col("period_start") + F.expr(step))) for level, step in LEVELS.items()))
    return periods.agg(
        F.sum("n_hours").alias("n_hours"),
        F.sum("total").alias("total"),
        F.min("least").alias("least"),
        F.max("max_value").alias("max_value"),
        F.sum("storm_hours").alias("storm_hours"),
    ).select(
        "series_id",
        "level",
        "period_start",
        "n_hours",
        (24 * F.date_diff(end, "period_start")).alias("expected_hours"),
        (F.col("total") / F.col("n_hours")).alias("mean"),
        F.col("least.value").alias("min_value"),
        "max_value",
        F.col("least.ts").alias("min_ts"),
        "storm_hours",
    )


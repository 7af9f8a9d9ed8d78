"""Forecasts of the next day, hour by hour.

A storm fades over hours, so the best guess for an hour lies between the last reading and
the level of the day before, the nearer to the latter the further ahead.  How near is
learned for each of the 24 hours by least squares over all series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import add_hours
from hourly_archive.model import HOURS_PER_DAY


def day_starts(readings: DataFrame) -> DataFrame:
    """What is known at 00:00 of each day after one with a reading: series_id, day,
    last (the newest reading) and level (the mean of the 24 hours before)."""
    return readings.groupBy("series_id", F.date_add(F.to_date("ts"), 1).alias("day")).agg(
        F.max_by("value", "ts").cast("double").alias("last"), F.avg("value").alias("level")
    )


def learned_weights(readings: DataFrame, starts: DataFrame) -> DataFrame:
    """One row per hour of the day: base, last_weight and level_weight of the plane that
    fits best.  An hour whose readings don't tell the two weights apart gets NULLs."""
    known = readings.select("series_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"), "value")
    sums = known.join(starts, ["series_id", "day"]).groupBy("hour").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in ("value", "last", "level")],
        F.var_pop("last").alias("last_last"),
        F.var_pop("level").alias("level_level"),
        F.covar_pop("last", "level").alias("last_level"),
        F.covar_pop("last", "value").alias("last_value"),
        F.covar_pop("level", "value").alias("level_value"),
    )
    scale = F.col("last_last") * F.col("level_level")
    apart = scale - F.col("last_level") * F.col("last_level")

    def weight(own: str, other: str) -> Column:
        found = F.col(f"{own}_value") * F.col(f"{other}_{other}") - F.col(f"{other}_value") * F.col("last_level")
        return F.when(apart > scale * 1e-9, found / apart).alias(f"{own}_weight")

    weights = sums.select("*", weight("last", "level"), weight("level", "last"))
    base = F.col("mean_value") - F.col("last_weight") * F.col("mean_last") - F.col("level_weight") * F.col("mean_level")
    return weights.select("hour", base.alias("base"), "last_weight", "level_weight")


def forecast_days(readings: DataFrame, first_day: _dt.date) -> DataFrame:
    """Forecasts for the 24 hours of every day from ``first_day`` on whose day before has
    a reading.  Weights are learned from earlier readings alone, so no forecast knows
    anything of its own day.  Without any such readings the last one is repeated.

    ``readings`` has one row per series and hour.  Columns: series_id, ts, forecast, last."""
    starts = day_starts(readings)
    before = F.col("day") < F.lit(first_day)
    earlier = readings.where(F.to_date("ts") < F.lit(first_day))
    weights = learned_weights(earlier, starts.where(before))
    hours = starts.where(~before).select("*", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("hour"))
    expected = F.col("base") + F.col("last_weight") * F.col("last") + F.col("level_weight") * F.col("level")
    return hours.join(F.broadcast(weights), "hour", "left").select(
        "series_id",
        add_hours(F.col("day").cast("timestamp_ntz"), F.col("hour")).alias("ts"),
        F.coalesce(expected, "last").alias("forecast"),
        "last",
    )


def forecast_errors(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """One row: n_hours with a reading, and the mean absolute error there of the
    forecasts (forecast_error) and of repeating the last reading (last_error)."""
    off = lambda name: F.avg(F.abs(F.col("value") - F.col(name)))
    return forecasts.join(readings.select("series_id", "ts", "value"), ["series_id", "ts"]).agg(
        F.count("*").alias("n_hours"), off("forecast").alias("forecast_error"), off("last").alias("last_error")
    )

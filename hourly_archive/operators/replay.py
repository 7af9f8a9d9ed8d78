"""Answers as they stood at an earlier moment.

Each hour of the archive has a history: the readings that won it one after the other,
each valid from its landing until a newer one landed.  A request made at some moment
finds the reading that was valid then, so any number of requests, each with a moment of
its own, share one history instead of a merge each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourly_archive.functions.ordering import has_value, tier_rank
from hourly_archive.operators.requests import monthly_spine


def hour_versions(candidates: DataFrame) -> DataFrame:
    """Every reading that was ever the archive's answer for its hour.

    ``candidates`` are merge candidates (series_id, ts, value, tier, fetched_at), stored
    rows and page readings alike.  Columns: day and those of the candidates, where value
    is NULL while the hour is deleted, and valid_to, the landing time of the next
    version (NULL for the one that still holds).  Rows are dealt out by series and day,
    which a join by these columns can use again."""
    order = Window.partitionBy("series_id", "day", "ts").orderBy(
        "fetched_at", tier_rank(F.col("tier")), has_value(F.col("value")), "value"
    )
    versions = (
        candidates.withColumn("day", F.to_date("ts"))
        .repartition("series_id", "day")
        .withColumn("valid_to", F.lead("fetched_at").over(order))
    )
    # Of readings that landed together only the last in the order was ever seen.
    return versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("fetched_at")))


def replay_requests(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's hours with the values known at its ``requested_at``.

    ``requests`` are valid requests with that column.  Columns: request_id, series_id,
    ts, value, tier, fetched_at."""
    asked = requests.select("request_id", "requested_at")
    days = monthly_spine(requests).join(asked, "request_id").select(
        "request_id",
        "series_id",
        "requested_at",
        F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    known = (F.col("fetched_at") <= F.col("requested_at")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("requested_at"))
    )
    return (
        days.hint("merge")
        .join(versions, ["series_id", "day"])
        .where(known & F.col("value").isNotNull())
        .select("request_id", "series_id", "ts", "value", "tier", "fetched_at")
    )

"""When each month moved from real-time to provisional to final data, read from
successive index pages of the tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourly_archive.model import TIER_RANK
from hourly_archive.operators.tiers import available_months


def listing_changes(tier_index_pages: DataFrame) -> DataFrame:
    """Months that appear in a tier's index or leave it: series_id, tier, at, month,
    listed (true or false).

    Each index page is compared with the one before, so a month costs a row when its
    listing changes, not one for every page that repeats it."""
    pages = tier_index_pages.select("series_id", "tier", "fetched_at", "index_id", available_months(F.col("html")).alias("months"))
    newest = (
        pages.where(F.size("months") > 0)
        .groupBy("series_id", "tier", F.col("fetched_at").alias("at"))
        .agg(F.max_by("months", "index_id").alias("months"))
    )
    order = Window.partitionBy("series_id", "tier").orderBy("at")
    before = F.coalesce(F.lag("months").over(order), F.slice("months", 1, 0))
    changes = lambda months, listed: F.transform(
        months, lambda m: F.struct(F.make_date(m["year"], m["month_no"], F.lit(1)).alias("month"), F.lit(listed).alias("listed"))
    )
    both = newest.withColumn("before", before).select(
        "series_id",
        "tier",
        "at",
        F.concat(
            changes(F.array_except("months", "before"), True), changes(F.array_except("before", "months"), False)
        ).alias("changes"),
    )
    return both.select("series_id", "tier", "at", F.inline("changes"))


def tier_history(tier_index_pages: DataFrame) -> DataFrame:
    """Unbroken stretches of time that each month spent in one tier.

    A month is in the best tier that lists it, and stays where it was while none does.
    Columns: series_id, month, tier, valid_from, valid_to (NULL for the last stretch)."""
    moments = listing_changes(tier_index_pages).groupBy("series_id", "month", "at").agg(
        *[F.max(F.when(F.col("tier") == tier, F.col("listed"))).alias(tier) for tier in TIER_RANK]
    )
    order = Window.partitionBy("series_id", "month").orderBy("at")
    so_far = lambda col: F.last(col, ignorenulls=True).over(order)
    listed = moments.select("series_id", "month", "at", *[so_far(tier).alias(tier) for tier in TIER_RANK])
    tier: Column = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in TIER_RANK])  # best first
    held = listed.withColumn("listed_in", tier).withColumn("tier", so_far("listed_in"))
    moves = held.withColumn("before", F.lag("tier").over(order)).where(~F.col("tier").eqNullSafe(F.col("before")))
    return moves.select(
        "series_id", "month", "tier", F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to")
    )

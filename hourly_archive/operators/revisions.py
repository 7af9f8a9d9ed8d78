"""What successive pages of a month say about the same hours: which pages the archive
still rests on, how much values move between revisions, and how far a tier lies from
the better one that replaces it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import add_hours, month_start
from hourly_archive.functions.text import line_values
from hourly_archive.model import HOURS_PER_DAY, TIER_RANK
from hourly_archive.operators.merge import CLOSED_MONTH, contenders, drop_open_month_gaps, latest_readings, sole_and_rival


def landing_retention(pages: DataFrame) -> DataFrame:
    """How many hours of the archive each usable page decides.

    ``pages`` are compact usable pages, stored before (they are read several times).
    A page that neither supplies a value nor deletes one can go: an archive rebuilt
    without it has the same rows.  Columns: page_id, series_id, tier, month, n_supplied,
    n_deleted, removable."""
    sole, rival = (drop_open_month_gaps(rows).select("page_id", "series_id", "ts", "value", "tier", "fetched_at") for rows in sole_and_rival(contenders(pages, CLOSED_MONTH)))
    winners = sole.unionByName(latest_readings(rival))
    decided = winners.groupBy("page_id").agg(
        F.count("value").alias("n_supplied"), F.count_if(F.col("value").isNull()).alias("n_deleted")
    )
    counts = {name: F.coalesce(name, F.lit(0)) for name in ("n_supplied", "n_deleted")}
    return (
        pages.select("page_id", "series_id", "tier", "month")
        .join(decided, "page_id", "left")
        .withColumns(counts)
        .withColumn("removable", (F.col("n_supplied") == 0) & (F.col("n_deleted") == 0))
    )


def revised_months(pages: DataFrame) -> DataFrame:
    """Compact pages of the months that one tier has published more than once."""
    of = {name: f"of_{name}" for name in ("series_id", "tier", "month")}
    span = pages.groupBy(*[F.col(name).alias(alias) for name, alias in of.items()]).agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    same = [F.col(name).eqNullSafe(F.col(alias)) for name, alias in of.items()]
    return pages.join(span.where(F.col("first") != F.col("last")), same, "left_semi")


def line_revisions(pages: DataFrame) -> DataFrame:
    """Day lines of compact pages, successive revisions with an equal line as one row:
    series_id, tier, month, day, line, first (page_id and fetched_at of the first of
    them) and last (page_id of the last).

    A month is published again many times while most of its days stay as they are, so
    this leaves few rows to cut into hours."""
    days = pages.select("series_id", "tier", "month", "page_id", "fetched_at", F.posexplode("lines").alias("day", "line"))
    order = Window.partitionBy("series_id", "tier", "month", "day").orderBy("fetched_at", "page_id")
    changed = F.coalesce((F.col("line") != F.lag("line").over(order)).cast("int"), F.lit(0))
    runs = days.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
    landing = F.struct("fetched_at", "page_id")
    return runs.groupBy("series_id", "tier", "month", "day", "run").agg(
        F.first("line").alias("line"), F.min(landing).alias("first"), F.max(landing).alias("last")
    )


def page_revision_changes(pages: DataFrame) -> DataFrame:
    """Hours whose value differs from that of the revision before, within one tier.

    The revisions of an hour are the pages that give it a value, by landing time and
    then page_id.  Only months with several pages, and of those the days whose line
    changed, become hours.  ``pages`` are compact usable pages.  Columns: series_id, month, tier,
    ts, page_id, fetched_at, previous_page_id, old_value, new_value."""
    key = ["series_id", "tier", "month", "day"]
    lines = line_revisions(revised_months(pages)).withColumn("n_lines", F.count("*").over(Window.partitionBy(*key)))
    hours = lines.where(F.col("n_lines") > 1).select(*key, "first", "last", F.posexplode(line_values(F.col("line"))).alias("hour", "value"))
    order = Window.partitionBy(*key, "hour").orderBy("first")
    revisions = hours.where(F.col("value").isNotNull()).select(
        "series_id",
        "month",
        "tier",
        add_hours(F.col("month").cast("timestamp_ntz"), F.col("day") * HOURS_PER_DAY + F.col("hour")).alias("ts"),
        F.col("first.page_id").alias("page_id"),
        F.col("first.fetched_at").alias("fetched_at"),
        F.lag("last.page_id").over(order).alias("previous_page_id"),
        F.lag("value").over(order).alias("old_value"),
        F.col("value").alias("new_value"),
    )
    return revisions.where(F.col("old_value") != F.col("new_value"))


def changed_hours(changes: DataFrame) -> DataFrame:
    """How much of each series and month still moves: series_id, month, n_hours (hours
    that changed at least once), n_changes."""
    per_hour = changes.groupBy("series_id", "month", "ts").agg(F.count("*").alias("n"))
    return per_hour.groupBy("series_id", "month").agg(F.count("*").alias("n_hours"), F.sum("n").alias("n_changes"))


def tier_pairs() -> list[tuple[str, str]]:
    """Each tier with each better one."""
    return [(tier, better) for tier in TIER_RANK for better in TIER_RANK if TIER_RANK[better] > TIER_RANK[tier]]


def tier_accuracy(readings: DataFrame) -> DataFrame:
    """How far each tier's last word on an hour lies from that of each better tier.

    One aggregate finds the last word of every tier for an hour; the differences are then
    added up by month.  Columns: series_id, month, tier, better_tier, n_hours, mean_diff
    (tier less better tier), rms_diff, max_abs_diff."""

    def last_word(tier: str) -> Column:
        said = F.when((F.col("tier") == tier) & F.col("value").isNotNull(), F.struct("fetched_at", "value"))
        return F.max(said)["value"].alias(tier)

    hours = readings.groupBy("series_id", "ts").agg(*[last_word(tier) for tier in TIER_RANK])
    pairs = [
        F.struct(F.lit(tier).alias("tier"), F.lit(better).alias("better_tier"), (F.col(tier) - F.col(better)).alias("diff"))
        for tier, better in tier_pairs()
    ]
    compared = hours.select("series_id", month_start("ts").alias("month"), F.inline(F.array(*pairs))).where(F.col("diff").isNotNull())
    square = F.col("diff").cast("long") * F.col("diff")
    return compared.groupBy("series_id", "month", "tier", "better_tier").agg(
        F.count("diff").alias("n_hours"),
        F.avg("diff").alias("mean_diff"),
        F.sqrt(F.sum(square) / F.count("diff")).alias("rms_diff"),
        F.max(F.abs("diff")).alias("max_abs_diff"),
    )

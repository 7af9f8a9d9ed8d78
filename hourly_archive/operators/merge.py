"""Merging readings: newest load wins, replace-and-delete rules.

Candidates for an hour are stored rows (landed at the epoch) and page
readings.  The winner has the latest ``fetched_at``, then the better tier,
then the greater value with missing lowest, so incoming rows replace stored
ones whatever their tier.  Open-month gaps are dropped before the merge (an
unfinished month must not erase a stored value), while a closed-month 9999
that wins deletes the hour.  The winner of a deleted hour is kept as a marker
row with a NULL value, so an older page merged later cannot restore it.

The order is total and the winner is a ``max``, so merging is associative,
commutative and idempotent: merging page by page, batch by batch or all at
once, in any order and with repeats, gives the same archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import month_start
from hourly_archive.functions.ordering import best_tier_key, newest_load_key
from hourly_archive.operators.pages import explode_values
from hourly_archive.operators.stored import stored_candidates


#: Pages landed after their month had ended: each of their hours counts, missing or not.
CLOSED_MONTH = "month < trunc(fetched_at, 'MM')"


def contenders(pages: DataFrame, complete: str = "true", held: DataFrame | None = None) -> DataFrame:
    """Compact usable pages without those that a newer page outranks in every hour.

    A usable page covers its whole month, so only pages as new as the newest
    ``complete`` one of their series and month can hold a winning reading.  The
    others never become hourly rows.  Adds ``alone``: whether the page is the only one left
    of its month, and ``held`` (series_id and ts of readings from elsewhere), if given,
    has none there.  ``pages`` is read twice: store the parse first."""
    landing = pages.select("series_id", "month", "fetched_at", "page_id", F.expr(complete).alias("complete"), F.lit(False).alias("held"))
    if held is not None:
        months = held.select("series_id", month_start("ts").alias("month")).distinct().withColumn("held", F.lit(True))
        landing = landing.unionByName(months, allowMissingColumns=True)
    newest = landing.groupBy(F.col("series_id").alias("of_series"), F.col("month").alias("of_month")).agg(
        F.max(F.when(F.col("complete"), F.col("fetched_at"))).alias("newest"),
        F.max(F.struct("fetched_at", "page_id")).alias("last"),
        F.max(F.struct("fetched_at", (-F.col("page_id")).alias("minus_id"))).alias("last_too"),
        F.max("held").alias("held"),
    )
    one = (F.col("last.fetched_at") == F.col("newest")) & (F.col("last.page_id") == -F.col("last_too.minus_id"))
    newest = newest.select("of_series", "of_month", "newest", F.coalesce(one & ~F.col("held"), F.lit(False)).alias("alone"))
    same = F.col("series_id").eqNullSafe(F.col("of_series")) & (F.col("month") == F.col("of_month"))
    as_new = F.coalesce(F.col("fetched_at") >= F.col("newest"), F.col("newest").isNull())
    return pages.join(newest, same, "left").where(as_new).select(*pages.columns, "alone")


def sole_and_rival(chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hourly readings of ``contenders``: those of pages alone in their month, which win as
    they are and need no shuffle, and those that still have to be compared."""
    return explode_values(chosen.where("alone")), explode_values(chosen.where(~F.col("alone")))


def latest_of_pages(pages: DataFrame) -> DataFrame:
    """``latest_readings`` of compact usable pages."""
    sole, rival = sole_and_rival(contenders(pages))
    winners = latest_readings(rival)
    return sole.select(*winners.columns).unionByName(winners)


def merged_pages(pages: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Winner per hour of compact usable pages and of ``held`` merge candidates, deletion
    markers included, as ``merge_candidates`` gives it."""
    sole, rival = sole_and_rival(contenders(pages, CLOSED_MONTH, held))
    rows = page_candidates(rival)
    winners = merge_candidates(rows if held is None else held.select(*rows.columns).unionByName(rows))
    return page_candidates(sole).select(*winners.columns).unionByName(winners)


def latest_readings(readings: DataFrame) -> DataFrame:
    """One reading per (series_id, ts) across page revisions: latest
    fetched_at, then higher tier, then greater value (NULL lowest), then
    greater page_id.  Columns: series_id, ts, value, tier, fetched_at, page_id."""
    best = readings.groupBy("series_id", "ts").agg(
        F.max(newest_load_key(page_id="page_id")).alias("w")
    )
    return best.select(
        "series_id",
        "ts",
        F.col("w.value").alias("value"),
        F.col("w.tier").alias("tier"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.page_id").alias("page_id"),
    )


def drop_open_month_gaps(readings: DataFrame) -> DataFrame:
    """Removes missing page readings at or after the month of their own
    landing: those hours were not yet published, not deleted."""
    open_gap = F.col("value").isNull() & (
        F.col("ts") >= month_start(F.col("fetched_at")).cast("timestamp_ntz")
    )
    return readings.where(~open_gap)


def merge_candidates(candidates: DataFrame) -> DataFrame:
    """Winner per (series_id, ts), deletion markers (NULL value) included.
    Columns: series_id, ts, value, tier, fetched_at."""
    best = candidates.groupBy("series_id", "ts").agg(F.max(newest_load_key()).alias("w"))
    return best.select(
        "series_id",
        "ts",
        F.col("w.value").alias("value"),
        F.col("w.tier").alias("tier"),
        F.col("w.fetched_at").alias("fetched_at"),
    )


def page_candidates(page_readings: DataFrame) -> DataFrame:
    """Page readings as merge candidates (open-month gaps removed)."""
    return drop_open_month_gaps(page_readings).select("series_id", "ts", "value", "tier", "fetched_at")


def upsert_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merges incoming page readings into stored candidates and returns the
    visible archive: one row per (series_id, ts) whose winner has a value.

    ``stored`` has series_id, ts, value, tier, fetched_at (for example
    ``stored_candidates(stored_hours)`` or an archive read with its markers);
    ``incoming`` has series_id, ts, value, tier, fetched_at.
    """
    merged = merge_candidates(stored.unionByName(page_candidates(incoming)))
    return merged.where(F.col("value").isNotNull())


def upsert_stored_hours(stored_hours: DataFrame, page_readings: DataFrame) -> DataFrame:
    """``upsert_readings`` with the stored side taken from raw stored rows."""
    return upsert_readings(stored_candidates(stored_hours), page_readings)


def union_series(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Stored readings followed by parsed page readings with a value, all
    rows kept (duplicates too).  Columns: series_id, ts, value, tier, fetched_at."""
    cols = ["series_id", "ts", "value", "tier", "fetched_at"]
    return stored.select(*cols).unionByName(parsed.where(F.col("value").isNotNull()).select(*cols))


def archive_changes(stored_hours: DataFrame, pages: DataFrame) -> DataFrame:
    """What merging compact usable pages changes in the stored archive, hour by hour:
    series_id, ts, old_value, old_tier, new_value, new_tier, change ('added',
    'removed', 'changed').  One aggregate finds the winner before and after; a page alone
    in a month without stored rows only adds."""
    stored = stored_candidates(stored_hours)
    sole, rival = sole_and_rival(contenders(pages, CLOSED_MONTH, stored))
    held = stored.withColumn("held", F.lit(True))
    rows = held.unionByName(page_candidates(rival).withColumn("held", F.lit(False)))
    best = rows.groupBy("series_id", "ts").agg(
        F.max(F.when(F.col("held"), best_tier_key())).alias("old"), F.max(newest_load_key()).alias("new")
    )
    in_old, in_new = F.col("old.value").isNotNull(), F.col("new.value").isNotNull()
    same = F.col("old.value").eqNullSafe(F.col("new.value")) & F.col("old.tier").eqNullSafe(F.col("new.tier"))
    change = (
        F.when(in_old & ~in_new, F.lit("removed"))
        .when(~in_old & in_new, F.lit("added"))
        .when(in_old & in_new & ~same, F.lit("changed"))
    )
    compared = best.select(
        "series_id",
        "ts",
        F.col("old.value").alias("old_value"),
        F.when(in_old, F.col("old.tier")).alias("old_tier"),
        F.col("new.value").alias("new_value"),
        F.when(in_new, F.col("new.tier")).alias("new_tier"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())
    added = sole.where(F.col("value").isNotNull()).select(
        "series_id",
        "ts",
        F.lit(None).cast("int").alias("old_value"),
        F.lit(None).cast("string").alias("old_tier"),
        F.col("value").alias("new_value"),
        F.col("tier").alias("new_tier"),
        F.lit("added").alias("change"),
    )
    return added.unionByName(compared)

"""Refreshing the archive from landed pages, and rebuilding it from scratch.

``refresh_and_read`` is the incremental refresh: it finds the months a batch
of requests needs reloaded (missing hours, a better tier now available, the
open month), loads only the usable pages of those months from the routed
tier, merges them into the year partitions they touch, and reads each
request's range back.  Only the pages of listed months are parsed.  Unusable ones
among them are quarantined, and so are all pages that their url, status or lack of a
body already marks as unusable.  Side outputs (rejected requests, the rebuilt catalog,
quarantined pages) are written next to the archive.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import timestamp_literal
from hourly_archive.functions.urls import month_from_url, tier_from_url
from hourly_archive.operators.merge import merge_candidates, merged_pages
from hourly_archive.operators.pages import parse_landings, rejected, unfit_landing, usable_compact
from hourly_archive.operators.requests import requested_years, validate_requests
from hourly_archive.operators.stored import slice_range, stored_candidates
from hourly_archive.operators.tiers import catalog_as_text, refresh_tier, tier_intervals
from hourly_archive.operators.worklist import worklist_months
from hourly_archive.sources.archive import merge_pages_into_archive, read_archive, write_archive
from hourly_archive.sources.text_files import write_catalog
from hourly_archive.sources.workspace import new_folder, stored_once


#: Longest work list that is sent to every executor, some 20 MB.
BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class RefreshPaths:
    """Where a refresh keeps its tables."""

    archive: str
    catalog: str
    quarantine: str
    rejected_requests: str

    @classmethod
    def under(cls, folder: str) -> "RefreshPaths":
        return cls(
            archive=f"{folder}/archive",
            catalog=f"{folder}/catalog",
            quarantine=f"{folder}/quarantine",
            rejected_requests=f"{folder}/rejected_requests",
        )


def import_stored_hours(stored_hours: DataFrame, archive_path: str) -> None:
    """Initial archive from imported yearly rows: one reading per series and
    hour (best tier, then greater value), hours whose winner is missing left out."""
    merged = merge_candidates(stored_candidates(stored_hours))
    write_archive(merged.where(F.col("value").isNotNull()), archive_path)


def compact_landings(month_pages: DataFrame) -> DataFrame:
    """Parsed landings without html: what later steps need of each page."""
    return parse_landings(month_pages).select(
        "page_id", "series_id", "tier", "month", "fetched_at", "reason", "usable_lines"
    )


def parsed_once(spark: SparkSession, month_pages: DataFrame, path: str | None = None) -> DataFrame:
    """Parses pages once into compact rows, stored as Parquet in a new folder
    (``path``, else one below the shared checkpoint folder).  Later steps read the
    columns they need instead of parsing the pages again."""
    return stored_parse(spark, compact_landings(month_pages), path)


def stored_parse(spark: SparkSession, compact: DataFrame, path: str | None = None) -> DataFrame:
    """Writes the rows of ``compact_landings`` and reads them back."""
    path = path or new_folder(spark, "parsed-pages")
    compact.write.parquet(path)
    return spark.read.schema(compact.schema).parquet(path)


def addressed(month_pages: DataFrame) -> DataFrame:
    """Pages with the tier and month that their url names."""
    return month_pages.withColumns(
        {
            "tier": tier_from_url(F.col("url")),
            "month": month_from_url(F.col("url"), F.col("fetched_at")),
        }
    )


def listed_landings(
    month_pages: DataFrame, listed: DataFrame, as_of: _dt.datetime | None = None, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Parsed landings whose series_id and month, and tier if ``listed`` has one, are
    listed, landed by ``as_of`` if given.

    Html never crosses a shuffle.  A list of up to ``broadcast_rows`` rows goes to every
    executor, where the series, tier and month that a url names decide whether its page
    is parsed at all.  A longer list names most months anyway: then every page is parsed,
    and only its compact row meets the list.  The list is counted first, so store it before."""
    keys = listed.columns
    landed = month_pages if as_of is None else month_pages.where(F.col("fetched_at") <= timestamp_literal(as_of))
    if listed.count() > broadcast_rows:
        compact = compact_landings(landed)
        return compact.join(listed.hint("merge"), keys, "left_semi").select(*compact.columns)
    wanted = addressed(landed).join(F.broadcast(listed), keys, "left_semi")
    return compact_landings(wanted.select(*month_pages.columns))


def unfit_pages(month_pages: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Pages landed by ``as_of`` that are unusable by url, status or lack of a body,
    with the reason.  Needs no parsing."""
    landed = month_pages.where(F.col("fetched_at") <= timestamp_literal(as_of))
    reasons = addressed(landed).withColumn("reason", unfit_landing())
    return reasons.where(F.col("reason").isNotNull()).select("page_id", "series_id", "fetched_at", "reason")


def refresh_and_read(
    spark: SparkSession,
    stored_hours: DataFrame | None,
    month_pages: DataFrame,
    tier_index_pages: DataFrame,
    range_requests: DataFrame,
    as_of: _dt.datetime,
    paths: RefreshPaths,
) -> DataFrame:
    """Refreshes the archive for a batch of requests, then returns each valid
    request's hours that have a value: request_id, series_id, ts, value, tier.

    ``stored_hours`` seeds a new archive; pass None to refresh an archive
    that already exists at ``paths.archive``.
    """
    checked = validate_requests(range_requests)
    checked.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(paths.rejected_requests)
    requests = checked.where(F.col("error").isNull()).select("request_id", "series_id", "start_date", "end_date")

    if stored_hours is not None:
        import_stored_hours(stored_hours, paths.archive)
    years = requested_years(requests)
    archived = read_archive(spark, paths.archive, years)
    stored_view = archived.select(
        "series_id", F.col("ts").alias("Date"), F.col("value").cast("double").alias("Values"),
        F.col("tier").alias("datatype"),
    )

    intervals = tier_intervals(tier_index_pages)
    write_catalog(catalog_as_text(intervals.where(F.col("tier").isin("F", "P"))), paths.catalog)

    # Coverage and staleness look at every stored row, lower tiers included.
    coverage_source = stored_hours if stored_hours is not None else stored_view
    work = worklist_months(
        coverage_source,
        intervals,
        requests,
        as_of,
        staleness_catalog=intervals.where(F.col("tier").isin("F", "P")),
        tier_of=refresh_tier,
    ).select("series_id", "month", "tier")

    landings = stored_parse(spark, listed_landings(month_pages, stored_once(work), as_of))
    rejects = rejected(landings).unionByName(unfit_pages(month_pages, as_of)).distinct()
    rejects.write.mode("overwrite").parquet(paths.quarantine)
    merge_pages_into_archive(spark, paths.archive, usable_compact(landings).distinct())

    return slice_range(read_archive(spark, paths.archive, years), requests)


def rebuild_archive(
    spark: SparkSession, month_pages: DataFrame, archive_path: str, quarantine_path: str
) -> DataFrame:
    """Builds an archive from every usable landed page, with no stored data,
    and quarantines the rest.  Returns the visible archive: series_id, ts,
    value, tier."""
    landings = parsed_once(spark, month_pages)
    rejected(landings).distinct().write.mode("overwrite").parquet(quarantine_path)
    write_archive(merged_pages(usable_compact(landings).distinct()), archive_path)
    return read_archive(spark, archive_path).select("series_id", "ts", "value", "tier")

"""Ready-to-run jobs: each takes a SparkSession and the folder of landed
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that depend on "now" take ``as_of``; the default is the time of the
newest landing in the published snapshot of the tables
(``SNAPSHOT_AS_OF``).  Jobs that write (archives, catalogs, exported files,
quarantine lists, streaming progress) write below the session's checkpoint
folder, in a new sub-folder per run, and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourly_archive.operators import (
    charts,
    coverage,
    forecast,
    merge,
    pages,
    recent,
    replay,
    requests,
    revisions,
    statistics,
    storm_course,
    stored,
    tier_history as tier_moves,
    tiers,
    worklist,
    yearly_text,
)
from hourly_archive.plans import refresh
from hourly_archive.sources import archive, text_files
from hourly_archive.sources.tables import read_table
from hourly_archive.sources.workspace import new_folder, stored_once
from hourly_archive.streaming import alerts
from hourly_archive.streaming import coverage as coverage_stream
from hourly_archive.streaming import jobs as streams

# Newest landing of the published table snapshot; the open month is its month.
SNAPSHOT_AS_OF = _dt.datetime(2026, 6, 18, 12, 0, 0)


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return requests.valid_requests(read_table(spark, folder, "range_requests"))


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_hours")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "month_pages")


def _index_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tier_index_pages")


def _stored_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.catalog_from_text(read_table(spark, folder, "tier_catalog"))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return stored.clean_readings(_stored(spark, folder))


def _requested(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings of the series and months that valid requests overlap."""
    return stored.clean_readings(stored.requested_rows(_stored(spark, folder), _valid(spark, folder)))


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    """One compact row per usable landed page, from a stored parse."""
    return pages.usable_compact(refresh.parsed_once(spark, _pages(spark, folder))).distinct()


# Requests and calendar ------------------------------------------------------


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Typed dates or a rejection reason for every range request."""
    return requests.validate_requests(read_table(spark, folder, "range_requests"))


def hourly_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every expected hour of each valid request."""
    return requests.hourly_spine(_valid(spark, folder))


def monthly_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every month a valid request overlaps, with the hours it expects there."""
    return requests.monthly_spine(_valid(spark, folder))


def touched_years(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar years each valid request overlaps."""
    return requests.touched_years(_valid(spark, folder))


def calendar_fields(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Length, previous month, text key and openness of each requested month."""
    return requests.calendar_fields(requests.monthly_spine(_valid(spark, folder)), as_of)


# Pages: the parse chain -----------------------------------------------------


def page_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed page once, with the tier and month its url names."""
    return pages.page_inventory(_pages(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Landings delivered more than once."""
    return pages.duplicate_deliveries(_pages(spark, folder))


def data_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Text of the data block of each page."""
    return pages.data_blocks(_pages(spark, folder))


def day_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Day lines of each data block, numbered by position."""
    return pages.day_lines(_pages(spark, folder))


def day_label_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Day lines whose printed label disagrees with their position."""
    return pages.day_label_mismatch(_pages(spark, folder))


def fixed_width_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Day lines cut into 24 fixed-width cells."""
    return pages.fixed_width_cells(_pages(spark, folder))


def whitespace_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Day lines split on white space, flagged when they do not give 24 values."""
    return pages.whitespace_cells(_pages(spark, folder))


def hour_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Day lines reshaped to one row per hour."""
    return pages.hour_cells(_pages(spark, folder))


def hourly_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly cells with timestamp, series, tier and landing time."""
    return pages.hourly_timestamps(_pages(spark, folder))


def cast_values(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Cell text as integers; ``strict`` fails on a malformed cell of a page
    with the right number of days."""
    return pages.cast_values(_pages(spark, folder), strict=strict)


def mask_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Cell values with the missing token 9999 as NULL."""
    return pages.mask_sentinels(_pages(spark, folder))


def page_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly readings of every usable landed page."""
    return pages.page_readings(_pages(spark, folder))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Page readings that hold a value."""
    return pages.page_readings(_pages(spark, folder)).where(F.col("value").isNotNull())


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages that cannot be parsed, with the reason."""
    return pages.page_rejects(_pages(spark, folder))


def revision_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions landed per series, month and tier."""
    return pages.revision_inventory(_pages(spark, folder))


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per series and hour across all page revisions."""
    return merge.latest_of_pages(_usable(spark, folder))


# The open month -------------------------------------------------------------


def recent_window(
    spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF, export: bool = False
) -> DataFrame:
    """Chart data of the last and current month per series; with ``export``
    the two months are also written as monthly tab-separated files."""
    if export:
        export_monthly_files(spark, folder, as_of)
    return recent.recent_window(_pages(spark, folder), as_of)


def threshold_flags(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Recent chart data flagged against the storm line."""
    return recent.threshold_flags(_pages(spark, folder), as_of)


def current_month_snapshot(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The open month hour by hour, missing and future hours NULL."""
    return recent.current_month_snapshot(_pages(spark, folder), as_of)


def last_valid_reading(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The newest real reading of the day of ``as_of`` per series."""
    snapshot = recent.current_month_snapshot(_pages(spark, folder), as_of)
    return recent.last_valid_reading(snapshot, as_of)


def open_month_progress(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """How far the newest page of each series' open month is published."""
    return recent.open_month_progress(_pages(spark, folder), as_of)


def export_monthly_files(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Writes the last and current month of each series as monthly
    tab-separated files and returns what the files hold."""
    out = new_folder(spark, "monthly-files")
    text_files.write_monthly_files(recent.monthly_export_rows(_pages(spark, folder), as_of), out)
    return text_files.read_monthly_files(spark, out)


# Stored readings ------------------------------------------------------------


def import_yearly_files(spark: SparkSession, folder: str, yearly_files: str | None = None, series_id: str | None = None) -> DataFrame:
    """Clean stored readings (one per series and hour), written to a
    year-partitioned archive and read back.  ``yearly_files`` reads
    tab-separated yearly files instead of the ``stored_hours`` table; plain files
    need ``series_id``, as they name no series."""
    rows = archive.read_yearly_files(spark, yearly_files, series_id) if yearly_files else _stored(spark, folder)
    path = new_folder(spark, "archive")
    archive.write_archive(stored.with_stored_fetched_at(stored.clean_readings(rows)), path)
    return archive.read_archive(spark, path).select("series_id", "ts", "value", "tier")


def write_year_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stored readings written partitioned by year and read back."""
    path = new_folder(spark, "archive")
    archive.write_archive(stored.with_stored_fetched_at(_clean(spark, folder)), path)
    return archive.read_archive(spark, path).select("series_id", "ts", "value", "tier", "year")


def import_flat_yearly_files(spark: SparkSession, folder: str) -> DataFrame:
    """One archive, partitioned by year, from the flat yearly files of many machines.
    Lines that break the format are quarantined next to it with file and line number."""
    out = new_folder(spark, "flat-import")
    lines = yearly_text.file_lines(read_table(spark, folder, "yearly_files"))
    yearly_text.rejected_lines(lines).write.parquet(f"{out}/rejected_lines")
    readings = stored.with_stored_fetched_at(yearly_text.newest_lines(lines))
    archive.write_archive(readings, f"{out}/archive", "file_id")
    columns = ["series_id", "ts", "value", "tier", "file_id"]
    return archive.read_columns(spark, f"{out}/archive", readings.select(*columns).schema)


def yearly_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far each flat yearly file agrees with the archive rebuilt from all pages."""
    return yearly_text.yearly_file_audit(read_table(spark, folder, "yearly_files"), rebuild_archive_from_pages(spark, folder))


def stored_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hours held in more than one version."""
    return stored.stored_conflicts(_stored(spark, folder))


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stored hour and number of readings per series."""
    return stored.series_extent(_clean(spark, folder))


def chronological_order(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings sorted by series and time."""
    return stored.chronological_order(_clean(spark, folder))


def union_series(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings followed by parsed page readings, duplicates kept."""
    return merge.union_series(
        stored.with_stored_fetched_at(_clean(spark, folder)), pages.page_readings(_pages(spark, folder))
    )


def upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable page readings merged into the stored readings."""
    held = stored.stored_candidates(_stored(spark, folder))
    return merge.merged_pages(_usable(spark, folder), held).where(F.col("value").isNotNull())


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What applying all landed pages changes in the stored archive."""
    return merge.archive_changes(_stored(spark, folder), _usable(spark, folder))


# Ranges ---------------------------------------------------------------------


def slice_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings inside each valid request's range."""
    return stored.slice_range(_requested(spark, folder), _valid(spark, folder))


def range_read_with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour of each request's range, missing hours NULL."""
    return stored.range_read_with_gaps(_requested(spark, folder), _valid(spark, folder))


def range_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings of each request's range flagged against the storm line."""
    return stored.range_chart_data(_requested(spark, folder), _valid(spark, folder))


def range_chart_extent(spark: SparkSession, folder: str) -> DataFrame:
    """First and last hour and row count of each request's chart data."""
    return stored.chart_extent(range_chart_data(spark, folder))


def range_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's chart data reduced to the points that a chart can show."""
    return charts.range_chart_points(_requested(spark, folder), _valid(spark, folder))


def replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid request answered with the values known when it was made."""
    asked = requests.valid_requests(read_table(spark, folder, "range_requests"), "requested_at")
    months = stored_once(requests.monthly_spine(asked).select("series_id", "month").distinct())
    landed = refresh.stored_parse(spark, refresh.listed_landings(_pages(spark, folder), months))
    held = stored.stored_candidates(stored.requested_rows(_stored(spark, folder), asked)).distinct()
    read = merge.page_candidates(pages.explode_values(pages.usable_compact(landed).distinct()))
    return replay.replay_requests(replay.hour_versions(held.unionByName(read)), asked)


def storm_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive stored hours at or below the storm line, per series."""
    return stored.storm_periods(_clean(spark, folder))


def storm_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The typical course of a storm in each stored series."""
    return storm_course.storm_profile(stored_once(_clean(spark, folder)))


# Forecasts start here in the published snapshot; what they know is learned from before.
FORECASTS_FROM = _dt.date(2024, 9, 1)


def forecast_next_day(spark: SparkSession, folder: str, first_day: _dt.date = FORECASTS_FROM) -> DataFrame:
    """Every stored series forecast one day ahead.  The errors on past days, of the
    forecasts and of repeating the last reading, are written next to them."""
    out = new_folder(spark, "forecasts")
    readings = stored_once(_clean(spark, folder))
    forecast.forecast_days(readings, first_day).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    forecast.forecast_errors(forecasts, readings).write.parquet(f"{out}/errors")
    return forecasts.select("series_id", "ts", "forecast")


def period_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, monthly and yearly means and extremes of every stored series."""
    return statistics.period_statistics(_clean(spark, folder))


def page_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose value changed between landed revisions of one tier.  How many hours
    changed in each series and month is written next to them."""
    out = new_folder(spark, "revision-changes")
    revisions.page_revision_changes(_usable(spark, folder)).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    revisions.changed_hours(changes).write.parquet(f"{out}/changed_hours")
    return changes


def landing_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The hours that each landed page decides in an archive rebuilt from all pages, and
    whether the page can be deleted."""
    return revisions.landing_retention(stored_once(_usable(spark, folder)))


def tier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far real-time and provisional values lie from the better data that replace them."""
    return revisions.tier_accuracy(pages.explode_values(_usable(spark, folder)))


def monthly_tier_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hours per tier and missing hours, per series and month."""
    return stored.monthly_tier_mix(_clean(spark, folder))


def scan_archive(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Whole stored years each request's range touches, read from a
    year-partitioned archive with only those partitions scanned.  ``path`` names
    an existing archive; without it one is written from ``stored_hours``."""
    if path is None:
        path = new_folder(spark, "archive")
        archive.write_archive(stored.with_stored_fetched_at(_clean(spark, folder)), path)
    asked = _valid(spark, folder)
    readings = archive.read_archive(spark, path, requests.requested_years(asked))
    return requests.touched_years(asked).hint("merge").join(readings, ["series_id", "year"]).select("request_id", "series_id", "ts", "value", "tier")


# Coverage -------------------------------------------------------------------


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Requested hours the stored archive lacks."""
    return coverage.missing_hours(_stored(spark, folder), _valid(spark, folder))


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Requested months with absent hours, and how many."""
    return coverage.missing_months(_stored(spark, folder), _valid(spark, folder))


def missing_years(spark: SparkSession, folder: str) -> DataFrame:
    """Requested years with no stored row of the series, as twelve months each."""
    return coverage.missing_years(_stored(spark, folder), _valid(spark, folder))


def coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Months of each request the archive does not fully cover, as YYYY-MM."""
    return coverage.coverage_check(_stored(spark, folder), _valid(spark, folder))


# Tiers ----------------------------------------------------------------------


def availability_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Months each tier index page lists as available."""
    return tiers.availability_cells(_index_pages(spark, folder))


def tier_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """First and last available month per series and tier, newest pages."""
    return tiers.tier_intervals(_index_pages(spark, folder))


def rebuild_tier_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """F and P catalog rows rebuilt from the newest index pages, written as
    a CSV catalog and read back."""
    out = new_folder(spark, "catalog")
    text_files.write_catalog(tiers.rebuild_tier_catalog(_index_pages(spark, folder)), out)
    return text_files.read_catalog(spark, out)


def tier_catalog_io(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog as typed intervals, after a round trip through
    its CSV text form."""
    out = new_folder(spark, "catalog")
    text_files.write_catalog(read_table(spark, folder, "tier_catalog"), out)
    return tiers.catalog_from_text(text_files.read_catalog(spark, out))


def tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each month of each series moved between real-time, provisional and final data."""
    return tier_moves.tier_history(_index_pages(spark, folder))


def catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose stored catalog differs from the newest index pages."""
    return tiers.catalog_drift(
        read_table(spark, folder, "tier_catalog"), tiers.rebuild_tier_catalog(_index_pages(spark, folder))
    )


def route_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Tier to load each requested month from, by the stored catalog."""
    return tiers.route_tier(_valid(spark, folder), _stored_catalog(spark, folder))


def route_tier_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Tier routing by year from the newest index pages."""
    return tiers.route_tier_by_year(_valid(spark, folder), tiers.tier_intervals(_index_pages(spark, folder)))


def stale_months(spark: SparkSession, folder: str) -> DataFrame:
    """Requested months stored in a tier other than the stored catalog assigns."""
    return tiers.stale_months(_stored(spark, folder), _stored_catalog(spark, folder), _valid(spark, folder))


def best_tier_check(spark: SparkSession, folder: str) -> DataFrame:
    """Requested months a better tier now covers, by the rebuilt catalog."""
    rebuilt = tiers.tier_intervals(_index_pages(spark, folder)).where(F.col("tier").isin("F", "P"))
    return tiers.stale_months(_stored(spark, folder), rebuilt, _valid(spark, folder)).select(
        "request_id", "month", "expected_tier"
    )


# Work list and refresh ------------------------------------------------------


def refresh_worklist(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Months to reload (missing, stale, open) with tier, url and reasons."""
    return worklist.refresh_worklist(
        _stored(spark, folder),
        _stored_catalog(spark, folder),
        _valid(spark, folder),
        read_table(spark, folder, "series_registry"),
        as_of,
    )


def page_urls(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Page address of each work-list month."""
    return refresh_worklist(spark, folder, as_of).select("series_id", "month", "tier", "url")


def unlanded_worklist(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Work-list months with no usable page of the routed tier landed yet."""
    work = stored_once(refresh_worklist(spark, folder, as_of).select("series_id", "month", "tier", "url"))
    landed = refresh.listed_landings(_pages(spark, folder), work.select("series_id", "month", "tier"), as_of)
    return worklist.unlanded(work, pages.usable_compact(landed), as_of)


def refresh_and_read(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Refresh a new archive seeded from the stored rows for all range
    requests, then return each request's hourly values."""
    paths = refresh.RefreshPaths.under(new_folder(spark, "refresh"))
    return refresh.refresh_and_read(
        spark,
        _stored(spark, folder),
        _pages(spark, folder),
        _index_pages(spark, folder),
        read_table(spark, folder, "range_requests"),
        as_of,
        paths,
    )


def rebuild_archive_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole archive rebuilt from all landed pages, no stored data."""
    out = new_folder(spark, "rebuild")
    return refresh.rebuild_archive(spark, _pages(spark, folder), f"{out}/archive", f"{out}/quarantine")


# Streams --------------------------------------------------------------------


# The landed pages of a table folder stream from its month_pages files.
PAGES_GLOB = "month_pages*.parquet"


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds an archive from the stored rows, then applies every landed page
    to it as a stream; returns the final archive."""
    out = new_folder(spark, "stream-refresh")
    archive.write_archive(stored.with_stored_fetched_at(_clean(spark, folder)), f"{out}/archive")
    return streams.stream_refresh(
        spark, folder, f"{out}/archive", f"{out}/quarantine", f"{out}/checkpoint", file_glob=PAGES_GLOB
    )


def stream_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantines unusable pages as they stream in; returns the quarantine table."""
    out = new_folder(spark, "stream-rejects")
    return streams.stream_page_rejects(
        spark, folder, f"{out}/quarantine", f"{out}/checkpoint", file_glob=PAGES_GLOB
    )


def stream_open_month_latest(spark: SparkSession, folder: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Per series, the newest valued hour of the open month, kept up to date
    as pages stream in."""
    out = new_folder(spark, "stream-open-month")
    return streams.stream_open_month_latest(
        spark, folder, f"{out}/chosen", f"{out}/checkpoint", recent.open_month(as_of), file_glob=PAGES_GLOB
    )


def stream_storm_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for storm hours on real-time pages, raised and followed as pages stream in."""
    out = new_folder(spark, "storm-alerts")
    return alerts.stream_storm_alerts(spark, folder, f"{out}/alerts", f"{out}/checkpoint", file_glob=PAGES_GLOB)


def stream_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The hours that the archive holds, recorded while pages stream into it.  Missing
    months of all requests are then reported from that record alone, next to it."""
    out = new_folder(spark, "stream-coverage")
    archive.write_archive(stored.with_stored_fetched_at(_clean(spark, folder)), f"{out}/archive")
    record = coverage_stream.stream_coverage(
        spark, folder, f"{out}/archive", f"{out}/record", f"{out}/quarantine", f"{out}/checkpoint", file_glob=PAGES_GLOB
    )
    coverage.missing_by_record(record, _valid(spark, folder)).write.parquet(f"{out}/missing_months")
    return record

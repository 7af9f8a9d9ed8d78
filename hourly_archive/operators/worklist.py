"""The refresh work list: which series-months to reload, from which tier and url.

A month is reloaded when it is missing hours, when it is stale (stored in a
tier other than the catalog assigns), or when it is the open month and a
request reaches it.  Months after the open month are never listed, and months
the catalog cannot route (before the first tier, or in a hole) are left out.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import timestamp_literal
from hourly_archive.functions.urls import page_url
from hourly_archive.operators.coverage import missing_months
from hourly_archive.operators.recent import open_month
from hourly_archive.operators.stored import requested_rows
from hourly_archive.operators.tiers import month_tier, route_months, stale_series_months


def worklist_months(
    stored_hours: DataFrame,
    catalog: DataFrame,
    requests: DataFrame,
    as_of: _dt.datetime,
    staleness_catalog: DataFrame | None = None,
    tier_of: Callable[[Column], Column] = month_tier,
) -> DataFrame:
    """Months to reload with their tier and sorted reasons.

    ``catalog`` (typed: series_id, tier, start_month, end_month) routes the
    months by the rule ``tier_of``; staleness is judged against ``staleness_catalog``
    when given, else against ``catalog``.  Columns: series_id, month, tier, reasons.
    """
    current = F.lit(open_month(as_of))
    missing = missing_months(stored_hours, requests).select(
        "series_id", "month", F.lit("missing").alias("reason")
    )
    stale = stale_series_months(
        requested_rows(stored_hours, requests), staleness_catalog if staleness_catalog is not None else catalog
    ).select("series_id", "month", F.lit("stale").alias("reason"))
    opened = (
        requests.where(F.col("end_date") >= current)
        .select("series_id")
        .distinct()
        .select("series_id", current.alias("month"), F.lit("open").alias("reason"))
    )
    reasons = (
        missing.unionByName(stale)
        .unionByName(opened)
        .where(F.col("month") <= current)
        .groupBy("series_id", "month")
        .agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    )
    return route_months(reasons, catalog, tier_of).where(F.col("tier").isNotNull())


def refresh_worklist(
    stored_hours: DataFrame,
    catalog: DataFrame,
    requests: DataFrame,
    series_registry: DataFrame,
    as_of: _dt.datetime,
) -> DataFrame:
    """Months to reload with tier, page url and reasons ('missing', 'stale',
    'open').  Columns: series_id, month, tier, url, reasons."""
    months = worklist_months(stored_hours, catalog, requests, as_of)
    return page_urls(months, series_registry).select("series_id", "month", "tier", "url", "reasons")


def page_urls(worklist: DataFrame, series_registry: DataFrame) -> DataFrame:
    """Adds the url of each (series_id, month, tier): the series' base url,
    the tier directory and the month as YYYYMM.  Unknown series get NULL."""
    registry = series_registry.select("series_id", "base_url")
    return worklist.join(registry, "series_id", "left").select(
        *worklist.columns, page_url(F.col("base_url"), F.col("tier"), F.col("month")).alias("url")
    )


def unlanded(worklist: DataFrame, pages: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Work-list rows with no usable page of that series, month and tier
    landed by ``as_of``.  ``pages`` are compact usable pages."""
    landed = (
        pages.where(F.col("fetched_at") <= timestamp_literal(as_of))
        .select("series_id", "month", "tier")
        .distinct()
    )
    return worklist.join(landed, ["series_id", "month", "tier"], "left_anti")

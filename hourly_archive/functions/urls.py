"""Page addresses: read the tier and month a url names, and build urls for a work list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import month_start, previous_month
from hourly_archive.model import (
    LAST_MONTH_ALIAS,
    PAGE_DIR_PREFIX,
    PRESENT_MONTH_ALIAS,
    TIER_PATH_NAME,
)


def _tier_segment_pattern(prefix: str) -> str:
    names = "|".join(TIER_PATH_NAME.values())
    return rf"/{prefix}({names})(?:/([^/]*))?(/|$)"


def _url_path(url: Column) -> Column:
    """The url without its query string or fragment."""
    return F.regexp_replace(url, r"[?#].*$", "")


def tier_from_url(url: Column, prefix: str = PAGE_DIR_PREFIX) -> Column:
    """'F', 'P' or 'RT' for a path segment <prefix>final / provisional / realtime."""
    name = F.regexp_extract(_url_path(url), _tier_segment_pattern(prefix), 1)
    tier = F.lit(None).cast("string")
    for code, path_name in TIER_PATH_NAME.items():
        tier = F.when(name == path_name, F.lit(code)).otherwise(tier)
    return tier


def month_from_url(url: Column, fetched_at: Column, prefix: str = PAGE_DIR_PREFIX) -> Column:
    """First day of the month the segment after the tier names.

    ``YYYYMM`` (month 01-12) is that month; the aliases resolve against the
    landing time: ``presentmonth`` is the month of ``fetched_at`` and
    ``lastmonth`` the month before.  Anything else is NULL.
    """
    segment = F.regexp_extract(_url_path(url), _tier_segment_pattern(prefix), 2)
    explicit = F.when(
        segment.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"), F.to_date(segment, "yyyyMM")
    )
    present = month_start(fetched_at)
    return (
        F.when(segment == PRESENT_MONTH_ALIAS, present)
        .when(segment == LAST_MONTH_ALIAS, previous_month(present))
        .otherwise(explicit)
    )


def page_url(base_url: Column, tier: Column, month: Column, prefix: str = PAGE_DIR_PREFIX) -> Column:
    """``<base>/<prefix><tier name>/<YYYYMM>/index.html``; NULL if any part is."""
    name = F.lit(None).cast("string")
    for code, path_name in TIER_PATH_NAME.items():
        name = F.when(tier == code, F.lit(path_name)).otherwise(name)
    return F.concat(
        base_url, F.lit(f"/{prefix}"), name, F.lit("/"), F.date_format(month, "yyyyMM"), F.lit("/index.html")
    )

"""Quality tiers: availability from index pages, tier catalogs, routing and staleness.

Each tier (F final, P provisional, RT real-time) has an index page listing the
months it holds, as a table of year rows with month cells.  A catalog holds,
per series and tier, the first and last month of that tier.  Routing decides
which tier a month should be loaded from; a stored month is stale when it
lies inside the F or P interval but holds a reading of another tier.

Catalogs have at most one row per series and tier, so their size is bounded
by the number of series; joins to them are left to adaptive execution, which
broadcasts them after measuring their size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import month_from_key, month_key, month_start
from hourly_archive.functions.text import strip_tags
from hourly_archive.model import MISSING_TOKEN
from hourly_archive.operators.requests import monthly_spine
from hourly_archive.operators.stored import requested_rows

_TABLE = r"(?s)<table(?:\s[^>]*)?>(.*?)</table>"
_ROW = r"(?s)<tr(?:\s[^>]*)?>(.*?)</tr>"
_CELL = r"(?s)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]>"


def _cell_text(cell: Column) -> Column:
    """Cell text: tags removed, &nbsp; read as a space, trimmed."""
    plain = F.replace(strip_tags(cell), F.lit("&nbsp;"), F.lit(" "))
    return F.regexp_replace(plain, r"^\s+|\s+$", "")


def available_months(html: Column) -> Column:
    """Array of struct(year, month_no) listed by the first table of an index page.

    Year rows are rows whose first cell is a 4-digit year; cells 3 to 14
    (1-based) whose text is an integer 1-12 name an available month.
    """
    table = F.regexp_extract(html, _TABLE, 1)
    rows = F.regexp_extract_all(table, F.lit(_ROW), F.lit(1))
    row_cells = F.transform(
        rows, lambda row: F.transform(F.regexp_extract_all(row, F.lit(_CELL), F.lit(1)), _cell_text)
    )
    year_rows = F.filter(row_cells, lambda cells: F.get(cells, F.lit(0)).rlike(r"^[0-9]{4}$"))

    def months_of(cells: Column) -> Column:
        month_cells = F.filter(
            F.slice(cells, 3, 12),
            lambda c: c.rlike(r"^[0-9]{1,2}$") & c.cast("int").between(1, 12),
        )
        return F.transform(
            month_cells,
            lambda c: F.struct(
                F.element_at(cells, 1).cast("int").alias("year"), c.cast("int").alias("month_no")
            ),
        )

    return F.array_distinct(F.flatten(F.transform(year_rows, months_of)))


def availability_cells(tier_index_pages: DataFrame) -> DataFrame:
    """Months each index page lists: index_id, series_id, tier, fetched_at,
    year, month_no.  Pages without a table give no rows."""
    return tier_index_pages.select(
        "index_id",
        "series_id",
        "tier",
        "fetched_at",
        F.explode(available_months(F.col("html"))).alias("m"),
    ).select("index_id", "series_id", "tier", "fetched_at", "m.year", "m.month_no")


def tier_intervals(tier_index_pages: DataFrame) -> DataFrame:
    """First and last available month per series and tier, from the newest
    index page (latest fetched_at, then greatest index_id) that lists any.

    The bounds of one page are computed on its own row; only one small
    struct per page reaches the shuffle.  Columns: series_id, tier,
    start_month, end_month.
    """
    pages = tier_index_pages.select(
        "index_id", "series_id", "tier", "fetched_at", available_months(F.col("html")).alias("months")
    ).where(F.size("months") > 0)
    bounds = pages.select(
        "series_id",
        "tier",
        F.struct(
            "fetched_at",
            "index_id",
            F.array_min("months").alias("first"),
            F.array_max("months").alias("last"),
        ).alias("page"),
    )
    newest = bounds.groupBy("series_id", "tier").agg(F.max("page").alias("page"))
    return newest.select(
        "series_id",
        "tier",
        F.make_date("page.first.year", "page.first.month_no", F.lit(1)).alias("start_month"),
        F.make_date("page.last.year", "page.last.month_no", F.lit(1)).alias("end_month"),
    )


def rebuild_tier_catalog(tier_index_pages: DataFrame) -> DataFrame:
    """The F and P rows of the tier catalog from the newest index pages, as
    text: series_id, datatype, starttime, endtime ('YYYY-MM')."""
    return catalog_as_text(tier_intervals(tier_index_pages).where(F.col("tier").isin("F", "P")))


def catalog_as_text(catalog: DataFrame) -> DataFrame:
    """Typed catalog (series_id, tier, start_month, end_month) to its text
    form (series_id, datatype, starttime, endtime)."""
    return catalog.select(
        "series_id",
        F.col("tier").alias("datatype"),
        month_key(F.col("start_month")).alias("starttime"),
        month_key(F.col("end_month")).alias("endtime"),
    )


def catalog_from_text(tier_catalog: DataFrame) -> DataFrame:
    """Text catalog rows (series_id, datatype, starttime, endtime) to typed
    month intervals: series_id, tier, start_month, end_month."""
    return tier_catalog.select(
        "series_id",
        F.col("datatype").alias("tier"),
        month_from_key(F.col("starttime")).alias("start_month"),
        month_from_key(F.col("endtime")).alias("end_month"),
    ).distinct()


def catalog_per_series(catalog: DataFrame) -> DataFrame:
    """One row per series with the bounds of each tier and the last
    catalogued month of any tier."""

    def bound(agg, tier: str, col: str, name: str) -> Column:
        return agg(F.when(F.col("tier") == tier, F.col(col))).alias(name)

    return catalog.groupBy("series_id").agg(
        bound(F.min, "F", "start_month", "f_start"),
        bound(F.max, "F", "end_month", "f_end"),
        bound(F.min, "P", "start_month", "p_start"),
        bound(F.max, "P", "end_month", "p_end"),
        bound(F.min, "RT", "start_month", "rt_start"),
        bound(F.max, "RT", "end_month", "rt_end"),
        F.max("end_month").alias("last_month"),
    )


def _inside(month: Column, start: str, end: str) -> Column:
    return month.between(F.col(start), F.col(end))


def month_tier(month: Column) -> Column:
    """Routing of a month against catalog_per_series columns: F inside the F
    interval, else P inside the P interval, else RT inside an RT interval or
    after every catalogued month (or with no catalog), else NULL."""
    return (
        F.when(_inside(month, "f_start", "f_end"), F.lit("F"))
        .when(_inside(month, "p_start", "p_end"), F.lit("P"))
        .when(_inside(month, "rt_start", "rt_end"), F.lit("RT"))
        .when(F.col("last_month").isNull() | (month > F.col("last_month")), F.lit("RT"))
    )


def refresh_tier(month: Column) -> Column:
    """Routing of a month where the catalog also knows when the RT tier starts.

    F and P keep their intervals.  Of the other months of a series with an RT interval,
    those from its start on load from RT, which has no end; earlier ones that follow the
    end of F or P load from P, whose pages appear before its index lists them.  A series
    without an RT interval is routed as by ``month_tier``."""
    after_better = (month > F.col("f_end")) | (month > F.col("p_end"))
    return (
        F.when(F.col("rt_start").isNull(), month_tier(month))
        .when(_inside(month, "f_start", "f_end"), F.lit("F"))
        .when(_inside(month, "p_start", "p_end"), F.lit("P"))
        .when(month >= F.col("rt_start"), F.lit("RT"))
        .when(after_better, F.lit("P"))
    )


def expected_tier(month: Column) -> Column:
    """The tier a stored month must hold when it lies in the F or P interval."""
    return F.when(_inside(month, "f_start", "f_end"), F.lit("F")).when(
        _inside(month, "p_start", "p_end"), F.lit("P")
    )


def route_months(
    months: DataFrame, catalog: DataFrame, tier_of: Callable[[Column], Column] = month_tier
) -> DataFrame:
    """Adds ``tier`` to rows with series_id and month, routed by month.  ``tier_of``
    gives the tier of a month from the columns of ``catalog_per_series``."""
    per_series = catalog_per_series(catalog)
    return months.join(per_series, "series_id", "left").select(
        *months.columns, tier_of(F.col("month")).alias("tier")
    )


def route_tier(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tier to load each requested month from: request_id, series_id, month, tier."""
    months = monthly_spine(requests).select("request_id", "series_id", "month")
    return route_months(months, catalog)


def route_tier_by_year(requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """Routing by year: F up to the year the F tier ends, P before the year
    the RT tier starts, RT after.  A series without F never gets F; without
    RT every year after the F year gets P."""
    months = monthly_spine(requests).select("request_id", "series_id", "month")
    per_series = catalog_per_series(intervals)
    year = F.year("month")
    tier = (
        F.when(F.col("f_end").isNotNull() & (year <= F.year("f_end")), F.lit("F"))
        .when(F.col("rt_start").isNull() | (year < F.year("rt_start")), F.lit("P"))
        .otherwise(F.lit("RT"))
    )
    return months.join(per_series, "series_id", "left").select(
        "request_id", "series_id", "month", tier.alias("tier")
    )


def stale_series_months(stored_hours: DataFrame, catalog: DataFrame) -> DataFrame:
    """(series_id, month, expected_tier) for months inside the F or P interval
    holding a real stored value of another tier."""
    tiers_held = (
        stored_hours.where(F.col("Values").isNotNull() & (F.col("Values") != MISSING_TOKEN))
        .select("series_id", month_start(F.col("Date")).alias("month"), F.col("datatype").alias("held"))
        .distinct()
    )
    per_series = catalog_per_series(catalog)
    routed = tiers_held.join(per_series, "series_id").select(
        "series_id", "month", "held", expected_tier(F.col("month")).alias("expected_tier")
    )
    return (
        routed.where(F.col("expected_tier").isNotNull() & (F.col("held") != F.col("expected_tier")))
        .select("series_id", "month", "expected_tier")
        .distinct()
    )


def stale_months(stored_hours: DataFrame, catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Stale months overlapping each request: request_id, series_id, month, expected_tier."""
    months = monthly_spine(requests).select("request_id", "series_id", "month")
    stale = stale_series_months(requested_rows(stored_hours, requests), catalog)
    return months.hint("merge").join(stale, ["series_id", "month"]).select(
        "request_id", "series_id", "month", "expected_tier"
    )


def catalog_drift(stored_catalog: DataFrame, rebuilt_catalog: DataFrame) -> DataFrame:
    """(series_id, datatype) pairs whose stored bounds differ from the rebuilt
    ones, or that exist on one side only."""
    old = stored_catalog.select(
        "series_id", "datatype", F.col("starttime").alias("stored_start"), F.col("endtime").alias("stored_end")
    ).distinct()
    new = rebuilt_catalog.select(
        "series_id", "datatype", F.col("starttime").alias("new_start"), F.col("endtime").alias("new_end")
    )
    both = old.join(new, ["series_id", "datatype"], "full_outer")
    same = F.col("stored_start").eqNullSafe(F.col("new_start")) & F.col("stored_end").eqNullSafe(
        F.col("new_end")
    )
    return both.where(~same).select(
        "series_id", "datatype", "stored_start", "stored_end", "new_start", "new_end"
    )

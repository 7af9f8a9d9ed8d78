"""The parse chain: landed monthly pages to hourly readings.

A landed page is one row of a ``month_pages`` table (page_id, series_id, url,
status, html, fetched_at).  The same ``page_id`` may be landed several times;
such rows are identical copies.

Design: every page is parsed on its own row with built-in string and
higher-order functions (a narrow stage).  Copies are removed only after the
page has been reduced to a compact record, with ``distinct()`` over the
derived columns: it is a hash aggregate that combines copies map-side, so a
page delivered a million times costs one row per map task in the shuffle and
the html itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourly_archive.functions import text
from hourly_archive.functions.calendar import add_hours, days_in_month
from hourly_archive.functions.urls import month_from_url, tier_from_url
from hourly_archive.model import HEADER_LINES, HOURS_PER_DAY, MISSING_TOKEN


def unfit_landing() -> Column:
    """Why a landing is unusable whatever its text says, else NULL."""
    return (
        F.when(F.col("html").isNull(), F.lit("no_body"))
        .when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit("http_status"))
        .when(F.col("tier").isNull() | F.col("month").isNull(), F.lit("bad_url"))
    )


def parse_landings(month_pages: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """One row per landing (copies kept) with everything parsing can tell.

    Adds: tier, month (first day), n_days, block, lines (array of day lines),
    reason (NULL for a usable page, else the first failed check) and
    usable_lines (the day lines of a usable page, NULL otherwise).
    """
    pages = month_pages.select(
        "page_id",
        "series_id",
        "url",
        "status",
        "html",
        "fetched_at",
        tier_from_url(F.col("url")).alias("tier"),
        month_from_url(F.col("url"), F.col("fetched_at")).alias("month"),
    )
    pages = pages.withColumn("block", text.data_block(F.col("html")))
    pages = pages.withColumn("lines", text.day_lines(F.col("block"), header_lines))
    pages = pages.withColumn("n_days", days_in_month(F.col("month")))
    reason = (
        unfit_landing()
        .when(F.col("block").isNull(), F.lit("no_block"))
        .when(F.size(F.col("lines")) != F.col("n_days"), F.lit("day_count"))
        .when(~text.grid_is_valid(F.col("lines")), F.lit("bad_cell"))
    )
    return pages.withColumn("reason", reason).withColumn(
        "usable_lines", F.when(F.col("reason").isNull(), F.col("lines"))
    )


def where_set(col: Column) -> Column:
    """Generator yielding ``col`` once when it is set and nothing otherwise.

    Selecting parsed rows this way instead of with a filter matters: Catalyst
    pushes a filter below the projections that parse the page and inlines the
    parse into the filter condition, so every page would be parsed again just
    to be tested.  A generator is a barrier the test cannot be pushed through.
    """
    return F.explode(F.when(col.isNotNull(), F.array(col)))


def usable_compact(landings: DataFrame) -> DataFrame:
    """Compact rows of the usable landings of ``parse_landings`` (copies kept):
    page_id, series_id, tier, month, fetched_at, lines."""
    return landings.select(
        "page_id", "series_id", "tier", "month", "fetched_at", where_set(F.col("usable_lines")).alias("lines")
    )


def rejected(landings: DataFrame) -> DataFrame:
    """Unusable landings of ``parse_landings`` (copies kept): page_id,
    series_id, fetched_at, reason."""
    return landings.select("page_id", "series_id", "fetched_at", where_set(F.col("reason")).alias("reason"))


def page_inventory(month_pages: DataFrame) -> DataFrame:
    """Every landed page once, with the tier and month its url names.

    Columns: page_id, series_id, tier, month, fetched_at, status.
    """
    return (
        parse_landings(month_pages)
        .select("page_id", "series_id", "tier", "month", "fetched_at", "status")
        .distinct()
    )


def data_blocks(month_pages: DataFrame) -> DataFrame:
    """Text of the first ``<pre class="data">`` block of each page, tags
    removed, line breaks and spaces kept.  Pages without one give no row."""
    blocks = month_pages.select("page_id", text.data_block(F.col("html")).alias("block"))
    return blocks.select("page_id", where_set(F.col("block")).alias("block")).distinct()


def _distinct_lines(month_pages: DataFrame, *keep: str, header_lines: int = HEADER_LINES) -> DataFrame:
    landings = parse_landings(month_pages, header_lines)
    return landings.select("page_id", *keep, where_set(F.col("lines")).alias("lines")).distinct()


def day_lines(month_pages: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """Day lines of each data block numbered by position (header and blank
    lines removed).  Columns: page_id, day, line."""
    return _distinct_lines(month_pages, header_lines=header_lines).select(
        "page_id", F.posexplode("lines").alias("pos", "line")
    ).select("page_id", (F.col("pos") + 1).alias("day"), "line")


def day_label_mismatch(month_pages: DataFrame) -> DataFrame:
    """Day lines whose printed label (first two characters, trimmed) is not
    the decimal form of their position.  Columns: page_id, day, label."""
    lines = day_lines(month_pages)
    return (
        lines.select("page_id", "day", text.day_label(F.col("line")).alias("label"))
        .where(F.col("label") != F.col("day").cast("string"))
    )


def fixed_width_cells(month_pages: DataFrame) -> DataFrame:
    """Each day line cut into 24 fixed-width cells (spaces kept).
    Columns: page_id, day, cells."""
    return day_lines(month_pages).select(
        "page_id", "day", text.fixed_width_cells(F.col("line")).alias("cells")
    )


def whitespace_cells(month_pages: DataFrame) -> DataFrame:
    """Each day line split at runs of white space, day label removed, with a
    flag for lines that do not give exactly 24 values (fused storm values,
    runs of nines).  Columns: page_id, day, cells, well_formed."""
    return day_lines(month_pages).select(
        "page_id",
        "day",
        text.whitespace_cells(F.col("line")).alias("cells"),
    ).withColumn("well_formed", F.size("cells") == HOURS_PER_DAY)


def hour_cells(month_pages: DataFrame) -> DataFrame:
    """Day x 24 grid reshaped to one row per hour.
    Columns: page_id, day, hour, cell (trimmed of spaces)."""
    return fixed_width_cells(month_pages).select(
        "page_id", "day", F.posexplode("cells").alias("hour", "cell")
    ).select("page_id", "day", "hour", F.trim("cell").alias("cell"))


def _timestamped_cells(month_pages: DataFrame) -> DataFrame:
    """Cells of pages with a known month, lines beyond the month's last day
    dropped, with their timestamp; keeps n_days and the page's line count."""
    pages = _distinct_lines(month_pages, "series_id", "tier", "month", "fetched_at").where(
        F.col("month").isNotNull()
    )
    pages = pages.withColumn("n_days", days_in_month(F.col("month")))
    lines = pages.select(
        "page_id",
        "series_id",
        "tier",
        "month",
        "fetched_at",
        "n_days",
        F.size("lines").alias("n_lines"),
        F.posexplode("lines").alias("pos", "line"),
    ).where(F.col("pos") < F.col("n_days"))
    cells = lines.select(
        "*", F.posexplode(text.fixed_width_cells(F.col("line"))).alias("hour", "raw_cell")
    )
    return cells.select(
        "page_id",
        "series_id",
        "tier",
        add_hours(F.col("month").cast("timestamp_ntz"), F.col("pos") * HOURS_PER_DAY + F.col("hour")).alias(
            "ts"
        ),
        F.trim("raw_cell").alias("cell"),
        "fetched_at",
        "n_days",
        "n_lines",
    )


def hourly_timestamps(month_pages: DataFrame) -> DataFrame:
    """Each hourly cell with its timestamp, series, tier and landing time.
    Grid hour k (1-24) is hour k-1 of the same day.
    Columns: page_id, series_id, tier, ts, cell, fetched_at."""
    return _timestamped_cells(month_pages).select(
        "page_id", "series_id", "tier", "ts", "cell", "fetched_at"
    )


def cast_values(month_pages: DataFrame, strict: bool = False) -> DataFrame:
    """Cell text to integers; text that is not an optional minus sign and one
    to four digits becomes NULL (9999 is kept here).

    With ``strict=True`` the job fails instead when a page with the right
    number of day lines holds such a cell.  Columns: page_id, series_id, ts, value.
    """
    cells = _timestamped_cells(month_pages)
    value = text.cell_value(F.col("cell"))
    if strict:
        malformed = (F.col("n_lines") == F.col("n_days")) & ~text.is_integer_cell(F.col("cell"))
        value = F.when(
            malformed,
            F.raise_error(
                F.concat(
                    F.lit("malformed cell '"),
                    F.col("cell"),
                    F.lit("' in page "),
                    F.col("page_id").cast("string"),
                    F.lit(" at "),
                    F.col("ts").cast("string"),
                )
            ).cast("int"),
        ).otherwise(value)
    return cells.select("page_id", "series_id", "ts", value.alias("value"))


def mask_sentinels(month_pages: DataFrame) -> DataFrame:
    """The missing-value token 9999 becomes NULL; nothing else changes."""
    return cast_values(month_pages).withColumn("value", text.mask_missing(F.col("value")))


def usable_pages(month_pages: DataFrame) -> DataFrame:
    """One compact row per usable page: page_id, series_id, tier, month,
    fetched_at, lines (its day lines, one per day of the month)."""
    return usable_compact(parse_landings(month_pages)).distinct()


def explode_values(pages: DataFrame, *keep: str) -> DataFrame:
    """Compact page rows to one row per hour: ts = month start + day + hour.

    Lines are exploded first and cut into 24 values with plain expressions,
    so the whole step runs as generated code."""
    cols = ["page_id", "series_id", "tier", "month", "fetched_at", *keep]
    days = pages.select(*cols, F.posexplode("lines").alias("day", "line"))
    hours = days.select(*cols, "day", F.posexplode(text.line_values(F.col("line"))).alias("hour", "value"))
    ts = add_hours(F.col("month").cast("timestamp_ntz"), F.col("day") * HOURS_PER_DAY + F.col("hour"))
    return hours.select(*cols, ts.alias("ts"), "value")


def page_readings(month_pages: DataFrame) -> DataFrame:
    """Hourly readings of every usable page (the parse chain end to end).

    A page is usable if it was fetched with status 200, its url names a tier
    and month, it has a data block with exactly one line per day of the month,
    and every cell is an integer.  Columns: page_id, series_id, tier, ts,
    value (NULL for 9999), fetched_at.
    """
    return explode_values(usable_pages(month_pages)).select(
        "page_id", "series_id", "tier", "ts", "value", "fetched_at"
    )


def page_rejects(month_pages: DataFrame) -> DataFrame:
    """Quarantine list: each page that cannot be parsed, with the first
    failed check.  Columns: page_id, series_id, fetched_at, reason."""
    return rejected(parse_landings(month_pages)).distinct()


def duplicate_deliveries(month_pages: DataFrame) -> DataFrame:
    """Landings delivered more than once.  Columns: page_id, series_id, n_deliveries."""
    return (
        month_pages.groupBy("page_id", "series_id")
        .agg(F.count(F.lit(1)).alias("n_deliveries"))
        .where(F.col("n_deliveries") > 1)
    )


def revision_inventory(month_pages: DataFrame) -> DataFrame:
    """Revisions landed per series, month and tier: how many pages, how many
    usable, first and last landing time."""
    pages = (
        parse_landings(month_pages)
        .where(F.col("tier").isNotNull() & F.col("month").isNotNull())
        .select("page_id", "series_id", "month", "tier", "fetched_at", F.col("reason").isNull().alias("usable"))
        .distinct()
    )
    return pages.groupBy("series_id", "month", "tier").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("usable"), F.lit(1))).alias("n_usable"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def page_values(lines: Column) -> Column:
    """The hourly values of a usable page's day lines as one array."""
    return text.grid_values(lines, MISSING_TOKEN)


def values_published(values: Column) -> Column:
    """Number of hours with a value in a page's value array."""
    return F.size(F.filter(values, lambda v: v.isNotNull()))

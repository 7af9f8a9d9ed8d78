"""Builders of small landed tables for tests.

All pages, series names and addresses here are made up for the tests; they
follow the published page layout (8 header lines, then one fixed-width line
per day with 24 four-character cells in three blocks of eight).
"""

from __future__ import annotations

import calendar
import datetime as dt

from hourly_archive.model import MONTH_PAGES_SCHEMA

BASE = "https://example.test/demo"
TIER_DIR = {"F": "final", "P": "provisional", "RT": "realtime"}


def grid_line(day: int, values: list[int | None]) -> str:
    """One fixed-width day line; None renders as 9999."""
    cells = [f"{9999 if v is None else v:>4}" for v in values]
    return f"{day:>2} " + "".join(cells[0:8]) + " " + "".join(cells[8:16]) + " " + "".join(cells[16:24])


def page_html(lines: list[str], newline: str = "\n", blank_every: int = 5) -> str:
    """A page whose data block holds 8 header lines and the given day lines,
    with a blank line after every ``blank_every`` days and markup around."""
    header = ["", "   DEMO INDEX", "   <b>MONTH</b>", "", "   unit=nT", "",
              "DAY   1   2   3   4   5   6   7   8    9  10  11  12", ""]
    body = []
    for i, line in enumerate(lines, start=1):
        body.append(line)
        if blank_every and i % blank_every == 0:
            body.append("")
    block = newline.join(header + body) + newline
    return (
        "<html><head><title>demo</title></head><body><pre>not the grid</pre>"
        f'<pre class="data">{block}</pre><p>footer</p></body></html>'
    )


def month_values(year: int, month: int, value_of) -> list[list[int | None]]:
    """value_of(day, hour) for every day of the month."""
    days = calendar.monthrange(year, month)[1]
    return [[value_of(d, h) for h in range(24)] for d in range(1, days + 1)]


def month_page_html(year: int, month: int, value_of, **kwargs) -> str:
    grid = month_values(year, month, value_of)
    return page_html([grid_line(d, vals) for d, vals in enumerate(grid, start=1)], **kwargs)


def page_url(tier: str, month: str, base: str = BASE) -> str:
    return f"{base}/hx_{TIER_DIR[tier]}/{month}/index.html"


def pages_frame(spark, rows):
    """rows: (page_id, series_id, url, status, html, fetched_at)."""
    return spark.createDataFrame(rows, MONTH_PAGES_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)

"""End-to-end refresh on a small made-up landing: after loading complete
pages, only the open month is left to reload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from hourly_archive.plans import refresh

from .page_fixtures import month_page_html, page_url, pages_frame

AS_OF = dt.datetime(2026, 6, 18, 12, 0)
STORED_SCHEMA = "series_id string, Date timestamp_ntz, `Values` double, datatype string"
INDEX_SCHEMA = "index_id bigint, series_id string, tier string, url string, html string, fetched_at timestamp_ntz"
REQUEST_SCHEMA = "request_id bigint, series_id string, starttime string, endtime string, requested_at timestamp_ntz"


def _rt_index():
    """A made-up real-time index listing March to June 2026."""
    head = "<tr><th>Year</th><th></th>" + "".join(f"<th>{m}</th>" for m in range(1, 13)) + "</tr>"
    cells = "".join(f"<td><a>{m}</a></td>" if 3 <= m <= 6 else "<td>&nbsp;</td>" for m in range(1, 13))
    return f"<table>{head}<tr><td>2026</td><td></td>{cells}</tr></table>"


def _index(tier: str, year: int, months: range) -> str:
    cells = "".join(f"<td>{m if m in months else ''}</td>" for m in range(1, 13))
    return f"<table><tr><td>{year}</td><td></td>{cells}</tr></table>"


def test_months_between_final_and_real_time_data_load_from_provisional_pages(spark, scratch):
    """F ends in February and RT starts in June, so March to May load from P pages."""
    landed_at = dt.datetime(2024, 8, 1)
    page = lambda i, tier, month, value: (i, "S", page_url(tier, f"2024{month:02}"), 200, month_page_html(2024, month, lambda d, h: value), landed_at)
    pages = pages_frame(spark, [
        page(1, "F", 2, -2), page(2, "P", 2, -20), page(3, "P", 3, -3), page(4, "RT", 3, -30),
        page(5, "P", 5, -5), page(6, "RT", 6, -6), page(7, "RT", 8, -8), page(8, "P", 1, -1),
    ])
    indexes = [(1, "S", "F", "u", _index("F", 2024, range(2, 3)), landed_at), (2, "S", "RT", "u", _index("RT", 2024, range(6, 8)), landed_at)]
    asked = spark.createDataFrame([(1, "S", "2024-01-01", "2024-08-31", AS_OF)], REQUEST_SCHEMA)
    result = refresh.refresh_and_read(
        spark, spark.createDataFrame([], STORED_SCHEMA), pages, spark.createDataFrame(indexes, INDEX_SCHEMA), asked, AS_OF, refresh.RefreshPaths.under(scratch)
    )
    found = {(r.month, r.tier, r.value) for r in result.select(F.month("ts").alias("month"), "tier", "value").distinct().collect()}
    assert found == {(2, "F", -2), (3, "P", -3), (5, "P", -5), (6, "RT", -6), (8, "RT", -8)}


def exchanged_columns(df) -> list[str]:
    """What each exchange of a plan sends, before adaptive changes."""
    nodes, found = [df._jdf.queryExecution().executedPlan().initialPlan()], []
    while nodes:
        node = nodes.pop()
        if "Exchange" in node.nodeName():
            found.append(node.output().toString())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_listed_pages_are_parsed_without_shuffling_html(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/month_pages.parquet")
    series = pages.select("series_id").distinct().collect()
    listed = spark.createDataFrame([(s.series_id, dt.date(2026, 5, 1), "RT") for s in series], "series_id string, month date, tier string")
    few = refresh.listed_landings(pages, listed)
    many = refresh.listed_landings(pages, listed, broadcast_rows=0)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(few) == rows(many) != []
    assert exchanged_columns(few) and len(exchanged_columns(many)) > 1
    assert not [columns for columns in exchanged_columns(few) + exchanged_columns(many) if "html" in columns]

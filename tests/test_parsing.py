"""The parse chain on hand-built pages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourly_archive.operators import pages

from .page_fixtures import grid_line, month_page_html, page_html, page_url, pages_frame, ts

# The three hand-written day lines of the page layout notes: each value its
# grid hour; touching storm values; an unfinished day fused into nines.
DAY1 = " 1    1   2   3   4   5   6   7   8    9  10  11  12  13  14  15  16   17  18  19  20  21  22  23  24"
DAY2 = " 2  -20 -49 -50 -51 -95-102-150-210 -180-140-101 -99 -80 -70 -60 -55  -50 -45 -40 -35 -30 -25 -20 -15"
DAY3 = " 3  -12 -10  -8  -6  -4  -2   0   2    4   6 -1299999999999999999999 99999999999999999999999999999999"


def _by_hour(df):
    return {r["ts"]: r["value"] for r in df.collect()}


def test_leap_and_common_february(spark):
    rows = [
        (1, "S", page_url("F", "202002"), 200, month_page_html(2020, 2, lambda d, h: d - h), ts("2020-03-05 00:00:00")),
        (2, "S", page_url("F", "202102"), 200, month_page_html(2021, 2, lambda d, h: d - h), ts("2021-03-05 00:00:00")),
    ]
    counts = {r["page_id"]: r["count"] for r in pages.page_readings(pages_frame(spark, rows)).groupBy("page_id").count().collect()}
    assert counts == {1: 696, 2: 672}


def test_hand_written_lines_parse_by_position(spark):
    other_days = [grid_line(d, [0] * 24) for d in range(4, 32)]
    html = page_html([DAY1, DAY2, DAY3] + other_days)
    df = pages_frame(spark, [(7, "S", page_url("F", "202401"), 200, html, ts("2024-02-02 00:00:00"))])
    values = _by_hour(pages.page_readings(df))
    assert len(values) == 744
    day1 = [values[dt.datetime(2024, 1, 1, h)] for h in range(24)]
    assert day1 == list(range(1, 25))
    assert values[dt.datetime(2024, 1, 2, 4)] == -95
    assert values[dt.datetime(2024, 1, 2, 5)] == -102
    assert sum(1 for h in range(24) if values[dt.datetime(2024, 1, 2, h)] <= -50) == 15
    assert values[dt.datetime(2024, 1, 3, 10)] == -12
    assert values[dt.datetime(2024, 1, 3, 0)] == -12
    assert [values[dt.datetime(2024, 1, 3, h)] for h in range(11, 24)] == [None] * 13


def test_whitespace_split_flags_fused_values(spark):
    html = page_html([DAY1, DAY2, DAY3] + [grid_line(d, [0] * 24) for d in range(4, 32)])
    df = pages_frame(spark, [(7, "S", page_url("F", "202401"), 200, html, ts("2024-02-02 00:00:00"))])
    flags = {r["day"]: r["well_formed"] for r in pages.whitespace_cells(df).collect()}
    assert flags[1] is True and flags[2] is False and flags[3] is False


def test_crlf_page_and_inner_tags(spark):
    html = month_page_html(2023, 4, lambda d, h: h, newline="\r\n")
    html = html.replace(" 1    0", " 1 <span>   0</span>", 1)
    df = pages_frame(spark, [(3, "S", page_url("P", "202304"), 200, html, ts("2023-05-02 00:00:00"))])
    values = _by_hour(pages.page_readings(df))
    assert len(values) == 720
    assert values[dt.datetime(2023, 4, 1, 0)] == 0
    assert values[dt.datetime(2023, 4, 30, 23)] == 23


def test_rejects_name_the_first_failed_check(spark):
    good = month_page_html(2024, 3, lambda d, h: 1)
    short = page_html([grid_line(d, [1] * 24) for d in range(1, 31)])
    bad_cell = good.replace("   1   1", "   x   1", 1)
    rows = [
        (1, "S", page_url("RT", "202403"), None, None, ts("2024-04-01 00:00:00")),
        (2, "S", page_url("RT", "202403"), 503, good, ts("2024-04-01 00:00:00")),
        (3, "S", "https://example.test/demo/other/202403/index.html", 200, good, ts("2024-04-01 00:00:00")),
        (4, "S", page_url("RT", "202403"), 200, "<html>maintenance</html>", ts("2024-04-01 00:00:00")),
        (5, "S", page_url("RT", "202403"), 200, short, ts("2024-04-01 00:00:00")),
        (6, "S", page_url("RT", "202403"), 200, bad_cell, ts("2024-04-01 00:00:00")),
        (7, "S", page_url("RT", "202403"), 200, good, ts("2024-04-01 00:00:00")),
        (7, "S", page_url("RT", "202403"), 200, good, ts("2024-04-01 00:00:00")),
    ]
    df = pages_frame(spark, rows)
    reasons = {r["page_id"]: r["reason"] for r in pages.page_rejects(df).collect()}
    assert reasons == {1: "no_body", 2: "http_status", 3: "bad_url", 4: "no_block", 5: "day_count", 6: "bad_cell"}
    assert pages.page_readings(df).count() == 744


def test_strict_cast_fails_on_malformed_cell(spark):
    good = month_page_html(2024, 3, lambda d, h: 1)
    bad_cell = good.replace("   1   1", "  -x   1", 1)
    df = pages_frame(spark, [(6, "S", page_url("RT", "202403"), 200, bad_cell, ts("2024-04-01 00:00:00"))])
    assert pages.cast_values(df).where(F.col("value").isNull()).count() == 1
    with pytest.raises(PySparkException):
        pages.cast_values(df, strict=True).collect()


def test_url_aliases_host_case_and_query(spark):
    html = month_page_html(2024, 2, lambda d, h: 0)
    rows = [
        (1, "S", "https://EXAMPLE.TEST/demo/hx_realtime/presentmonth/index.html", 200, html, ts("2024-02-20 10:00:00")),
        (2, "S", "https://example.test/demo/hx_realtime/lastmonth/index.html?nocache=12", 200, html, ts("2024-03-01 00:10:00")),
        (3, "S", "https://example.test/demo/hx_final/202413/index.html", 200, html, ts("2024-03-01 00:10:00")),
        (4, "S", "https://example.test/demo/hx_provisional/199912/index.html?nocache=1", 200, html, ts("2024-03-01 00:10:00")),
    ]
    inv = {r["page_id"]: (r["tier"], r["month"]) for r in pages.page_inventory(pages_frame(spark, rows)).collect()}
    assert inv == {
        1: ("RT", dt.date(2024, 2, 1)),
        2: ("RT", dt.date(2024, 2, 1)),
        3: ("F", None),
        4: ("P", dt.date(1999, 12, 1)),
    }


def test_day_label_mismatch(spark):
    lines = [grid_line(d, [0] * 24) for d in range(1, 32)]
    lines[4] = grid_line(6, [0] * 24)
    df = pages_frame(spark, [(9, "S", page_url("F", "202401"), 200, page_html(lines), ts("2024-02-02 00:00:00"))])
    assert [(r["day"], r["label"]) for r in pages.day_label_mismatch(df).collect()] == [(5, "6")]


def test_line_validity_matches_a_cell_by_cell_check(spark):
    import random
    import re

    from hourly_archive.functions import text

    rng = random.Random(7)
    alphabet = " -0123456789x|\t"
    lines = []
    for _ in range(400):
        cells = []
        for _ in range(24):
            if rng.random() < 0.85:
                cells.append(f"{rng.choice([rng.randint(-999, 9999), 9999, -5]):>{4}}"[-4:])
            else:
                cells.append("".join(rng.choice(alphabet) for _ in range(4)))
        line = f"{rng.randint(1, 31):>2} " + "".join(cells[0:8]) + " " + "".join(cells[8:16]) + " " + "".join(cells[16:24])
        lines.append(line[: rng.choice([101, 101, 101, 99, 80, 120])])

    def brute(line):
        return all(
            re.fullmatch(r"-?[0-9]{1,4}", line[3 + 4 * h + h // 8 : 3 + 4 * h + h // 8 + 4].strip(" ")) for h in range(24)
        )

    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["ok"] for r in df.select("i", text.line_is_valid(F.col("line")).alias("ok")).collect()}
    assert got == {i: brute(line) for i, line in enumerate(lines)}
    assert 0 < sum(got.values()) < len(lines)


def test_scan_pages_reads_a_landed_table(spark, scratch):
    from hourly_archive.sources.pages import scan_pages

    html = month_page_html(2024, 2, lambda d, h: 0)
    pages_frame(
        spark,
        [(1, "S", page_url("RT", "202402"), 200, html, ts("2024-03-01 00:00:00")),
         (1, "S", page_url("RT", "202402"), 200, html, ts("2024-03-01 00:00:00"))],
    ).write.parquet(f"{scratch}/landed")
    rows = scan_pages(spark, f"{scratch}/landed").select("page_id", "tier", "month").collect()
    assert [tuple(r) for r in rows] == [(1, "RT", dt.date(2024, 2, 1))] * 2

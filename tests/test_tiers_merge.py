"""Tier routing, staleness, availability and the merge rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hourly_archive.model import READINGS_SCHEMA, STORED_FETCHED_AT
from hourly_archive.operators import merge, requests, tiers

REQUEST_SCHEMA = "request_id bigint, series_id string, starttime string, endtime string, requested_at timestamp_ntz"
STORED_SCHEMA = "series_id string, Date timestamp_ntz, `Values` double, datatype string"
CATALOG_SCHEMA = "series_id string, datatype string, starttime string, endtime string"
INDEX_SCHEMA = "index_id bigint, series_id string, tier string, url string, html string, fetched_at timestamp_ntz"


def _index_html(years: dict[int, list[int]]) -> str:
    """A made-up tier index: header row, then year rows with month links."""
    head = "<tr><th>Year</th><th></th>" + "".join(f"<th>{m}</th>" for m in range(1, 13)) + "<th></th>" * 8 + "</tr>"
    rows = []
    for year, months in years.items():
        cells = [f"<td>{year}</td>", "<td>&nbsp;</td>"]
        cells += [f'<td><a href="{year}{m:02d}/index.html">{m}</a></td>' if m in months else "<td>&nbsp;</td>" for m in range(1, 13)]
        cells += ["<td></td>"] * 8
        rows.append("<tr>" + "".join(cells) + "</tr>")
    legend = "<table class='legend'><tr><td>1990</td><td>x</td><td>1</td></tr></table>"
    return f"<html><body><table border=1>{head}{''.join(rows)}</table>{legend}</body></html>"


def test_availability_and_newest_intervals(spark):
    rows = [
        (1, "S", "F", "u", _index_html({2019: [3, 4, 5], 2020: [1, 2, 6]}), dt.datetime(2025, 1, 1)),
        (2, "S", "F", "u", _index_html({2019: [3, 4, 5], 2020: list(range(1, 13))}), dt.datetime(2025, 11, 1)),
        (3, "S", "F", "u", "<html>error</html>", dt.datetime(2026, 1, 1)),
        (4, "S", "RT", "u", _index_html({2021: [1, 2]}), dt.datetime(2025, 11, 1)),
    ]
    pages = spark.createDataFrame(rows, INDEX_SCHEMA)
    cells = tiers.availability_cells(pages)
    assert cells.where("index_id = 1").count() == 6
    assert cells.where("index_id = 3").count() == 0
    got = {(r["tier"]): (r["start_month"], r["end_month"]) for r in tiers.tier_intervals(pages).collect()}
    assert got == {"F": (dt.date(2019, 3, 1), dt.date(2020, 12, 1)), "RT": (dt.date(2021, 1, 1), dt.date(2021, 2, 1))}


def test_final_tier_ending_in_june(spark):
    catalog = tiers.catalog_from_text(spark.createDataFrame([("S", "F", "2000-01", "2020-06"), ("S", "P", "2020-07", "2021-12")], CATALOG_SCHEMA))
    stored = spark.createDataFrame(
        [("S", dt.datetime(2020, 6, 1), -3.0, "F"), ("S", dt.datetime(2020, 6, 20, 5), -9.0, "P"), ("S", dt.datetime(2020, 7, 2), -1.0, "P"),
         ("S", dt.datetime(2020, 5, 2), 9999.0, "RT")],
        STORED_SCHEMA,
    )
    valid = requests.valid_requests(spark.createDataFrame([(1, "S", "2020-05-01", "2020-08-02", dt.datetime(2026, 1, 1))], REQUEST_SCHEMA))
    stale = {(r["month"], r["expected_tier"]) for r in tiers.stale_months(stored, catalog, valid).collect()}
    assert stale == {(dt.date(2020, 6, 1), "F")}
    by_month = {r["month"]: r["tier"] for r in tiers.route_tier(valid, catalog).collect()}
    assert by_month[dt.date(2020, 6, 1)] == "F" and by_month[dt.date(2020, 7, 1)] == "P"
    intervals = catalog.unionByName(spark.createDataFrame([("S", "RT", dt.date(2022, 1, 1), dt.date(2026, 6, 1))], catalog.schema))
    by_year = {r["month"]: r["tier"] for r in tiers.route_tier_by_year(valid, intervals).collect()}
    assert by_year[dt.date(2020, 7, 1)] == "F"


def test_routing_after_catalog_and_without_catalog(spark):
    catalog = tiers.catalog_from_text(spark.createDataFrame([("S", "F", "2000-01", "2000-12"), ("S", "P", "2001-03", "2001-12")], CATALOG_SCHEMA))
    valid = requests.valid_requests(
        spark.createDataFrame([(1, "S", "1999-12-01", "2002-01-01", dt.datetime(2026, 1, 1)), (2, "T", "2001-01-01", "2001-01-01", dt.datetime(2026, 1, 1))], REQUEST_SCHEMA)
    )
    routed = {(r["request_id"], r["month"]): r["tier"] for r in tiers.route_tier(valid, catalog).collect()}
    assert routed[(1, dt.date(1999, 12, 1))] is None
    assert routed[(1, dt.date(2001, 1, 1))] is None
    assert routed[(1, dt.date(2002, 1, 1))] == "RT"
    assert routed[(2, dt.date(2001, 1, 1))] == "RT"


def _readings(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_newer_page_wins_and_closed_month_nines_delete(spark):
    t_closed = dt.datetime(2024, 1, 5, 3)
    t_open = dt.datetime(2024, 2, 5, 3)
    t_tier = dt.datetime(2023, 5, 1, 0)
    stored = _readings(spark, [("S", t_closed, 5, "F", STORED_FETCHED_AT), ("S", t_open, 5, "F", STORED_FETCHED_AT), ("S", t_tier, 7, "F", STORED_FETCHED_AT)])
    landed = dt.datetime(2024, 2, 10)
    incoming = _readings(spark, [("S", t_closed, None, "RT", landed), ("S", t_open, None, "RT", landed), ("S", t_tier, 8, "P", landed)])
    out = {r["ts"]: (r["value"], r["tier"]) for r in merge.upsert_readings(stored, incoming).collect()}
    assert t_closed not in out
    assert out[t_open] == (5, "F")
    assert out[t_tier] == (8, "P")


def test_merge_is_idempotent_and_order_free(spark):
    t = dt.datetime(2024, 1, 5, 3)
    stored = _readings(spark, [("S", t, 5, "F", STORED_FETCHED_AT)])
    a = _readings(spark, [("S", t, None, "RT", dt.datetime(2024, 3, 1)), ("S", t + dt.timedelta(hours=1), 3, "RT", dt.datetime(2024, 3, 1))])
    b = _readings(spark, [("S", t, 4, "P", dt.datetime(2024, 2, 1)), ("S", t + dt.timedelta(hours=1), 6, "P", dt.datetime(2024, 3, 1))])
    all_at_once = merge.merge_candidates(stored.unionByName(a).unionByName(b))
    a_then_b = merge.merge_candidates(merge.merge_candidates(stored.unionByName(a)).unionByName(b))
    b_then_a = merge.merge_candidates(merge.merge_candidates(stored.unionByName(b)).unionByName(a).unionByName(a))
    def key(df):
        return sorted(tuple(r) for r in df.collect())

    assert key(all_at_once) == key(a_then_b) == key(b_then_a)
    visible = {r["ts"]: r["value"] for r in all_at_once.where(F.col("value").isNotNull()).collect()}
    assert visible == {t + dt.timedelta(hours=1): 6}


def test_storm_periods_against_brute_force(spark):
    import random

    from hourly_archive.operators import stored

    rng = random.Random(3)
    start = dt.datetime(2020, 1, 30, 20)
    rows = []
    for s in ("A", "B"):
        for k in range(300):
            if rng.random() < 0.05:
                continue  # an absent hour ends a run
            rows.append((s, start + dt.timedelta(hours=k), rng.choice([-120, -60, -50, -50, -49, 0, 10])))
    readings = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, value int")
    expected = set()
    for s in ("A", "B"):
        run = []
        hours = {r[1]: r[2] for r in rows if r[0] == s}
        for k in range(301):
            t = start + dt.timedelta(hours=k)
            if t in hours and hours[t] <= -50:
                run.append((t, hours[t]))
                continue
            if run:
                low = min(v for _, v in run)
                expected.add((s, run[0][0], run[-1][0], len(run), low, min(t2 for t2, v in run if v == low)))
                run = []
    got = {tuple(r) for r in stored.storm_periods(readings).collect()}
    assert got == expected
    assert any(r[3] > 1 for r in expected)

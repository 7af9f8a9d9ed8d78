"""Many revisions of a few months, merged by the jobs' operators and by plain Python.
All pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hourly_archive import jobs
from hourly_archive.operators import merge, pages, replay
from hourly_archive.operators import revisions as revision_ops
from hourly_archive.plans import refresh
from hourly_archive.streaming import alerts

from .page_fixtures import month_page_html, month_values, page_url, pages_frame

RANK = {"RT": 1, "P": 2, "F": 3}
STORED = [("S", dt.datetime(2024, 1, 3, 4), 7, "F", dt.datetime(1970, 1, 1)), ("S", dt.datetime(2024, 2, 29, 23), 8, "F", dt.datetime(1970, 1, 1))]
CANDIDATES = "series_id string, ts timestamp_ntz, value int, tier string, fetched_at timestamp_ntz"


@pytest.fixture(scope="module")
def revisions():
    """(page_id, series, tier, month number, landing time, values by day and hour)."""
    rng = random.Random(5)
    made = []
    for page_id in range(40):
        month = rng.choice([1, 2])
        # Few landing times, so that several pages of a month share the newest one.
        landed = dt.datetime(2024, rng.choice([month, month, month + 1]), rng.choice([9, 20]), 6)
        grid = month_values(2024, month, lambda d, h: rng.choice([None, -d, h, 3]))
        made.append((page_id, rng.choice("ST"), rng.choice(["RT", "P", "F"]), month, landed, grid))
    return made


@pytest.fixture(scope="module")
def landed(spark, revisions):
    html = lambda month, grid: month_page_html(2024, month, lambda d, h: grid[d - 1][h])
    rows = [(i, s, page_url(tier, f"2024{m:02}"), 200, html(m, grid), at) for i, s, tier, m, at, grid in revisions]
    return pages_frame(spark, rows + rows[:5])


def hours_of(revisions):
    for page_id, series, tier, month, at, grid in revisions:
        for day, values in enumerate(grid, start=1):
            for hour, value in enumerate(values):
                yield page_id, series, tier, dt.datetime(2024, month, day, hour), at, value


def order(at, tier, value):
    return at, RANK[tier], value is not None, value or 0


def merged_plainly(revisions) -> set[tuple]:
    best = {(s, ts): (order(at, tier, value), value, tier) for s, ts, value, tier, at in STORED}
    for _, series, tier, ts, at, value in hours_of(revisions):
        if value is None and ts >= dt.datetime(at.year, at.month, 1):
            continue
        key = (order(at, tier, value), value, tier)
        if (series, ts) not in best or key[0] > best[series, ts][0]:
            best[series, ts] = key
    return {(s, ts, value, tier) for (s, ts), (_, value, tier) in best.items() if value is not None}


def test_latest_readings(landed, revisions):
    compact = pages.usable_pages(landed)
    left = merge.contenders(compact)
    assert left.count() < compact.count() / 2
    best = {}
    for page_id, series, tier, ts, at, value in hours_of(revisions):
        best[series, ts] = max(best.get((series, ts), ()), (*order(at, tier, value), page_id))
    found = {(r.series_id, r.ts): r.page_id for r in merge.latest_readings(pages.explode_values(left)).collect()}
    assert found == {key: winner[-1] for key, winner in best.items()}


@pytest.fixture(scope="module")
def few(spark):
    """March has one page, delivered twice, April an older one too, May two that landed together."""
    grid = lambda month, value: month_page_html(2024, month, lambda d, h: None if h == 5 else value)
    made = [(1, 3, 7, 9), (1, 3, 7, 9), (2, 4, 7, 8), (3, 4, 8, 9), (4, 5, 5, 9), (5, 5, 6, 9)]
    rows = [(i, "S", page_url("F", f"2024{m:02}"), 200, grid(m, value), dt.datetime(2024, at, 1)) for i, m, value, at in made]
    return pages.usable_pages(pages_frame(spark, rows))


def test_pages_alone_in_their_month_are_not_compared(spark, few):
    alone = lambda held=None: {(r.page_id, r.alone) for r in merge.contenders(few, merge.CLOSED_MONTH, held).collect()}
    assert alone() == {(1, True), (3, True), (4, False), (5, False)}
    held = spark.createDataFrame([("S", dt.datetime(2024, 3, 9, 5), 1, "F", dt.datetime(1970, 1, 1)), ("T", dt.datetime(2024, 4, 9), 1, "F", dt.datetime(1970, 1, 1))], CANDIDATES)
    assert alone(held) == {(1, False), (3, True), (4, False), (5, False)}
    rows = lambda frame: sorted(frame.select("series_id", "ts", "value", "tier", "fetched_at").collect(), key=str)
    every = merge.page_candidates(pages.explode_values(few))
    assert rows(merge.merged_pages(few, held)) == rows(merge.merge_candidates(held.unionByName(every)))
    assert rows(merge.latest_of_pages(few)) == rows(merge.latest_readings(pages.explode_values(few)))


def test_retention_of_pages_alone_in_their_month(few):
    found = {r.page_id: (r.n_supplied, r.n_deleted) for r in revision_ops.landing_retention(few).collect()}
    assert found == {1: (31 * 23, 31), 2: (0, 0), 3: (30 * 23, 30), 4: (0, 0), 5: (31 * 23, 31)}


def test_only_revised_months_are_searched_for_changes(few):
    assert {r.page_id for r in revision_ops.revised_months(few).collect()} == {2, 3, 4, 5}
    assert revision_ops.page_revision_changes(few).count() == (30 + 31) * 23


def test_changes_of_months_without_stored_rows(spark, few):
    stored = spark.createDataFrame([("S", dt.datetime(2024, 3, 9, 5), 1.0, "F"), ("S", dt.datetime(2024, 3, 9, 6), 7.0, "F")], "series_id string, Date timestamp_ntz, Values double, datatype string")
    changes = merge.archive_changes(stored, few).groupBy(F.month("ts").alias("m"), "change").count()
    assert {tuple(r) for r in changes.collect()} == {(3, "removed", 1), (3, "added", 31 * 23 - 1), (4, "added", 30 * 23), (5, "added", 31 * 23)}


def test_merge_of_contenders(spark, landed, revisions):
    left = merge.contenders(pages.usable_pages(landed), merge.CLOSED_MONTH)
    rows = merge.upsert_readings(spark.createDataFrame(STORED, CANDIDATES), pages.explode_values(left))
    assert {tuple(r) for r in rows.select("series_id", "ts", "value", "tier").collect()} == merged_plainly(revisions)


def test_chronological_order_is_kept(spark, data_root):
    rows = [(r.series_id, r.ts) for r in jobs.chronological_order(spark, f"{data_root}/odd").collect()]
    assert len(rows) > 1 and rows == sorted(rows)


def test_replay_merges_what_was_known(spark, landed, revisions):
    """Each request gets what one merge of the pages landed by then would give it."""
    moments = [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 9, 6), dt.datetime(2024, 2, 15), dt.datetime(2024, 4, 1)]
    asked = [(i, series, dt.date(2024, 1, 30), dt.date(2024, 2, 3), moment) for i, (series, moment) in enumerate((s, m) for s in "STU" for m in moments)]
    requests = spark.createDataFrame(asked, "request_id long, series_id string, start_date date, end_date date, requested_at timestamp_ntz")
    stored = spark.createDataFrame(STORED * 3, CANDIDATES)
    read = merge.page_candidates(pages.explode_values(pages.usable_pages(landed)))
    rows = replay.replay_requests(replay.hour_versions(stored.unionByName(read)), requests)
    expected = set()
    for request_id, series, _, _, moment in asked:
        known = merged_plainly([page for page in revisions if page[4] <= moment])
        expected |= {(request_id, *row) for row in known if row[0] == series and dt.datetime(2024, 1, 30) <= row[1] < dt.datetime(2024, 2, 4)}
    found = [tuple(r) for r in rows.select("request_id", "series_id", "ts", "value", "tier").collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_archive_rests_on_the_pages_that_stay(spark, landed, scratch):
    report = revision_ops.landing_retention(pages.usable_pages(landed).cache()).collect()
    assert len(report) == 40 and 0 < sum(r.removable for r in report) < 40
    whole = refresh.rebuild_archive(spark, landed, f"{scratch}/whole", f"{scratch}/q1")
    assert sum(r.n_supplied for r in report) == whole.count()
    left = landed.where(~F.col("page_id").isin([r.page_id for r in report if r.removable]))
    rebuilt = refresh.rebuild_archive(spark, left, f"{scratch}/left", f"{scratch}/q2")
    assert {tuple(r) for r in rebuilt.collect()} == {tuple(r) for r in whole.collect()}
    needed = next(r.page_id for r in report if r.n_supplied)
    without = refresh.rebuild_archive(spark, landed.where(F.col("page_id") != needed), f"{scratch}/less", f"{scratch}/q3")
    assert {tuple(r) for r in without.collect()} != {tuple(r) for r in whole.collect()}


def test_revision_changes_add_up(landed, revisions):
    """The first value of an hour plus all its changes is its last value."""
    changes = revision_ops.page_revision_changes(pages.usable_pages(landed))
    expected, last, hours = set(), {}, {}
    for page_id, series, tier, ts, at, value in sorted(hours_of(revisions), key=lambda r: (r[4], r[0])):
        key = series, tier, ts
        if value is not None:
            if key in last and last[key][1] != value:
                expected.add((page_id, ts, last[key][0], last[key][1], value))
                hours.setdefault((series, dt.date(ts.year, ts.month, 1)), []).append(ts)
            last[key] = page_id, value
    columns = ["page_id", "ts", "previous_page_id", "old_value", "new_value"]
    assert {tuple(r) for r in changes.select(*columns).collect()} == expected
    moved = {(r.series_id, r.month): (r.n_hours, r.n_changes) for r in revision_ops.changed_hours(changes).collect()}
    assert moved == {key: (len(set(times)), len(times)) for key, times in hours.items()}


def test_tier_accuracy_by_hand(spark):
    hour = lambda h: dt.datetime(2024, 3, 1, h)
    early, late = dt.datetime(2024, 4, 1), dt.datetime(2025, 1, 1)
    rows = [
        ("S", "RT", hour(0), -10, early), ("S", "RT", hour(0), -14, late), ("S", "F", hour(0), -20, early),
        ("S", "RT", hour(1), -5, early), ("S", "F", hour(1), -3, late), ("S", "F", hour(1), None, dt.datetime(2025, 2, 1)),
        ("S", "RT", hour(2), 7, early), ("S", "P", hour(2), 7, late), ("S", "P", hour(3), 1, late),
    ]
    readings = spark.createDataFrame(rows, "series_id string, tier string, ts timestamp_ntz, value int, fetched_at timestamp_ntz")
    found = {(r.tier, r.better_tier): (r.n_hours, r.mean_diff, round(r.rms_diff, 6), r.max_abs_diff) for r in revision_ops.tier_accuracy(readings).collect()}
    # Against F: 6 and -2, so the mean is 2 and the root of (36 + 4) / 2 is 4.472136.
    assert found == {("RT", "F"): (2, 2.0, 4.472136, 6), ("RT", "P"): (1, 0.0, 0.0, 0)}


def storm_hours(revisions):
    """First and newest sighting of each storm hour, found page by page."""
    first, latest = {}, {}
    for _, series, tier, ts, at, value in hours_of(revisions):
        if tier == "RT" and value is not None and 0 <= at.month - ts.month <= 1:
            latest[series, ts] = max(latest.get((series, ts), (at, value)), (at, value))
            if value <= -20:
                first[series, ts] = min(first.get((series, ts), (at, value)), (at, value))
    return {(*key, *seen, latest[key][1]) for key, seen in first.items()}


@pytest.mark.parametrize("newest_first", [False, True])
def test_storm_alerts_in_any_order_and_after_a_restart(spark, landed, revisions, scratch, newest_first):
    for part in (1, 0) if newest_first else (0, 1):
        landed.where(F.col("page_id") % 2 == part).coalesce(1).write.parquet(f"{scratch}/landing/{part}")
        run = lambda: alerts.stream_storm_alerts(spark, f"{scratch}/landing/*", f"{scratch}/alerts", f"{scratch}/progress", threshold=-20)
        run()
    assert {tuple(r) for r in run().collect()} == storm_hours(revisions)

"""Jobs over a folder of small tables, with the rows they should give written out.
All pages and readings are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from hourly_archive import jobs
from hourly_archive.sources.workspace import new_folder

from .page_fixtures import month_page_html, page_url, pages_frame

AS_OF = dt.datetime(2024, 3, 2, 12)
LANDED = [dt.datetime(2024, 2, 20), dt.datetime(2024, 3, 1, 0, 30), dt.datetime(2024, 3, 2, 11)]


def early(day: int, hour: int) -> int | None:
    """February as first published: up to the 19th."""
    return 70 if day < 20 else None


def february(day: int, hour: int) -> int | None:
    """February in full, with one storm hour and two gaps."""
    return None if (day, hour) in ((2, 0), (29, 23)) else -50 if (day, hour) == (1, 5) else day


def march(day: int, hour: int) -> int | None:
    """March up to the 2nd, 09:00."""
    return hour if (day, hour) <= (2, 9) else None


def hours(month: int, days: int, value_of) -> dict[dt.datetime, int | None]:
    return {dt.datetime(2024, month, d, h): value_of(d, h) for d in range(1, days + 1) for h in range(24)}


def valued(readings: dict) -> dict:
    return {ts: value for ts, value in readings.items() if value is not None}


FEBRUARY, MARCH = hours(2, 29, february), hours(3, 31, march)


@pytest.fixture(scope="module")
def folder(spark) -> str:
    root = new_folder(spark, "tables")
    save = lambda df, name: df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    last = (3, "A", page_url("RT", "202403"), 200, month_page_html(2024, 3, march), LANDED[2])
    save(pages_frame(spark, [
        (1, "A", page_url("RT", "202402"), 200, month_page_html(2024, 2, early), LANDED[0]),
        (2, "A", page_url("RT", "202402"), 200, month_page_html(2024, 2, february), LANDED[1]),
        (4, "A", page_url("P", "202402"), 404, None, LANDED[1]),
        last,
        last,
    ]), "month_pages")
    save(spark.createDataFrame([
        ("A", dt.datetime(2024, 1, 31, 23), -50.0, "F"),
        ("A", dt.datetime(2024, 1, 31, 23), -50.0, "F"),
        ("A", dt.datetime(2024, 2, 1, 0), 5.0, "RT"),
        ("A", dt.datetime(2024, 2, 1, 0), 6.0, "P"),
        ("A", dt.datetime(2024, 2, 1, 1), 9999.0, "F"),
        ("A", dt.datetime(2024, 2, 2, 0), 4.0, "RT"),
        ("B", dt.datetime(2023, 12, 31, 23), 1.0, "F"),
    ], "series_id string, Date timestamp_ntz, Values double, datatype string"), "stored_hours")
    save(spark.createDataFrame([(1, "A", "2024-01-31", "2024-02-01", AS_OF)], "request_id long, series_id string, starttime string, endtime string, requested_at timestamp_ntz"), "range_requests")
    catalog = [("A", "F", "2024-01", "2024-01"), ("A", "P", "2023-01", "2023-02"), ("B", "F", "2023-01", "2023-12")]
    save(spark.createDataFrame(catalog, "series_id string, datatype string, starttime string, endtime string"), "tier_catalog")
    index = lambda month: f"<table><tr><td>2024</td><td></td><td>{month}</td></tr></table>"
    indexes = [(1, "A", "F", "u", index(1), AS_OF), (2, "A", "P", "u", index(2), AS_OF)]
    save(spark.createDataFrame(indexes, "index_id long, series_id string, tier string, url string, html string, fetched_at timestamp_ntz"), "tier_index_pages")
    registry = [("A", "Demo", "https://example.test/demo", "nT", "2023-01", "2024-03")]
    save(spark.createDataFrame(registry, "series_id string, label string, base_url string, unit string, first_month string, last_month string"), "series_registry")
    return root


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def readings(df, *columns: str) -> dict:
    """Value by time; fails if a time comes twice."""
    found = df.select("ts", "value", *columns).collect()
    assert len({r.ts for r in found}) == len(found)
    return {r.ts: r.value if not columns else tuple(r)[1:] for r in found}


def test_cells_of_a_page(spark, folder):
    cells = {(r.page_id, r.day): r.cells for r in jobs.fixed_width_cells(spark, folder).collect()}
    assert len(cells) == 29 + 29 + 31
    assert cells[2, 1] == ["   1"] * 5 + [" -50"] + ["   1"] * 18
    assert cells[2, 29] == ["  29"] * 23 + ["9999"]
    by_hour = {(r.page_id, r.day, r.hour): r.cell for r in jobs.hour_cells(spark, folder).collect()}
    assert len(by_hour) == 24 * len(cells) and (by_hour[2, 1, 5], by_hour[2, 29, 23]) == ("-50", "9999")
    stamped = jobs.hourly_timestamps(spark, folder).where("page_id = 2 AND cell IN ('-50', '9999')")
    assert rows(stamped) == [
        (2, "A", "RT", dt.datetime(2024, 2, 1, 5), "-50", LANDED[1]),
        (2, "A", "RT", dt.datetime(2024, 2, 2, 0), "9999", LANDED[1]),
        (2, "A", "RT", dt.datetime(2024, 2, 29, 23), "9999", LANDED[1]),
    ]


def test_missing_values_of_a_page(spark, folder):
    assert readings(jobs.mask_sentinels(spark, folder).where("page_id = 2")) == FEBRUARY
    assert readings(jobs.drop_missing(spark, folder).where("page_id = 2")) == valued(FEBRUARY)


def test_deliveries_and_revisions(spark, folder):
    assert rows(jobs.duplicate_deliveries(spark, folder)) == [(3, "A", 2)]
    assert rows(jobs.revision_inventory(spark, folder)) == [
        ("A", dt.date(2024, 2, 1), "P", 1, 0, LANDED[1], LANDED[1]),
        ("A", dt.date(2024, 2, 1), "RT", 2, 2, LANDED[0], LANDED[1]),
        ("A", dt.date(2024, 3, 1), "RT", 1, 1, LANDED[2], LANDED[2]),
    ]


def test_open_month(spark, folder):
    expected = {ts: (value, "last") for ts, value in valued(FEBRUARY).items()} | {ts: (value, "current") for ts, value in valued(MARCH).items()}
    assert readings(jobs.recent_window(spark, folder, AS_OF), "segment") == expected
    flagged = jobs.threshold_flags(spark, folder, AS_OF)
    assert flagged.count() == len(expected)
    assert [r.ts for r in flagged.where("at_or_below").collect()] == [dt.datetime(2024, 2, 1, 5)]
    assert readings(jobs.current_month_snapshot(spark, folder, AS_OF)) == MARCH
    # Other hours hold the value 9 too; only the newest one of the day counts.
    assert rows(jobs.last_valid_reading(spark, folder, AS_OF)) == [("A", dt.datetime(2024, 3, 2, 9), 9)]
    assert rows(jobs.open_month_progress(spark, folder, AS_OF)) == [("A", 3, LANDED[2], 34, dt.datetime(2024, 3, 2, 9))]


def test_ranges(spark, folder):
    storm, calm = dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1, 0)
    found = readings(jobs.range_read_with_gaps(spark, folder), "tier")
    assert sorted(found) == [dt.datetime(2024, 1, 31) + dt.timedelta(hours=h) for h in range(48)]
    assert {ts: r for ts, r in found.items() if r != (None, None)} == {storm: (-50, "F"), calm: (6, "P")}
    assert rows(jobs.range_chart_data(spark, folder)) == [(1, "A", storm, -50, True), (1, "A", calm, 6, False)]
    assert rows(jobs.range_chart_extent(spark, folder)) == [(1, "A", storm, calm, 2)]


def test_stored_readings(spark, folder):
    first, last = dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 2)
    assert rows(jobs.stored_conflicts(spark, folder)) == [("A", dt.datetime(2024, 2, 1), 2, 2, ["P", "RT"])]
    assert rows(jobs.series_extent(spark, folder)) == [("A", first, last, 3), ("B", *[dt.datetime(2023, 12, 31, 23)] * 2, 1)]
    assert rows(jobs.monthly_tier_mix(spark, folder)) == [
        ("A", dt.date(2024, 1, 1), 1, 0, 0, 743),
        ("A", dt.date(2024, 2, 1), 0, 1, 1, 694),
        ("B", dt.date(2023, 12, 1), 1, 0, 0, 743),
    ]
    pages = [*valued(hours(2, 29, early)), *valued(FEBRUARY), *valued(MARCH)]
    assert sorted(r.ts for r in jobs.union_series(spark, folder).collect()) == sorted([*pages, first, last, dt.datetime(2024, 2, 1), dt.datetime(2023, 12, 31, 23)])


def test_archive_after_all_pages(spark, folder):
    changes = {r.ts: tuple(r)[2:] for r in jobs.refresh_changes(spark, folder).collect()}
    assert changes.pop(dt.datetime(2024, 2, 1, 0)) == (6, "P", 1, "RT", "changed")
    assert changes.pop(dt.datetime(2024, 2, 2, 0)) == (4, "RT", None, None, "removed")
    added = valued(FEBRUARY) | valued(MARCH)
    rebuilt = readings(jobs.rebuild_archive_from_pages(spark, folder))
    assert rebuilt == added
    del added[dt.datetime(2024, 2, 1, 0)]
    assert changes == {ts: (None, None, value, "RT", "added") for ts, value in added.items()}


def test_catalogs_and_calendar(spark, folder):
    assert rows(jobs.catalog_drift(spark, folder)) == [
        ("A", "P", "2023-01", "2023-02", "2024-02", "2024-02"),
        ("B", "F", "2023-01", "2023-12", None, None),
    ]
    assert rows(jobs.best_tier_check(spark, folder)) == [(1, dt.date(2024, 2, 1), "P")]
    assert rows(jobs.calendar_fields(spark, folder, dt.datetime(2024, 1, 9))) == [
        (dt.date(2024, 1, 1), 31, dt.date(2023, 12, 1), "2024-01", True, False),
        (dt.date(2024, 2, 1), 29, dt.date(2024, 1, 1), "2024-02", False, True),
    ]


def test_pages_still_to_fetch(spark, folder):
    """January is due from the final tier; February's real-time page has landed."""
    found = jobs.unlanded_worklist(spark, folder, AS_OF).collect()
    assert [(r.series_id, r.month, r.tier) for r in found] == [("A", dt.date(2024, 1, 1), "F")]

"""Every job with a reference statement returns exactly the rows (as a
multiset) and the columns that the DuckDB statement gives over the same tables."""

from __future__ import annotations

import pytest

from hourly_archive import jobs
from hourly_archive.reference_sql import reference_sql

from .compare import diff_summary, duckdb_connection, duckdb_rows, spark_rows

STATEMENTS = reference_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, tables, name):
    folder, con = tables
    result = getattr(jobs, name)(spark, folder)
    columns, expected = duckdb_rows(con, STATEMENTS[name])
    assert result.columns == columns
    actual = spark_rows(result)
    assert actual == expected, diff_summary(actual, expected)


def test_every_statement_has_a_job():
    assert all(callable(getattr(jobs, name, None)) for name in STATEMENTS)

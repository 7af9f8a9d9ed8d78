"""Reference SQL: plain DuckDB statements that state what some jobs return.

Each ``<name>.sql`` file beside the job's operator module is one SELECT over
the landed tables (``month_pages``, ``stored_hours``, ``range_requests`` ...),
written independently of the Spark code.  Steps that several statements read
stand once, in ``shared_steps.sql``.  The test suite runs the statements with
DuckDB and compares the results with the Spark jobs of the same name.
"""

from __future__ import annotations

import re
from importlib import resources

SHARED = "shared_steps"


def with_steps(statement: str, steps: dict[str, str]) -> str:
    """A statement preceded by the shared steps that it names, directly or through
    other steps.  ``steps`` lists each step after those it reads."""
    text, used = statement, []
    for name in reversed(steps):
        if re.search(rf"\b{name}\b", text):
            text += steps[name]
            used.insert(0, steps[name])
    if not used:
        return statement
    own = statement.removeprefix("WITH ")
    return "WITH " + ",\n".join(used) + (",\n" if own != statement else "\n") + own


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every reference statement shipped."""
    files = resources.files("hourly_archive.operators").iterdir()
    found = {f.name.removesuffix(".sql"): f.read_text() for f in files if f.name.endswith(".sql")}
    steps = {step.split(" ", 1)[0]: step for step in found.pop(SHARED).strip().split("\n\n")}
    return {name: with_steps(found[name], steps) for name in sorted(found)}

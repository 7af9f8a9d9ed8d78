"""Parsing of user-typed dates."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month and day, nothing else.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_request_date(text: Column) -> Column:
    """The DATE a ``YYYY-M-D`` string names, or NULL.

    Unpadded fields pass (``2020-1-5``); other separators, spaces, impossible
    dates (``2021-02-29``) and year 0000 give NULL.
    """
    shaped = text.rlike(DATE_TEXT_PATTERN) & ~text.startswith("0000")
    return F.when(shaped, F.try_to_date(text, "yyyy-M-d"))


def check_date_text(text: str) -> _dt.date:
    """The date a single ``YYYY-M-D`` string names, by the same rule as
    ``parse_request_date``; raises ValueError otherwise (for scalar callers)."""
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        raise ValueError(f"not a YYYY-MM-DD date: {text!r}")
    year, month, day = (int(part) for part in text.split("-"))
    return _dt.date(year, month, day)

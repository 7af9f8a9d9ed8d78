"""Constants and schemas shared by every job.

The archive holds regular hourly series (one value per series and hour) that a
publisher releases as monthly text grids in three quality tiers.  A reading is
identified by ``(series_id, ts)``; ``ts`` is the start of the hour, UTC, with no
zone attached (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Quality tiers, best first, with the rank used to order competing readings
# and the name of the tier in page addresses.
TIER_RANK = {"F": 3, "P": 2, "RT": 1}
TIER_PATH_NAME = {"F": "final", "P": "provisional", "RT": "realtime"}

# Page addresses look like <base>/<prefix><tier name>/<YYYYMM|alias>/index.html.
PAGE_DIR_PREFIX = "hx_"
PRESENT_MONTH_ALIAS = "presentmonth"
LAST_MONTH_ALIAS = "lastmonth"

# Layout of the monthly grid inside <pre class="data">: the header is 8 lines,
# then one line per day; hour h occupies 4 characters at 1-based column
# 4 + 4*h + h div 8 (three blocks of eight cells separated by one column).
DATA_BLOCK_OPEN = '<pre class="data">'
DATA_BLOCK_CLOSE = "</pre>"
HEADER_LINES = 8
CELL_WIDTH = 4
HOURS_PER_DAY = 24
# A cell is an optional minus sign and one to four digits; 9999 means missing.
CELL_PATTERN = r"^-?[0-9]{1,4}$"
MISSING_TOKEN = 9999

# Chart line for storm-level readings, in nT.
STORM_THRESHOLD = -50

# Rows imported from yearly files carry no landing time; they lose to any page.
STORED_FETCHED_AT = _dt.datetime(1970, 1, 1, 0, 0, 0)

# Reasons a landed page cannot be parsed, in the order they are tested.
REJECT_REASONS = ("no_body", "http_status", "bad_url", "no_block", "day_count", "bad_cell")

MONTH_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("tier", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# Yearly tab-separated files: Date, Values, datatype.  Values is read as a
# double because files written by older tools hold "-12.0".
YEARLY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Values", T.DoubleType()),
        T.StructField("datatype", T.StringType()),
    ]
)

CATALOG_FILE_SCHEMA = T.StructType(
    [
        T.StructField("datatype", T.StringType()),
        T.StructField("starttime", T.StringType()),
        T.StructField("endtime", T.StringType()),
    ]
)

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
MONTH_TEXT_FORMAT = "yyyy-MM"

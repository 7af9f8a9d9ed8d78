"""Flat yearly text files, as found on users' machines.

A file is tab-separated text with one line for each hour and names no series inside.
Such files were edited, cut off and written by different tools, so each line is checked
on its own: a bad line is set aside with its number, and the rest of the file counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import add_hours
from hourly_archive.functions.dates import parse_request_date
from hourly_archive.functions.text import mask_missing
from hourly_archive.model import YEARLY_FILE_SCHEMA

HEADER = "\t".join(YEARLY_FILE_SCHEMA.names)
#: Files that one task cuts into lines, some two million of them.
FILES_PER_TASK = 250
#: A time on the full hour; nothing or a number of up to four digits; a tier.
GOOD_LINE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):00:00\t(?:-?[0-9]{1,4}(?:\.0)?)?\t(?:F|P|RT)\z"


def spread_files(yearly_files: DataFrame) -> DataFrame:
    """The same files, dealt out over tasks.  Text compresses so well that a block of the
    table, which one task reads, can hold thousands of files of thousands of lines each."""
    least = yearly_files.sparkSession.sparkContext.defaultParallelism
    return yearly_files.repartition(max(least, yearly_files.count() // FILES_PER_TASK + 1), "file_id")


def file_lines(yearly_files: DataFrame) -> DataFrame:
    """Every line of every readable file but headers and empty ones.

    Columns: file_id, series_id, modified_at, line_no (from 1), line, ts, value (NULL for
    a missing hour), tier.  ``ts`` is NULL for a line that breaks the format, such as one
    that names no real day."""
    lines = spread_files(yearly_files).select(
        "file_id", "series_id", "modified_at", F.posexplode(F.split("body", "\r?\n")).alias("at", "line")
    ).where(~F.col("line").isin("", HEADER))
    field = lambda i: F.split_part("line", F.lit("\t"), F.lit(i))
    day = F.when(F.col("line").rlike(GOOD_LINE), parse_request_date(F.substring("line", 1, 10)))
    checked = lines.withColumn("day", day)
    real = lambda value: F.when(F.col("day").isNotNull(), value)
    return checked.select(
        "file_id",
        "series_id",
        "modified_at",
        (F.col("at") + 1).alias("line_no"),
        "line",
        real(add_hours(F.col("day").cast("timestamp_ntz"), F.substring("line", 12, 2).cast("int"))).alias("ts"),
        real(mask_missing(F.nullif(field(2), F.lit("")).cast("double").cast("int"))).alias("value"),
        real(field(3)).alias("tier"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that break the format: file_id, line_no, line."""
    return lines.where(F.col("ts").isNull()).select("file_id", "line_no", "line")


def newest_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """One reading per hour of each group of ``keys`` (default: the series): that of the
    file written last, then of the greatest file_id, then the last line.  Missing hours
    take no part.  Columns: the keys, ts, value, tier, file_id."""
    keys = keys or ("series_id",)
    order = F.struct("modified_at", "file_id", "line_no", "value", "tier")
    found = lines.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    best = found.groupBy(*keys, "ts").agg(F.max(order).alias("w"))
    rest = [name for name in ("value", "tier", "file_id") if name not in keys]
    return best.select(*keys, "ts", *[F.col(f"w.{name}").alias(name) for name in rest])


def file_year(path: Column) -> Column:
    """The year that a path names at its end, else NULL."""
    return F.nullif(F.regexp_extract(path, r"hx_([0-9]{4})\.txt\z", 1), F.lit("")).cast("int")


def yearly_file_audit(yearly_files: DataFrame, archive: DataFrame) -> DataFrame:
    """How far each file agrees with the archive (series_id, ts, value, tier).

    Hours that both hold are compared; those that the archive holds beyond them are the
    difference of two counts, so nothing is joined for an hour that a file lacks.  Columns:
    file_id, series_id, year, n_same, n_other_value, n_other_tier, n_extra, n_missing."""
    held = newest_lines(file_lines(yearly_files), "file_id", "series_id")
    now = archive.select("series_id", "ts", F.col("value").alias("now"), F.col("tier").alias("tier_now"))
    files = yearly_files.select("file_id", "series_id", file_year(F.col("path")).alias("year"))
    other_value, other_tier = F.col("value") != F.col("now"), F.col("tier") != F.col("tier_now")
    compared = (
        held.hint("merge")
        .join(now, ["series_id", "ts"], "left")
        .groupBy("file_id", F.year("ts").alias("year_of"))
        .agg(
            F.count_if(~other_value & ~other_tier).alias("n_same"),
            F.count_if(other_value).alias("n_other_value"),
            F.count_if(other_tier).alias("n_other_tier"),
            F.count_if(F.col("now").isNull()).alias("n_extra"),
            F.count("now").alias("n_both"),
        )
    )
    counts = ["n_same", "n_other_value", "n_other_tier", "n_extra"]
    judged = files.join(compared, "file_id", "left").groupBy("file_id", "series_id", "year").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
        F.coalesce(F.sum(F.when(F.col("year_of") == F.col("year"), F.col("n_both"))), F.lit(0)).alias("n_both"),
    )
    in_year = archive.groupBy("series_id", F.year("ts").alias("year")).agg(F.count("*").alias("n_archive"))
    missing = F.coalesce(F.col("n_archive") - F.col("n_both"), F.lit(0))
    return judged.join(in_year, ["series_id", "year"], "left").select("file_id", "series_id", "year", *counts, missing.alias("n_missing"))

"""Loading the landed tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "month_pages",
    "tier_index_pages",
    "tier_catalog",
    "stored_hours",
    "range_requests",
    "series_registry",
    "yearly_files",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

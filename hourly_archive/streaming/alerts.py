"""Storm alerts from real-time pages.

The stream keeps two small facts for each hour as keyed state: the earliest page that
showed it at storm level, and the newest page with a value.  Both are an extreme, so
neither the order of arrival nor a repeated page changes them.  Each batch adds the alerts
it changed to a table; a batch that runs again after a crash replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourly_archive.functions.calendar import month_start, previous_month
from hourly_archive.model import STORM_THRESHOLD
from hourly_archive.operators.pages import explode_values, parse_landings, usable_compact
from hourly_archive.sources.workspace import path_exists
from hourly_archive.streaming.jobs import FILES_PER_BATCH, read_landed_pages, run_available

SIGHTING = "struct<fetched_at: timestamp_ntz, value: int>"
ALERTS_SCHEMA = f"series_id string, ts timestamp_ntz, first {SIGHTING}, latest {SIGHTING}"


def storm_sightings(landings: DataFrame, threshold: int = STORM_THRESHOLD) -> DataFrame:
    """For each hour with a value on real-time pages of the running or the previous month:
    first (landing time and value of its first sighting at or below the threshold, NULL
    without one) and latest (its newest value).

    ``landings`` are parsed landings, also as a stream.  Of sightings on pages that landed
    together, the lowest is the first and the greatest the latest."""
    running = month_start("fetched_at")
    pages = usable_compact(landings).where(
        (F.col("tier") == "RT") & ((F.col("month") == running) | (F.col("month") == previous_month(running)))
    )
    seen = F.struct("fetched_at", "value")
    return (
        explode_values(pages)
        .where(F.col("value").isNotNull())
        .groupBy("series_id", "ts")
        .agg(F.min(F.when(F.col("value") <= threshold, seen)).alias("first"), F.max(seen).alias("latest"))
    )


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One row per storm hour: series_id, ts, first_seen, first_value, latest_value."""
    rows = spark.createDataFrame([], ALERTS_SCHEMA)
    if path_exists(spark, table):
        rows = spark.read.schema(ALERTS_SCHEMA).parquet(table)
    alerts = rows.groupBy("series_id", "ts").agg(F.min("first").alias("first"), F.max("latest").alias("latest"))
    return alerts.select(
        "series_id",
        "ts",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("first.value").alias("first_value"),
        F.col("latest.value").alias("latest_value"),
    )


def stream_storm_alerts(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    threshold: int = STORM_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    file_glob: str | None = None,
) -> DataFrame:
    """Raises an alert for every hour that a real-time page shows at or below the
    threshold, and follows its later revisions.  Returns all alerts once the available
    files are processed.

    State holds every hour of the real-time tier, since a page that revises an hour may
    arrive before the one that raises its alert; on a large archive keep it in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``)."""

    def add_changed(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("first").isNotNull()).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    landings = parse_landings(read_landed_pages(spark, landing, files_per_batch, file_glob))
    run_available(
        storm_sightings(landings, threshold)
        .writeStream.outputMode("update")
        .foreachBatch(add_changed)
        .option("checkpointLocation", checkpoint)
    )
    return read_alerts(spark, table)

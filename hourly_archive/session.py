"""A SparkSession configured the way the jobs expect.

- Timestamps are zone-less (TIMESTAMP_NTZ); a UTC session keeps any zoned
  intermediate (such as ``date_trunc``) from shifting hours.
- Adaptive execution re-plans joins at runtime: it broadcasts a side only
  after measuring it, splits skewed partitions of sort-merge joins, and
  coalesces small shuffle partitions.
- ``spark.checkpoint.dir`` must name a folder every node can reach; jobs
  write their tables and checkpoints below it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    app_name: str = "hourly-archive",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Gets or creates a session with ``RECOMMENDED_CONFIG`` (plus ``extra``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONFIG, **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()

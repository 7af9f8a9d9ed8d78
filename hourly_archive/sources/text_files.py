"""Monthly export files and the tier catalog file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourly_archive.model import CATALOG_FILE_SCHEMA, TIMESTAMP_TEXT_FORMAT


def write_monthly_files(rows: DataFrame, path: str) -> None:
    """One tab-separated file per series and month (folders
    ``series_id=<id>/month=<yyyy-MM-dd>``) with header Date, value; missing
    hours are empty fields; rows in time order within a file.

    ``rows``: series_id, month, Date, value.  A file holds at most 744 rows,
    so clustering by (series_id, month) bounds every task.
    """
    (
        rows.select("series_id", "month", "Date", "value")
        .repartition("series_id", "month")
        .sortWithinPartitions("series_id", "month", "Date")
        .write.mode("overwrite")
        .partitionBy("series_id", "month")
        .option("sep", "\t")
        .option("header", True)
        .option("nullValue", "")
        .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
        .csv(path)
    )


def read_monthly_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads monthly files back: series_id, month, Date, value."""
    schema = T.StructType(
        [
            T.StructField("Date", T.TimestampNTZType()),
            T.StructField("value", T.IntegerType()),
            T.StructField("series_id", T.StringType()),
            T.StructField("month", T.DateType()),
        ]
    )
    files = (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", True)
        .option("nullValue", "")
        .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return files.select("series_id", "month", "Date", "value")


def write_catalog(catalog_text: DataFrame, path: str) -> None:
    """The tier catalog as comma-separated text with header
    datatype,starttime,endtime (months as YYYY-MM), one folder per series."""
    (
        catalog_text.select("series_id", "datatype", "starttime", "endtime")
        .repartition("series_id")
        .sortWithinPartitions("series_id", "datatype")
        .write.mode("overwrite")
        .partitionBy("series_id")
        .option("header", True)
        .csv(path)
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Reads a catalog written by ``write_catalog``: series_id, datatype,
    starttime, endtime (text)."""
    schema = T.StructType(list(CATALOG_FILE_SCHEMA.fields) + [T.StructField("series_id", T.StringType())])
    files = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    return files.select("series_id", "datatype", "starttime", "endtime")

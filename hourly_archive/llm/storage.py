"""Tables that an operator computes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourly_archive.sources.workspace import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` as Parquet to the session's shared checkpoint folder and reads
    it back: later steps neither compute it again nor depend on the executors
    that made it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

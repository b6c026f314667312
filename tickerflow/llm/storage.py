"""Intermediate tables in the cluster's shared folder: they cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerflow.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table under ``spark.checkpoint.dir`` and return the frame that reads it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

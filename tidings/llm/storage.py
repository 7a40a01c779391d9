"""Intermediate tables written to the shared folder, which cut a plan's lineage: a lost
executor costs a re-read, not a recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidings.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes `df` to a new folder under spark.checkpoint.dir and reads it back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

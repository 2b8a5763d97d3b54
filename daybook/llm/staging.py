"""Keep an intermediate table in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.sources.workspace import new_workspace


def staged(df: DataFrame, name: str) -> DataFrame:
    """df, written once and read back, so that a lost executor does not repeat the work behind it."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kassa.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return a scan of it, so that no step computes it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

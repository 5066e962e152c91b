"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read again, so that no later step computes it anew."""
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

"""Access to the landed Parquet tables of a folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))

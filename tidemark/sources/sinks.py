"""Sinks: CSV, JSON and Parquet writers, and run records.

CSV cells holding the separator or a quote are quoted, quotes doubled. Writers never delete
anything: each run writes into a folder of its own (see ``tidemark.session.new_run_dir``).
"""

from __future__ import annotations

import datetime as _dt
import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

RUN_STAMP_FORMAT = "%Y%m%dT%H%M%SZ"  # run stamps are UTC, e.g. 20240131T235959Z


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as headed CSV files into a new folder ``path``."""
    writer = df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines into a new folder ``path``."""
    df.write.mode("errorifexists").json(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), rows_per_file: int = 0) -> str:
    """Write ``df`` as Parquet into a new folder ``path``, with up to ``rows_per_file`` rows a file if given."""
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def run_stamp(now: _dt.datetime | None = None) -> str:
    """A UTC run stamp such as 20240131T235959Z."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.astimezone(_dt.timezone.utc).strftime(RUN_STAMP_FORMAT)


def write_run_record(spark: SparkSession, folder: str, record: dict) -> str:
    """Write one JSON run record named ``run_<stamp>.json`` through Spark's writer.

    The record is a handful of settings (symbols, dates, horizon, learner), never data rows.
    """
    stamp = record.setdefault("timestamp", run_stamp())
    path = os.path.join(folder, f"run_{stamp}.json")
    spark.createDataFrame([(json.dumps(record, default=str),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)
    return path

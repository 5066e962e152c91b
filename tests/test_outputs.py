"""Files the jobs write: exports, run records and saved tables."""

from __future__ import annotations

import glob
import json
import os
import re

from tidemark.plans import observations as obs
from tidemark.plans import yearly as yr
from tidemark.session import output_root


def latest_run(spark, job: str) -> str:
    runs = sorted(glob.glob(os.path.join(output_root(spark), job, "run-*")))
    assert runs, job
    return runs[-1]


def csv_lines(folder: str) -> list[str]:
    return [l for f in sorted(glob.glob(os.path.join(folder, "*.csv"))) for l in open(f, encoding="utf-8").read().splitlines()]


def test_yoy_report_writes_its_export(spark, sf001):
    report = obs.yoy_report(spark, sf001)
    run = latest_run(spark, "yoy_report")
    lines = csv_lines(os.path.join(run, "csv"))
    assert lines[0] == "series_id,Year,Value,Count,Diff,Pct"
    assert spark.read.option("header", True).csv(os.path.join(run, "csv")).count() == report.count()
    years: dict[str, list[str]] = {}
    for series, year, *_ in (line.split(",") for line in lines if not line.startswith("series_id,")):
        years.setdefault(series, []).append(year)
    assert all(listed == sorted(listed) for listed in years.values())


def test_export_quotes_cells_with_commas(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from tidemark.operators import yoy as Y
    from tidemark.sources.sinks import write_csv

    rows = [("s", dt.datetime(2019, 1, 1), 1234.5, 1, 1), ("s", dt.datetime(2020, 1, 1), 2469.0, 2, 2)]
    typed = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, value double, line_no long, obs_id long")
    yearly = Y.yearly_aggregate(typed, ["series_id"], 2019, 2020).select("series_id", "year", F.col("avg").alias("value"), "count")
    table = Y.export_table(Y.yoy_text(Y.yoy_change(yearly, ["series_id"])), ["series_id"])
    folder = write_csv(table.coalesce(1), str(tmp_path / "export"))
    lines = csv_lines(folder)
    assert '"1,234.5"' in lines[1] and '"2,469"' in lines[2] and '"1,234.5"' in lines[2] and "100.00%" in lines[2]


def test_standalone_report_writes_csv_and_json(spark, sf001):
    report = yr.yoy_standalone_report(spark, sf001)
    run = latest_run(spark, "yoy_standalone_report")
    assert spark.read.option("header", True).csv(os.path.join(run, "csv")).count() == report.count()
    assert spark.read.json(os.path.join(run, "json")).count() == report.count()

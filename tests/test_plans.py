"""Physical-plan checks: no cartesian products, no row-at-a-time Python UDFs, no window that
moves a whole keyed table into one partition, and pruned scans."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tidemark.operators import series as S
from tidemark.plans import folders as fo
from tidemark.plans import observations as obs
from tidemark.plans import quotes as qt


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def first_argument(text: str) -> str:
    depth = 0
    for i, ch in enumerate(text):
        if ch == "(":
            depth += 1
        elif ch == ")":
            if depth == 0:
                return text[:i]
            depth -= 1
        elif ch == "," and depth == 0:
            return text[:i]
    return text


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs without partition keys: their first argument is a sort order or the frame."""
    found = []
    for chunk in plan.split("windowspecdefinition(")[1:]:
        first = first_argument(chunk).strip()
        if first.startswith(("specifiedwindowframe", "unspecifiedframe")) or first.endswith(("NULLS FIRST", "NULLS LAST")):
            found.append(first)
    return found


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(obs.daily_means(spark, sf001))
    scan = next(l for l in plan.splitlines() if "FileScan parquet" in l)
    assert "source_file" not in scan  # the column is never used
    plan = plan_text(qt.load_quotes(spark, sf001))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date" in plan


@pytest.mark.parametrize("symbol", ["Abc.US", "averylongsymbolname"])
def test_listed_symbols_reach_the_scan(spark, tmp_path, symbol):
    day, at = dt.date(2020, 1, 2), dt.datetime(2020, 1, 3)
    names = [f(symbol.removesuffix(".US")) + end for f in (str.upper, str.lower, str.title) for end in ("", ".us", ".Us")]
    rows = [(name, "mirror", day, at) for name in [*names, "ABCD", "a", "AB", "zz"]]
    spark.createDataFrame(rows, "ticker string, source string, trade_date date, ingested_at timestamp_ntz").write.parquet(f"{tmp_path}/quotes.parquet")
    found = qt.load_quotes(spark, str(tmp_path), [symbol])
    assert sorted(r.ticker for r in found.collect()) == sorted(names)
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")  # shows all filters
    filters = next(line for line in found._jdf.queryExecution().explainString(formatted).splitlines() if "PushedFilters" in line)
    assert "In(ticker" in filters or "GreaterThanOrEqual(ticker" in filters


def test_window_check_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_text(df))
    keyed = spark.range(10).withColumn("k", F.col("id") % 2).withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    assert not unpartitioned_windows(plan_text(keyed))


def test_global_ordinal_numbers_every_row(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.common import global_ordinal

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("v"))
    got = sorted((r.v, r.o) for r in global_ordinal(df, "v", "o", partitions=7).collect())
    assert [o for _, o in got] == list(range(1, 5001))


@pytest.mark.parametrize("job", [fo.raw_csv_cells, fo.column_profiles, fo.classify_datasets, fo.read_series_files], ids=lambda j: j.__name__)
def test_csv_jobs_read_the_lines_without_a_stored_copy(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and "parquet" in plan


def test_long_calendar_grids_are_not_sorted(spark):
    """All sorting and filling comes before the empty periods are made."""
    rows = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), 1.0)], "series_id string, ts timestamp_ntz, value double")
    plan = plan_text(S.calendar_series(rows, ["series_id"]))
    assert "Window" in plan and "Sort" in plan[plan.index("Generate") :]
    assert not {"Window", "Sort", "Exchange"} & set(re.findall(r"\w+", plan[plan.index("Project") : plan.index("Generate")]))

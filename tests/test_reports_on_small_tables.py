"""Reports whose figures can be worked out by hand on small tables; all values are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from tidemark.plans import folder_reports as fr

D0 = dt.date(2023, 1, 2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """CSV lines and quotes of a few files and symbols."""
    level = [f"{D0 + dt.timedelta(days=i)},5" for i in range(60)]
    files = {
        "a/yearly.csv": ["date,v", "2019-03-01,10", "2019-05-01,30", "2021-01-01,-8", "2021-01-01,4", "2021-06-01,x", "2022-02-01,-3"],
        "a/level.csv": ["date,v", *level],
        "a/short.csv": ["date,v", *level[:9]],
        "a/ratings.csv": ["user_id,item_id,rating", "u,a,5", " u ,b,4", "v,a,3", ",a,1"],
        "b/items.csv": ["item_id,text", "1,red", "2,blue"],
        "b/level.csv": ["a,b", "1,2,3"],
    }
    path = str(tmp_path_factory.mktemp("tables"))
    lines = [(name, i, line) for name, own in files.items() for i, line in enumerate(own, 1)]
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(path + "/csv_lines.parquet")
    closes = {"LEVEL": [7.0] * 60, "RISES": [float(i) for i in range(60)], "SHORT": [1.0, 2.0, 3.0]}
    rows = [(s, "primary", D0 + dt.timedelta(days=i), y, y, dt.datetime(2024, 1, 1)) for s, own in closes.items() for i, y in enumerate(own)]
    schema = "ticker string, source string, trade_date date, close double, adj_close double, ingested_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(path + "/quotes.parquet")
    return path


def test_yearly_report_of_a_file(spark, folder):
    found = {(r.aggregate, r.year): (r["count"], r.value, r["diff"], r.pct) for r in fr.folder_yoy_report(spark, folder).where("file_path = 'a/yearly.csv'").collect()}
    assert len(found) == 18
    assert found["avg", 2019] == (2, 20.0, None, None) and found["avg", 2020] == (0, None, None, None)
    assert found["sum", 2021] == (2, -4.0, None, None) and found["sum", 2022] == (1, -3.0, 1.0, 25.0)
    assert found["last", 2021] == (2, 4.0, None, None)  # the later row of two at one time
    assert found["last", 2022] == (1, -3.0, -7.0, -175.0)


def test_summary_of_each_file(spark, folder):
    found = {r.file_path: r for r in fr.folder_analysis_summary(spark, folder).collect()}
    sizes = {path: (r.kind, r.status, r.n_rows, r.n_points, r.n_users, r.n_items) for path, r in found.items()}
    assert sizes == {
        "a/yearly.csv": ("table", "ok", 6, None, None, None),
        "a/level.csv": ("time_series", "ok", 60, 60, None, None),
        "a/short.csv": ("time_series", "too_few_points", 9, 9, None, None),
        "a/ratings.csv": ("ratings", "ok", 4, None, 2, 2),
        "b/items.csv": ("items", "ok", 2, None, None, 2),
        "b/level.csv": ("unreadable", "unreadable", None, None, None, None),
    }
    level = found["a/level.csv"]
    assert (level.mae, level.rmse) == pytest.approx((0, 0), abs=1e-6) and (level.recent_mean, level.forecast_mean) == pytest.approx((5, 5))
    assert found["a/short.csv"].mae is None and found["a/short.csv"].explanation is None

"""Small exact cases: business-day grids, caller-supplied models, exported text and per-file recommendations."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.functions.formatting import shortest_text, trimmed
from tidemark.operators import models as M
from tidemark.plans.folder_reports import recommend_by_file
from tidemark.plans.quotes import prepare_close_series
from tidemark.plans.yearly import export_lines
from tidemark.session import ship_package


def test_business_days_skip_weekend_closes(spark):
    day, landed = dt.date(2024, 1, 4), dt.datetime(2024, 2, 1)  # a Thursday
    closes = {0: 10.0, 1: None, 2: 11.0, 4: None, 5: 12.0}
    rows = [("ABC", "primary", day + dt.timedelta(days=d), c, None, landed) for d, c in closes.items()]
    quotes = spark.createDataFrame(rows, "ticker string, source string, trade_date date, close double, adj_close double, ingested_at timestamp")
    out = prepare_close_series(quotes, "business").orderBy("ds").collect()
    assert [((r.ds - day).days, r.y, r.observed) for r in out] == [(0, 10.0, True), (1, 10.0, False), (4, 10.0, False), (5, 12.0, True)]


def test_figures_keep_their_shortest_digits():
    assert trimmed(shortest_text(1e22)) == "1" + "0" * 22
    assert trimmed(shortest_text(2e-7)) == "0.0000002"
    assert trimmed(shortest_text(1234.5, 2, grouped=True)) == "1,234.5"
    assert shortest_text(1.005, 2) == "1.01" and shortest_text(-0.001, 2) == "-0.00"


def test_export_lines(spark):
    ship_package(spark)
    rows = [(7, 2020, 2234.5, 1, 1234.5, 123.45), (7, 2019, 1000.0, 1, None, None)]
    report = spark.createDataFrame(rows, "upload_id long, year int, value double, count long, diff double, pct double")
    lines = [r.line for r in export_lines(report).orderBy("line_no").collect()]
    assert lines == ["Year,Value,Count,Diff,Pct", "2019,1000,1,-,-", '2020,2234.5,1,"1,234.5",123.45%']


def test_supplied_models(spark):
    class Yesterday:
        def fit(self, X, y):
            return self

        def predict(self, X):
            return X[:, 0]

    start = dt.date(2024, 1, 1)
    days = [("level", start + dt.timedelta(days=i), 5.0) for i in range(20)] + [("short", start, 1.0)]
    days += [("rising", start + dt.timedelta(days=i), float(i)) for i in range(20)]
    series = spark.createDataFrame(days, "symbol string, ds date, y double")
    repeated = M.forecast_with_supplied(series, ["symbol"], Yesterday, horizon=3).collect()
    assert sorted((r.symbol, r.step, r.forecast) for r in repeated) == [(s, i, v) for s, v in (("level", 5.0), ("rising", 19.0)) for i in (1, 2, 3)]
    ridge = M.forecast_with_supplied(series.where("symbol = 'level'"), ["symbol"], M.RidgeRegression).collect()
    assert len(ridge) == 30 and all(r.forecast == pytest.approx(5.0) for r in ridge)


def test_recommendations_stay_within_a_file(spark):
    header = ["user_id", "item_id", "rating"]
    cells = [["u2", "a", "5"], ["u1", "a", "5"], ["u1", "b", "4"], ["", "a", "1"]]
    rows = [(f, i + 1, c, header) for f in ("x.csv", "y.csv") for i, c in enumerate(cells)]
    rows += [("z.csv", i + 1, c, ["item_id", "text"]) for i, c in enumerate([["p", "red hat"], ["q", "Red HAT"], ["p", "blue"], ["r", None]])]
    rows = spark.createDataFrame(rows, "file_path string, row_no long, cells array<string>, header array<string>")
    kinds = [("x.csv", "ratings", None), ("y.csv", "ratings", None), ("z.csv", "items", "text")]
    out = recommend_by_file(spark.createDataFrame(kinds, "file_path string, kind string, text_column string"), rows).collect()
    assert sorted((r.file_path, r.subject_id, r.rank, r.recommended_id, round(r.score, 9)) for r in out) == [
        ("x.csv", "u2", 1, "b", 4.0), ("y.csv", "u2", 1, "b", 4.0), ("z.csv", "p", 1, "q", 1.0), ("z.csv", "q", 1, "p", 1.0),
    ]

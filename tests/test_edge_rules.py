"""Small exact cases of rules that ordinary rows do not reach."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_time_text
from tidemark.operators.evaluate import forecast_bias
from tidemark.operators.explore import autocorrelation
from tidemark.operators.year_edits import apply_edits
from tidemark.plans.quotes import daily_close_features_full, daily_closes, quote_backtest_last_value
from tidemark.session import checkpoint_root
from tidemark.sources.quotes import preferred_source


def test_times_need_two_digit_hours_and_real_seconds(spark):
    cells = ["2023-01-02 10:00:60", "1/2/2023 9:05", "1/2/2023 09:05", "2023-01-02 10:00:59"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(parse_time_text("c").alias("t")).collect()
    assert [r.t for r in rows] == [None, None, dt.datetime(2023, 1, 2, 9, 5), dt.datetime(2023, 1, 2, 10, 0, 59)]


def test_constant_series_has_no_autocorrelation(spark):
    days = [("a", dt.date(2024, 1, 1) + dt.timedelta(i), 0.1) for i in range(12)]
    rows = autocorrelation(spark.createDataFrame(days, "k string, ds date, y double"), ["k"], 3).collect()
    assert len(rows) == 3 and all(r.acf is None for r in rows)


def test_constant_sides_have_no_correlation(spark):
    pairs = [("a", 1.0, 2.0), ("a", 1.0, 3.0), ("b", 1.0, 2.0), ("b", 2.0, 5.0), ("c", 1.0, 1.0), ("d", 4.0, 0.1), ("d", 5.0, 0.1)]
    found = {r.k: r for r in forecast_bias(spark.createDataFrame(pairs, "k string, actual double, forecast double"), ["k"]).collect()}
    assert [found[k].corr for k in "acd"] == [None] * 3 and found["b"].corr == pytest.approx(1)
    assert found["a"].mean_error == 1.5


def test_chosen_source_keeps_rows_of_every_spelling(spark):
    rows = [("ABC", "mirror"), ("Abc", "mirror"), ("Abc", "primary"), ("abc.us", "archive")]
    found = preferred_source(spark.createDataFrame(rows, "ticker string, source string"), accepted_only=True).collect()
    assert sorted((r.ticker, r.source) for r in found) == [("ABC", "mirror"), ("Abc", "mirror")]


def test_close_series_follow_the_serving_source(spark):
    """A better source without an accepted spelling, a close taken back, and a tie between spellings."""
    day, at = dt.date(2024, 1, 2), lambda hour: dt.datetime(2024, 1, 3, hour)
    rows = [
        ("Abc", "primary", day, 9.0, 9.0, at(1)),  # primary has no accepted spelling: mirror serves
        ("abc", "mirror", day, 1.0, 2.0, at(1)), ("ABC", "mirror", day, 3.0, 4.0, at(1)),  # a tie: ABC comes first
        ("xyz", "mirror", day, 5.0, 6.0, at(1)), ("xyz", "mirror", day, None, 7.0, at(2)),  # it had a close once
        ("New", "mirror", day, 1.0, 1.0, at(1)),  # served by no source
        ("old", "mirror", day, None, 8.0, at(1)),
    ]
    schema = "ticker string, source string, trade_date date, close double, adj_close double, ingested_at timestamp_ntz"
    found = {r.symbol: r.y for r in daily_closes(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"ABC": 3.0, "XYZ": None, "OLD": 8.0}


def test_large_edit_ids_stay_exact(spark):
    initial = spark.createDataFrame([(1, 2019, 5.0, 1), (1, 2018, 4.0, 1)], "upload_id long, year int, value double, count long")
    big = 2**60 + 1
    schema = "edit_id long, upload_id long, op string, year int, to_year int, value double, count long, diff double, pct double, edited_at timestamp_ntz"
    edits = spark.createDataFrame([(big, 1, "update", 2019, None, 7.0, 2, None, None, dt.datetime(2024, 1, 1))], schema)
    found = {r.year: r.last_edit_id for r in apply_edits(initial, edits).select("year", F.col("last_edit_id")).collect()}
    assert found == {2018: None, 2019: big}


def test_full_features_and_last_value_backtest(spark, tmp_path):
    """A made-up close that rises by 2 a day, on every day of the calendar."""
    start = dt.date(2018, 1, 1)
    rows = [("ABC", "primary", start + dt.timedelta(i), 2.0 * i, 2.0 * i, dt.datetime(2024, 1, 1)) for i in range(1200)]
    schema = "ticker string, source string, trade_date date, close double, adj_close double, ingested_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/quotes.parquet")
    features = daily_close_features_full(spark, str(tmp_path))
    first = features.orderBy("ds").first()
    assert (first.ds, first.lag_30, first.roll_mean_3, first.roll_std_3) == (start + dt.timedelta(30), 0.0, 56.0, 2.0)
    folds = {r.fold_end: (r.cutoff_date, r.mae) for r in quote_backtest_last_value(spark, str(tmp_path)).collect()}
    assert folds == {c: (start + dt.timedelta(30 + c), 2.0) for c in (1000, 1090)}


def test_missing_checkpoint_folder_is_an_error():
    class Session:
        class conf:
            get = staticmethod(lambda name, default=None: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)

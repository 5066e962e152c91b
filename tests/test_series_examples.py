"""Small exact cases for daily series, features, forecasts, metrics and splits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import evaluate as E
from tidemark.operators import explore as X
from tidemark.operators import features as FE
from tidemark.operators import forecast as FC
from tidemark.operators import series as S

D0 = dt.date(2024, 1, 1)
Y8 = [10, 12, 12, 12, 15, 11, 20, 18]


def series_df(spark, values, key="s1"):
    rows = [(key, D0 + dt.timedelta(days=i), float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ds date, y double")


def test_daily_means_and_fill(spark):
    rows = [("a", dt.datetime(2024, 1, 1, 9), 1.0), ("a", dt.datetime(2024, 1, 1, 17), 3.0), ("a", dt.datetime(2024, 1, 3, 8), 5.0)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, value double")
    means = S.daily_means(df, ["series_id"]).orderBy("ds").collect()
    assert [(r.n, r.mean) for r in means] == [(2, 2.0), (0, None), (1, 5.0)]
    filled = S.filled_daily_series(S.daily_means(df, ["series_id"]), ["series_id"]).orderBy("ds").collect()
    assert [(r.y, r.filled) for r in filled] == [(2.0, False), (2.0, True), (5.0, False)]


def test_minimal_features_example(spark):
    feats = FE.add_features(series_df(spark, Y8), ["series_id"], "minimal")
    done = FE.complete_rows(feats, ["y", "lag_1", "lag_7", "roll_7"]).collect()
    assert len(done) == 1
    r = done[0]
    assert (r.lag_1, r.lag_7) == (20.0, 10.0)
    assert r.roll_7 == pytest.approx(13.142857, abs=1e-6)


def test_rolling_std_example(spark):
    spec = FE.FeatureSpec((1,), (3,), (3,))
    rows = FE.add_features(series_df(spark, Y8), ["series_id"], spec).orderBy("ds").collect()
    assert rows[2].roll_mean_3 is None
    assert rows[3].roll_mean_3 == pytest.approx(11.333333, abs=1e-6)
    assert rows[3].roll_std_3 == pytest.approx(1.154701, abs=1e-6)
    assert rows[4].roll_std_3 == pytest.approx(0.0, abs=1e-12)
    assert rows[7].roll_std_3 == pytest.approx(4.50925, abs=1e-5)


def test_rolling_window_needs_every_value(spark):
    rows = FE.add_features(series_df(spark, [1, None, 3, 4, 5]), ["series_id"], FE.FeatureSpec((1,), (2,))).orderBy("ds").collect()
    assert [r.roll_mean_2 for r in rows] == [None, None, None, None, 3.5]


def test_recursive_forecast_both_alignments(spark):
    state = FC.history_state(series_df(spark, Y8), ["series_id"], 9)
    lag1 = FC.LinearPredictor({"lag_1": 1.0}, preset="minimal")
    out = FC.recursive_forecast(state, ["series_id"], lag1, 4, ("next_step", "last_row")).orderBy("step").collect()
    assert [r.next_step for r in out] == [18.0] * 4
    assert [r.last_row for r in out] == [20.0, 18.0, 20.0, 18.0]
    assert [r.ds for r in out] == [D0 + dt.timedelta(days=8 + i) for i in range(4)]


def test_fixed_linear_predictor_missing_features_count_as_zero(spark):
    state = FC.history_state(series_df(spark, [4, 6]), ["series_id"], 9)
    pred = FC.LinearPredictor({"lag_1": 0.5, "lag_7": 0.3, "roll_7": 0.2}, preset="minimal")
    out = FC.recursive_forecast(state, ["series_id"], pred, 2, ("next_step",)).orderBy("step").collect()
    assert [r.next_step for r in out] == [3.0, 1.5]


def test_metrics_example(spark):
    df = spark.createDataFrame([("a", 100.0, 110.0), ("a", 200.0, 180.0), ("a", 400.0, 400.0)], "k string, actual double, forecast double")
    r = E.forecast_metrics(df, ["k"]).first()
    assert r.mae == pytest.approx(10.0)
    assert r.rmse == pytest.approx(12.909944, abs=1e-6)
    assert r.mape == pytest.approx(6.666667, abs=1e-6)


@pytest.mark.parametrize("recent,forecast,label", [(100, 103, "increase"), (100, 97, "decrease"), (100, 101, "similar"), (-100, -100, "increase")])
def test_trend_label(spark, recent, forecast, label):
    df = spark.createDataFrame([(float(recent), float(forecast))], "r double, f double")
    assert df.select(E.trend_label(F.col("r"), F.col("f"))).first()[0] == label


def test_autocorrelation_example(spark):
    out = {r.lag: r.acf for r in X.autocorrelation(series_df(spark, [1, 2, 3, 4, 5]), ["series_id"], 30).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[1] == pytest.approx(0.4)
    assert out[2] == pytest.approx(-0.1)


def test_constant_series_has_null_autocorrelation(spark):
    out = X.autocorrelation(series_df(spark, [3, 3, 3]), ["series_id"], 5).collect()
    assert [r.acf for r in out] == [None, None]


def test_seasonal_decomposition_recovers_weekly_pattern(spark):
    pattern = [3, -1, 0, 2, -2, -1, -1]
    values = [10 + 0.5 * i + pattern[i % 7] for i in range(70)]
    out = X.seasonal_decompose(series_df(spark, values), ["series_id"], 7).orderBy("ds").collect()
    seasonal = [r.seasonal for r in out[:7]]
    assert seasonal == pytest.approx([p - sum(pattern) / 7 for p in pattern], abs=1e-9)
    assert out[0].trend is None and out[3].trend == pytest.approx(10 + 0.5 * 3, abs=1e-9)
    assert all(abs(r.residual) < 1e-9 for r in out if r.residual is not None)


def test_scaled_windows_use_training_range_only(spark):
    values = list(range(40)) + [1000.0]
    out = X.scaled_windows(series_df(spark, values), ["series_id"], 30, 0.8).orderBy("ds").collect()
    assert len(out) == 41 - 30
    first = out[0]
    assert len(first.window) == 30 and first.window[0] == 0.0
    hi = 31.0  # max of the first floor(0.8 * 41) = 32 values
    assert first.target == pytest.approx(30 / hi)
    assert out[-1].part == "test" and out[-1].target == pytest.approx(1000 / hi)


def test_returns_distribution_bins(spark):
    out = X.return_distribution(series_df(spark, [100, 110, 99, 99, 0, 5]).withColumnRenamed("series_id", "symbol"), ["symbol"]).collect()
    bins = {r.bin: r.n_bin for r in out}
    assert sum(bins.values()) == 4  # the return after a zero price is undefined
    assert bins[20] == 1 and bins[1] == 2 and bins[11] == 1
    r = out[0]
    assert r.n == 4


def test_calendar_periods(spark):
    """An empty month between two with readings, a leap day, and a step of the caller's own."""
    at = dt.datetime
    rows = [("a", at(2024, 1, 30, 5), 10.0), ("a", at(2024, 1, 31, 23, 59, 59), 20.0), ("a", at(2024, 3, 2), 7.0), ("b", at(2024, 2, 29, 10), 1.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, value double")
    steps = {**S.CALENDAR_STEPS, "year_end": S.CalendarStep("year", months=12)}
    found = {}
    for r in S.calendar_series(df, ["k"], steps).orderBy("ts").collect():
        found.setdefault((r.k, r.frequency), []).append(tuple(r)[2:])
    assert found["a", "month_end"] == [(at(2024, 1, 31), 2, 15.0, 15.0, 20.0), (at(2024, 2, 29), 0, None, 15.0, 20.0), (at(2024, 3, 31), 1, 7.0, 7.0, 7.0)]
    assert [r[0] for r in found["a", "week"]] == [at(2024, 2, 4) + dt.timedelta(days=7 * i) for i in range(5)]
    assert found["b", "quarter_end"] == [(at(2024, 3, 31), 1, 1.0, 1.0, 1.0)] and found["b", "hour"][0][0] == at(2024, 2, 29, 10)
    assert found["a", "year_end"] == [(at(2024, 12, 31), 3, 37 / 3, 37 / 3, 7.0)]
    assert len(found["a", "hour"]) == 764 and sum(r[1] for r in found["a", "hour"]) == 3


def test_exact_grid_keeps_the_time_of_day(spark):
    at = dt.datetime
    rows = [("a", at(2024, 1, 31, 9), 1.0), ("a", at(2024, 2, 29, 9), 2.0), ("a", at(2024, 3, 30, 9), 3.0), ("a", at(2024, 3, 31, 9), 4.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, y double")
    assert [(r.ts, r.y) for r in S.exact_grid(df, ["k"], "1 month").orderBy("ts").collect()] == [rows[0][1:], rows[1][1:], rows[3][1:]]
    with pytest.raises(Exception, match="time given twice"):
        S.exact_grid(df.union(df.limit(1)), ["k"], "1 day").collect()

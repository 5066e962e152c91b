"""Learners, saved models, blocked similarity against brute force, and mergeable quote state."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

import numpy as np
import pytest

from tidemark.operators import features as FE
from tidemark.operators import models as M
from tidemark.sources import quotes as Q

D0 = dt.date(2020, 1, 1)


def test_trees_of_spark_ml_predict_the_same_as_arrays(spark, tmp_path):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(a * b + (a > 3))) for a, b in rng.integers(0, 9, (300, 2))]  # many values equal to thresholds
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame(rows, "a double, b double, y double"))
    model = GBTRegressor(labelCol="y", maxIter=5, maxDepth=3, seed=1).fit(df)
    model.write().save(str(tmp_path / "m"))
    arrays = M.saved_spark_trees(spark, str(tmp_path / "m"), model.treeWeights)
    np.testing.assert_allclose(arrays.predict(np.array(rows)[:, :2]), [r.prediction for r in model.transform(df).collect()])


def test_model_fits_are_spread_after_a_step_by_the_same_keys(spark):
    """Small feature rows come from a window by key; they must not be gathered in one task for the fits."""
    feats = FE.add_features(series_rows(spark), ["symbol"], "minimal")
    assert M.spread_keys(feats, ["symbol"]).rdd.getNumPartitions() > 8


def series_rows(spark, n_keys=3, n=120):
    rows = []
    for k in range(n_keys):
        for i in range(n):
            rows.append((f"S{k}", D0 + dt.timedelta(days=i), float(10 * (k + 1) + (i % 7) + 0.1 * i)))
    return spark.createDataFrame(rows, "symbol string, ds date, y double")


def test_additive_model_forecasts_a_constant(spark):
    rows = [("C", D0 + dt.timedelta(days=i), 42.0) for i in range(100)] + [("T", D0, 1.0)]
    out = M.additive_forecast(spark.createDataFrame(rows, "symbol string, ds date, y double"), ["symbol"], 30).collect()
    assert len(out) == 30 and {r.symbol for r in out} == {"C"}
    assert all(abs(r.forecast - 42.0) < 0.42 for r in out)


def brute_top_k(entries, k):
    ids = sorted({e[0] for e in entries})
    vec = {i: {} for i in ids}
    for i, d, w in entries:
        vec[i][d] = vec[i].get(d, 0.0) + w
    out = {}
    for i in ids:
        ni = np.sqrt(sum(v * v for v in vec[i].values()))
        scores = []
        for j in ids:
            if i == j:
                continue
            nj = np.sqrt(sum(v * v for v in vec[j].values()))
            dot = sum(w * vec[j].get(d, 0.0) for d, w in vec[i].items())
            s = dot / (ni * nj) if ni > 0 and nj > 0 else 0.0
            if round(s, 9) > 0:
                scores.append((-round(s, 9), j, s))
        out[i] = [(j, s) for _, j, s in sorted(scores)[:k]]
    return out


QDDL = "ticker string, source string, trade_date date, open double, high double, low double, close double, adj_close double, volume long, ingested_at timestamp_ntz"


def quote(t, day, close, at):
    return ("ABC", "primary", D0 + dt.timedelta(days=day), 1.0, 2.0, 0.5, close, close, 10, dt.datetime(2020, 6, 1) + dt.timedelta(hours=at))


def current(spark, state):
    return sorted(tuple(r) for r in Q.current_quotes(state).collect())


def test_quote_merge_is_idempotent_and_order_free(spark):
    a = spark.createDataFrame([quote("ABC", 0, 10.0, 0), quote("ABC", 1, 11.0, 0)], QDDL)
    b = spark.createDataFrame([quote("ABC", 0, 10.5, 5), quote("ABC", 1, 11.0, 0)], QDDL)
    ab = Q.merge_quote_state(Q.merge_quote_state(None, a), b)
    ba = Q.merge_quote_state(Q.merge_quote_state(None, b), a)
    abb = Q.merge_quote_state(ab, b)
    whole = Q.merge_quote_state(None, a.unionByName(b))
    assert current(spark, ab) == current(spark, ba) == current(spark, abb) == current(spark, whole)
    rows = {r.trade_date: r for r in Q.current_quotes(ab).collect()}
    assert rows[D0].close == 10.5 and rows[D0].revisions == 1
    assert rows[D0 + dt.timedelta(days=1)].revisions == 0


def test_preferred_source_and_spellings(spark):
    rows = [
        ("abc.us", "archive", D0, 1.0, 1.0, 1.0, 5.0, 5.0, 1, dt.datetime(2020, 1, 2)),
        ("ABC", "mirror", D0, 1.0, 1.0, 1.0, 6.0, 6.0, 1, dt.datetime(2020, 1, 2)),
        ("xyz.us", "archive", D0, 1.0, 1.0, 1.0, 7.0, 7.0, 1, dt.datetime(2020, 1, 2)),
        ("xyz.us", "primary", D0, 1.0, 1.0, 1.0, 8.0, 8.0, 1, dt.datetime(2020, 1, 2)),
    ]
    df = spark.createDataFrame(rows, QDDL)
    out = {r.symbol: r.source for r in Q.preferred_source(df, accepted_only=True).collect()}
    assert out == {"ABC": "mirror", "XYZ": "archive"}  # '.us' is an accepted spelling only for the archive
    with pytest.raises(ValueError, match="NOPE"):
        Q.load_quotes(df, ["NOPE"], "2019-01-01", "2021-01-01")
    assert Q.load_quotes(df, ["abc"], "2020-01-01", "2020-01-02").count() == 2

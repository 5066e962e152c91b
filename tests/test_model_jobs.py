"""Laws of the model jobs on the landed tables: shapes, ranges, exact baselines and consistency
with the exactly-checked jobs they build on."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from tidemark.plans import observations as obs
from tidemark.plans import series_models as sm
from tidemark.plans.quotes import close_series, feature_rows


def complete_minimal_counts(spark, folder):
    rows = feature_rows(close_series(spark, folder), "minimal")
    return {r.symbol: r.n for r in rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_forecast_vs_naive(spark, sf001):
    out = sm.forecast_vs_naive(spark, sf001).collect()
    elig = {r.series_id for r in obs.eligible_series(spark, sf001).where("eligible").collect()}
    assert {r.series_id for r in out} == elig
    series = obs.filled_daily_series(spark, sf001)
    hold = {r.series_id: r for r in obs.tail_holdout_split(spark, sf001).collect()}
    by_series = {}
    for r in series.collect():
        by_series.setdefault(r.series_id, []).append((r.ds, r.y))
    ratios = []
    for r in out:
        days = sorted(by_series[r.series_id])
        k = hold[r.series_id].k
        last = days[-k - 1][1]
        tail = [y for _, y in days[-k:]]
        assert r.k == k
        assert r.naive_mae == pytest.approx(sum(abs(y - last) for y in tail) / k)
        assert r.naive_rmse == pytest.approx(math.sqrt(sum((y - last) ** 2 for y in tail) / k))
        if r.naive_mae > 0:
            ratios.append(r.model_mae / r.naive_mae)
    ratios.sort()
    assert ratios[len(ratios) // 2] < 1.2


def test_series_batch_summary(spark, sf001):
    out = {r.series_id: r for r in sm.analyze_series_batch(spark, sf001).collect()}
    elig = {r.series_id: r for r in obs.eligible_series(spark, sf001).collect()}
    assert out.keys() == elig.keys()
    for sid, r in out.items():
        assert r.reason == elig[sid].reason and r.n_points == elig[sid].n_points
        if r.skipped:
            assert r.mae is None and r.forecast_mean is None and r.trend is None
        else:
            assert r.mae >= 0 and math.isfinite(r.forecast_mean) and r.trend in ("increase", "decrease", "similar")


def test_folder_analysis_has_one_row_per_csv_file(spark, sf001):
    from tidemark.plans import folder_reports as fr
    from tidemark.plans import folders as fo

    out = fr.folder_analysis(spark, sf001)
    listed = {r.file_path for r in fo.list_datasets(spark, sf001).collect()}
    rows = out.collect()
    assert {r.file_path for r in rows} == listed and len(rows) == len(listed)
    assert all((r.status == "unreadable") == (r.kind == "unreadable") for r in rows)

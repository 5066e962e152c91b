"""Tables that several runs merge into, and jobs whose columns are found by position."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidemark.operators import features as FE
from tidemark.operators import models as M
from tidemark.operators import profiling as PR
from tidemark.plans import observations as obs
from tidemark.sources import csv_folder as CF

DAY = dt.date(2024, 1, 2)


def quote(close: float, hour: int, ticker: str = "ABC") -> tuple:
    return (ticker, "primary", DAY, None, None, None, close, None, 1, dt.datetime(2024, 1, 3, hour))


def test_series_size_uses_the_first_of_two_date_columns(spark):
    text = ["date,v,date"] + [f"2024-01-{d:02d},{d},2020-05-{d:02d}" for d in range(1, 11)]
    lines = spark.createDataFrame([("a/x.csv", i, t) for i, t in enumerate(text, 1)], "file_path string, line_no long, line string")
    kinds = PR.classify_datasets(PR.file_profiles(lines))
    assert [r["count"] for r in PR.dataset_overview(kinds, CF.csv_rows(lines, kinds)).collect()] == [10]


def test_feature_matrix_equals_the_feature_columns(spark):
    values = np.random.default_rng(1).normal(size=45)
    spec = FE.PRESETS["full"]
    series = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(values)], "k string, ds int, y double")
    wanted = FE.complete_rows(FE.add_features(series, ["k"], "full"), ["y", *spec.columns]).orderBy("ds").select(*spec.columns)
    np.testing.assert_allclose(M.feature_matrix(values, spec), np.array(wanted.collect()), atol=1e-12)


@pytest.mark.parametrize("measure, value, diff", [("avg", 4.0, 2.5), ("sum", 8.0, 5.0), ("last", 5.0, 3.0)])
def test_year_over_year_by_measure(spark, measure, value, diff):
    rows = [("s", dt.datetime(y, 1, d), v, d, 10 * y + d) for y, d, v in [(2019, 1, 1.0), (2019, 2, 2.0), (2020, 1, 3.0), (2020, 2, 5.0)]]
    typed = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, value double, line_no long, obs_id long")
    last = obs.yoy_table(typed, 2019, 2020, measure).where("year = 2020").first()
    assert (last["value"], last["diff"]) == (value, diff)

"""Streaming jobs: results equal the batch jobs across stops, restarts and re-executed batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from tidemark.sources.observations import parse_observations
from tidemark.streaming import observations_ingest as OI

QDDL = "ticker string, source string, trade_date date, open double, high double, low double, close double, adj_close double, volume long, ingested_at timestamp_ntz"
ODDL = "obs_id long, series_id string, obs_time string, value string, source_file string, line_no long, received_at timestamp_ntz"


def land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def quotes_batches(spark):
    t0 = dt.datetime(2021, 1, 1)
    d0 = dt.date(2020, 12, 31)
    first = [("ABC", "primary", d0, 1.0, 1.0, 1.0, 10.0, 10.0, 5, t0), ("abc", "mirror", d0, 1.0, 1.0, 1.0, 9.0, 9.0, 5, t0)]
    second = [("ABC", "primary", d0, 1.0, 1.0, 1.0, 10.0, 10.0, 5, t0),  # landed again unchanged
              ("ABC", "primary", d0, 1.0, 1.0, 1.0, 11.0, 11.0, 5, t0 + dt.timedelta(days=3))]  # restated
    return spark.createDataFrame(first, QDDL), spark.createDataFrame(second, QDDL)


def readings(spark):
    t0 = dt.datetime(2022, 1, 1, 12)
    rows = [
        (1, "s", "2022-01-01 10:00:00", "10", "f", 2, t0),
        (2, "s", "2022-01-01 11:00:00", "20", "f", 3, t0),
        (3, "s", "bad", "5", "f", 4, t0),
    ]
    late = [
        (1, "s", "2022-01-01 10:00:00", "10", "f", 2, t0 + dt.timedelta(days=5)),  # delivered again days later
        (4, "s", "2022-01-01 09:00:00", "30", "f", 5, t0 + dt.timedelta(days=60)),  # a reading months late
        (5, "s", "2022-01-02", "1,5", "f", 6, t0 + dt.timedelta(days=61)),
    ]
    return spark.createDataFrame(rows, ODDL), spark.createDataFrame(late, ODDL)


def test_observation_ingest_and_daily_means_streams(spark):
    run = tempfile.mkdtemp(prefix="ostream-")
    landing = os.path.join(run, "landing")
    early, late = readings(spark)
    land(early, landing, "f1")
    dirs = {x: os.path.join(run, x) for x in ("typed", "quarantine", "ck1", "seen", "daily", "ck2")}
    OI.run_observations_ingest(spark, landing, dirs["typed"], dirs["quarantine"], dirs["ck1"])
    OI.run_daily_means(spark, landing, dirs["seen"], dirs["daily"], dirs["ck2"])
    land(late, landing, "f2")
    OI.run_observations_ingest(spark, landing, dirs["typed"], dirs["quarantine"], dirs["ck1"])
    OI.run_daily_means(spark, landing, dirs["seen"], dirs["daily"], dirs["ck2"])
    typed = sorted(tuple(r) for r in OI.typed_table(spark, dirs["typed"]).collect())
    batch = sorted(tuple(r) for r in parse_observations(early.unionByName(late)).collect())
    assert typed == batch and [r[0] for r in typed] == [1, 2, 4]
    assert sorted((r.obs_id, r.reason) for r in OI.quarantine_table(spark, dirs["quarantine"]).collect()) == [(3, "bad_time"), (5, "bad_value")]
    daily = [(r.ds, r.n, r.mean) for r in OI.daily_means_table(spark, dirs["daily"]).collect()]
    assert daily == [(dt.date(2022, 1, 1), 3, 20.0)]

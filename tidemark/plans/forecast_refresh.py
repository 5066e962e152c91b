"""A stored table of forecasts that each run brings up to date by refitting only the series with new readings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import features as FE
from tidemark.operators import forecast as FC
from tidemark.operators import models as M
from tidemark.operators import series as S
from tidemark.operators import splits as SP
from tidemark.operators.trees import GBT_DEFAULT
from tidemark.plans.observations import HORIZON, KEYS, eligibility, parse_observations
from tidemark.plans.series_models import PRESET, training_rows
from tidemark.session import new_run_dir
from tidemark.sources.merging import only_writer, read_partitioned, replace_partitions
from tidemark.sources.sinks import write_parquet

FORECASTS = "series_id string, ds date, step int, forecast double, fitted_at timestamp_ntz"
RUNS = "ran_at timestamp_ntz"


def current_forecasts(spark: SparkSession, table: str) -> DataFrame:
    """The latest forecast of every series: series_id, ds, step, forecast, fitted_at."""
    rows = read_partitioned(spark, table + "/forecasts", FORECASTS, "run")
    latest = F.max("fitted_at").over(Window.partitionBy(*KEYS))
    return rows.withColumn("latest", latest).where("fitted_at = latest").drop("latest", "run")


def refresh_forecasts(readings: DataFrame, table: str, at: dt.datetime) -> None:
    """Forecast the series with readings that arrived since the run before ``at``; all series in the first run.

    ``readings`` are typed ones with the arrival time of their first delivery, so what is delivered again
    refits nothing. A run writes its own partition of the folder ``table``; run again, it replaces it by the same.
    """
    spark, run = readings.sparkSession, f"{at:%Y%m%dT%H%M%S}"
    with only_writer(spark, table, owner=f"{table} at {run}"):
        before = read_partitioned(spark, table + "/runs", RUNS, "run").where(F.col("ran_at") < F.lit(at).cast("timestamp_ntz")).agg(F.max("ran_at")).first()[0]
        known = readings.where(F.col("received_at") < F.lit(at).cast("timestamp_ntz"))
        if before is not None:
            fresh = known.where(F.col("received_at") >= F.lit(before).cast("timestamp_ntz")).select(*KEYS).distinct()
            known = known.join(fresh, KEYS, "left_semi")
        folder = new_run_dir(spark, "forecast_refresh")
        series = spark.read.parquet(write_parquet(S.resample_daily_mean_filled(known, KEYS), folder + "/series"))
        eligible = eligibility(SP.tail_holdout(series, KEYS, HORIZON)).where("eligible")
        series = series.join(eligible, KEYS, "left_semi")
        models = M.fit_tree_models(training_rows(series, KEYS), KEYS, FE.PRESETS[PRESET].columns, GBT_DEFAULT)
        models = models.withColumn("ran_at", F.lit(at).cast("timestamp_ntz"))
        models = spark.read.parquet(write_parquet(models, folder + "/models"))
        state = FC.history_state(series, KEYS, FE.PRESETS[PRESET].history_needed)
        forecast = M.forecast_with_models(state, models, KEYS, PRESET, HORIZON)
        forecast = forecast.select(*KEYS, "ds", "step", "forecast", F.lit(at).cast("timestamp_ntz").alias("fitted_at"), F.lit(run).alias("run"))
        replace_partitions(forecast, table + "/forecasts", "run")
        # noted last: a run that fails on the way is made up for by the next one
        replace_partitions(spark.createDataFrame([(at, run)], RUNS + ", run string"), table + "/runs", "run")


def nightly_forecast_refresh(
    spark: SparkSession, tables_dir: str,
    times: Sequence[dt.datetime] = (dt.datetime(2025, 7, 1), dt.datetime(2025, 10, 1), dt.datetime(2026, 1, 1)),
) -> DataFrame:
    """The forecast table after a refresh at each of ``times``."""
    table = new_run_dir(spark, "nightly_forecast_refresh")
    readings = parse_observations(spark, tables_dir)
    for at in times:
        refresh_forecasts(readings, table, at)
    return current_forecasts(spark, table)

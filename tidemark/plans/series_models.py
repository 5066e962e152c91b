"""Model jobs over observed series: holdout scoring of per-series tree models against a
last-value forecast, and the batch analysis that checks, scores, refits, forecasts and
summarises every series."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import evaluate as E
from tidemark.operators import features as FE
from tidemark.operators import forecast as FC
from tidemark.operators import models as M
from tidemark.operators import series as S
from tidemark.operators import splits as SP
from tidemark.operators.trees import GBT_DEFAULT
from tidemark.plans.observations import HORIZON, KEYS, eligibility, filled_daily_series
from tidemark.session import new_run_dir
from tidemark.sources.sinks import write_json, write_parquet

PRESET = "minimal"


def training_rows(series: DataFrame, keys: list[str]) -> DataFrame:
    """Days of each series that have a value and all features."""
    cols = FE.PRESETS[PRESET].columns
    feats = FE.add_features(series.select(*keys, "ds", "y"), keys, PRESET)
    return FE.complete_rows(feats, ["y", *cols]).select(*keys, "ds", "y", *cols)


def days_before_tail(series: DataFrame, hold: DataFrame, keys: list[str]) -> DataFrame:
    """The days of ``series`` up to ``train_end`` in ``hold``; series without a row there are left out."""
    return series.join(hold.select(*keys, "train_end"), keys).where(F.col("ds") <= F.col("train_end")).drop("train_end")


def holdout_forecasts(
    spark: SparkSession, series: DataFrame, hold: DataFrame, keys: list[str], run: str, skip_failures: bool = False
) -> DataFrame:
    """Fit trees on the days before each tail in ``hold`` and forecast its k days.

    Rows: keys, ds, step, forecast, the actual y, and last_value, the last y before the tail.
    """
    train = days_before_tail(series, hold, keys)
    models = M.fit_tree_models(training_rows(train, keys), keys, FE.PRESETS[PRESET].columns, GBT_DEFAULT, skip_failures=skip_failures)
    models = spark.read.parquet(write_parquet(models, run + "/holdout_models"))
    state = FC.history_state(train, keys, FE.PRESETS[PRESET].history_needed).join(hold.select(*keys, "k"), keys)
    fc = M.forecast_with_models(state, models, keys, PRESET, "k")
    last = state.select(*keys, F.element_at("history", -1).alias("last_value"))
    return fc.join(series.select(*keys, "ds", "y"), [*keys, "ds"]).join(last, keys)


def errors_beside_last_value(pairs: DataFrame, hold: DataFrame, keys: list[str]) -> DataFrame:
    """MAE and RMSE of ``holdout_forecasts`` rows next to those of the last value."""
    e_m = F.col("y") - F.col("forecast")
    e_n = F.col("y") - F.col("last_value")
    scores = pairs.groupBy(*keys).agg(
        F.avg(F.abs(e_m)).alias("model_mae"), F.avg(F.abs(e_n)).alias("naive_mae"),
        F.sqrt(F.avg(e_m * e_m)).alias("model_rmse"), F.sqrt(F.avg(e_n * e_n)).alias("naive_rmse"),
    )
    return hold.select(*keys, "k").join(scores, keys)


def forecast_vs_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout MAE and RMSE of the tree model next to a last-value forecast on the same days."""
    run = new_run_dir(spark, "forecast_vs_naive")
    series = spark.read.parquet(write_parquet(filled_daily_series(spark, tables_dir), run + "/series"))
    hold = SP.tail_holdout(series, KEYS, HORIZON)
    hold = hold.join(eligibility(hold).where("eligible").select(*KEYS), KEYS, "left_semi")
    return errors_beside_last_value(holdout_forecasts(spark, series, hold, KEYS, run), hold, KEYS)


def analyze_series_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every series: eligibility, holdout scores, a refit on all days, a 30-day forecast and a summary.

    Writes the models (with name, series and training time) and one JSON summary per series
    holding its forecast records and its last 500 days.
    """
    run = new_run_dir(spark, "analyze_series_batch")
    series = spark.read.parquet(write_parquet(filled_daily_series(spark, tables_dir), run + "/series"))
    hold = SP.tail_holdout(series, KEYS, HORIZON)
    hold = hold.join(eligibility(hold), KEYS)
    fc = holdout_forecasts(spark, series, hold.where("eligible"), KEYS, run)
    err = F.col("y") - F.col("forecast")
    scores = fc.groupBy(*KEYS).agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
    kept = hold.where("eligible").select(*KEYS)
    full = series.join(kept, KEYS, "left_semi")
    models = M.fit_tree_models(training_rows(full, KEYS), KEYS, FE.PRESETS[PRESET].columns, GBT_DEFAULT)
    models = models.withColumn("source", F.lit(os.path.join(tables_dir, "observations.parquet")))
    models = spark.read.parquet(write_parquet(models, run + "/models"))
    state = FC.history_state(full, KEYS, FE.PRESETS[PRESET].history_needed)
    future = M.forecast_with_models(state, models, KEYS, PRESET, HORIZON)
    future = spark.read.parquet(write_parquet(future, run + "/forecast"))
    fmean = future.groupBy(*KEYS).agg(F.avg("forecast").alias("forecast_mean"))
    names = models.groupBy(*KEYS).agg(F.first("model_name").alias("model_name"))
    recent = E.recent_mean(series, KEYS, 30)
    summary = (
        hold.select(*KEYS, F.col("n_points"), F.col("reason"))
        .join(recent, KEYS, "left")
        .join(scores, KEYS, "left")
        .join(fmean, KEYS, "left")
        .join(names, KEYS, "left")
        .select(
            *KEYS, "n_points", F.col("reason").isNotNull().alias("skipped"), "reason", "mae", "rmse",
            "recent_mean", "forecast_mean",
            E.trend_label(F.col("recent_mean"), F.col("forecast_mean")).alias("trend"), "model_name",
        )
    )
    summary = spark.read.parquet(write_parquet(summary, run + "/summary"))
    records = future.groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct("ds", "forecast"))).alias("forecast_records"))
    tail = S.series_tail(series, KEYS, 500).groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("last_days"))
    write_json(summary.join(records, KEYS, "left").join(tail, KEYS, "left"), run + "/summaries")
    return summary

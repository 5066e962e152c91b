"""Jobs over the raw ``observations`` readings: typing, daily series, features, fixed-model
forecasts and their scores, and exploratory statistics.

Each job re-derives its inputs lazily from the raw table, so Catalyst sees the whole plan from
the Parquet scan (with pruned columns) to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import evaluate as E
from tidemark.operators import explore as X
from tidemark.operators import features as FE
from tidemark.operators import forecast as FC
from tidemark.operators import series as S
from tidemark.operators import splits as SP
from tidemark.operators import yoy as Y
from tidemark.sources import observations as OBS
from tidemark.session import cut_lineage, new_run_dir
from tidemark.sources.sinks import write_csv, write_parquet
from tidemark.sources.tables import read_table

KEYS = ["series_id"]
HORIZON = 30
MIN_POINTS = 30
MIN_TRAIN_ROWS = 8

# The fixed predictor used to check recursion and scoring end to end.
FIXED_PREDICTOR = FC.LinearPredictor({"lag_1": 0.5, "lag_7": 0.3, "roll_7": 0.2}, preset="minimal")


def raw_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw readings table."""
    return read_table(spark, tables_dir, "observations")


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings, one per reading id, with both time and value parsed strictly."""
    return OBS.parse_observations(raw_observations(spark, tables_dir))


def observation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that cannot be used, with the reason."""
    return OBS.observation_quarantine(raw_observations(spark, tables_dir))


def value_parse_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict and prefix readings of every distinct raw value text."""
    return OBS.value_parse_modes(raw_observations(spark, tables_dir))


def daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reading per series and calendar day on a gap-free grid."""
    return S.daily_means(parse_observations(spark, tables_dir), KEYS)


def filled_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical forward-filled daily series of every observed series."""
    return S.filled_daily_series(daily_means(spark, tables_dir), KEYS)


def series_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of every series by hour, week, month and quarter, on grids without gaps."""
    return S.calendar_series(parse_observations(spark, tables_dir), KEYS, tiebreak=["line_no", "obs_id"])


def observation_features_minimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete training rows with lag 1, lag 7 and the mean of the previous 7 days."""
    feats = FE.add_features(filled_daily_series(spark, tables_dir).drop("filled"), KEYS, "minimal")
    cols = FE.PRESETS["minimal"].columns
    return FE.complete_rows(feats, ["y", *cols]).select(*KEYS, "ds", "y", *cols)


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of days without readings, before filling."""
    return S.missing_days(daily_means(spark, tables_dir), KEYS)


def series_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 500 days of each filled series."""
    return S.series_tail(filled_daily_series(spark, tables_dir), KEYS, 500)


def tail_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series the held-out tail of k = min(30, max(1, n // 10)) days."""
    return SP.tail_holdout(filled_daily_series(spark, tables_dir), KEYS, HORIZON)


def eligibility(holdout: DataFrame) -> DataFrame:
    """Whether each series can be modelled: enough days, and enough complete rows before the tail."""
    train_rows = F.greatest(F.lit(0), F.col("n") - F.col("k") - 7)
    reason = F.when(F.col("n") < MIN_POINTS, "too_few_points").when(train_rows < MIN_TRAIN_ROWS, "insufficient_features")
    return holdout.select(
        *KEYS,
        F.col("n").alias("n_points"),
        train_rows.cast("long").alias("train_rows"),
        reason.isNull().alias("eligible"),
        reason.alias("reason"),
    )


def eligible_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each series has enough days, and enough complete feature rows before its holdout, to be modelled."""
    return eligibility(tail_holdout_split(spark, tables_dir))


def naive_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(actual, forecast) pairs of the seven-days-earlier forecast on observed daily means."""
    return E.seasonal_naive_pairs(daily_means(spark, tables_dir), KEYS, 7)


def naive_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of the value seven days earlier against actual daily means."""
    return E.forecast_metrics(naive_pairs(spark, tables_dir), KEYS)


def forecast_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean error and correlation of the seasonal-naive forecast."""
    return E.forecast_bias(naive_pairs(spark, tables_dir), KEYS)


def mae_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of per-series seasonal-naive MAE in 10 equal-width bins."""
    return E.equal_width_histogram(naive_forecast_metrics(spark, tables_dir), "mae", 10)


def recursive_forecast_fixed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day recursive forecast of every series with the fixed predictor, in both alignments."""
    series = filled_daily_series(spark, tables_dir)
    state = FC.history_state(series, KEYS, FIXED_PREDICTOR.history_needed)
    return FC.recursive_forecast(state, KEYS, FIXED_PREDICTOR, HORIZON, ("next_step", "last_row"))


def holdout_fixed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursive forecast of the held-out tail, scored by MAE and RMSE, of each series with 8 complete rows before it."""
    series = cut_lineage(filled_daily_series(spark, tables_dir))
    hold = SP.tail_holdout(series, KEYS, HORIZON)
    ok = eligibility(hold).where(F.col("train_rows") >= MIN_TRAIN_ROWS).select(*KEYS)
    hold = hold.join(ok, KEYS, "left_semi")
    train = series.join(hold.select(*KEYS, "train_end"), KEYS).where(F.col("ds") <= F.col("train_end"))
    state = FC.history_state(train, KEYS, FIXED_PREDICTOR.history_needed).join(hold.select(*KEYS, "k"), KEYS)
    fc = FC.recursive_forecast(state, KEYS, FIXED_PREDICTOR, F.col("k"), ("next_step",))
    pairs = fc.join(series.select(*KEYS, "ds", "y"), [*KEYS, "ds"])
    err = F.col("y") - F.col("next_step")
    scores = pairs.groupBy(*KEYS).agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
    return hold.select(*KEYS, "k").join(scores, KEYS)


def series_summary_fixed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point count, recent mean, fixed-model forecast mean, trend label and a sentence per series."""
    series = cut_lineage(filled_daily_series(spark, tables_dir))
    sizes = series.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_points"))
    recent = E.recent_mean(series, KEYS, 30)
    state = FC.history_state(series, KEYS, FIXED_PREDICTOR.history_needed)
    fc = FC.recursive_forecast(state, KEYS, FIXED_PREDICTOR, HORIZON, ("next_step",))
    fmean = fc.groupBy(*KEYS).agg(F.avg("next_step").alias("forecast_mean"))
    out = sizes.join(recent, KEYS).join(fmean, KEYS)
    trend = E.trend_label(F.col("recent_mean"), F.col("forecast_mean"))
    return out.select(
        *KEYS,
        "n_points",
        "recent_mean",
        "forecast_mean",
        trend.alias("trend"),
        E.trend_sentence(F.col("n_points"), F.col("recent_mean"), F.col("forecast_mean"), trend).alias("explanation"),
    )


def backtest_fixed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling-origin backtest with the last-value predictor: one-step MAE per fold."""
    series = filled_daily_series(spark, tables_dir)
    w = Window.partitionBy(*KEYS).orderBy("ds")
    rows = series.select(*KEYS, "ds", "y", F.lag("y", 1).over(w).alias("lag_1"), F.row_number().over(w).alias("__day"))
    rows = rows.where(F.col("__day") >= 31).withColumn("__pos", F.col("__day") - 31)
    rows = rows.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*KEYS)))
    tests = SP.assign_test_folds(rows, KEYS, "__n", "__pos", 1000, 30, 90)
    return tests.groupBy(*KEYS, "fold_end").agg(
        F.min("ds").alias("cutoff_date"), F.avg(F.abs(F.col("y") - F.col("lag_1"))).alias("mae")
    )


def autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation of each filled daily series at lags 1 to 30."""
    return X.autocorrelation(filled_daily_series(spark, tables_dir), KEYS, 30)


def seasonal_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred weekly trend, seasonal term and residual of each filled daily series."""
    return X.seasonal_decompose(filled_daily_series(spark, tables_dir), KEYS, 7)


def scaled_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scaled windows of the previous 30 days per day, scaled on the training part only."""
    return X.scaled_windows(filled_daily_series(spark, tables_dir), KEYS, 30, 0.8)


def yearly_aggregate(spark: SparkSession, tables_dir: str, from_year: int = 2019, to_year: int = 2024) -> DataFrame:
    """Per series and year: count, average, sum and last reading; empty years included."""
    return Y.yearly_aggregate(parse_observations(spark, tables_dir), KEYS, from_year, to_year)


def yearly_month_day_range(
    spark: SparkSession, tables_dir: str, start: str = "02-01", end: str = "02-29",
    from_year: int = 2019, to_year: int = 2024,
) -> DataFrame:
    """Yearly aggregates over an inclusive month-day span of each year."""
    return Y.yearly_aggregate(parse_observations(spark, tables_dir), KEYS, from_year, to_year, span=(start, end))


def yearly_custom_dates(
    spark: SparkSession, tables_dir: str, start_date: str | None = "2023-03-15", end_date: str | None = "2023-06-30",
    from_year: int = 2019, to_year: int = 2024,
) -> DataFrame:
    """Yearly aggregates over the month-day span of two dates (years ignored); whole years if either is missing."""
    span = None if not start_date or not end_date else (start_date[5:10], end_date[5:10])
    return Y.yearly_aggregate(parse_observations(spark, tables_dir), KEYS, from_year, to_year, span=span)


def yoy_table(typed: DataFrame, from_year: int = 2019, to_year: int = 2024, measure: str = "avg") -> DataFrame:
    """Yearly value, count, change and display text per series over a year range.

    ``measure`` names the yearly value: ``avg``, ``sum`` or ``last`` reading.
    """
    if measure not in ("avg", "sum", "last"):
        raise ValueError(f"unknown yearly measure {measure!r}: use avg, sum or last")
    yearly = Y.yearly_aggregate(typed, KEYS, from_year, to_year)
    changed = Y.yoy_change(yearly.select(*KEYS, "year", F.col(measure).alias("value"), "count"), KEYS)
    return Y.yoy_text(changed).select(
        *KEYS, "year", "value", "count", "diff", "pct", "value_text", "diff_text", "pct_text"
    )


def yoy_report(spark: SparkSession, tables_dir: str, from_year: int = 2019, to_year: int = 2024, measure: str = "avg") -> DataFrame:
    """Year-over-year table per series with formatted text; also written as a CSV export in year order."""
    run = new_run_dir(spark, "yoy_report")
    table = yoy_table(parse_observations(spark, tables_dir), from_year, to_year, measure)
    report = spark.read.parquet(write_parquet(table, run + "/report"))
    write_csv(Y.export_table(report.repartition(*KEYS).sortWithinPartitions(*KEYS, "year"), KEYS), run + "/csv")
    return report

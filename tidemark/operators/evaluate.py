"""Forecast quality: pairing actuals with forecasts and error metrics per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAPE_EPS = 1e-9


def metric_aggs(actual: str = "actual", forecast: str = "forecast") -> list:
    """MAE, RMSE and MAPE = 100 * mean(|(a - p) / (a + 1e-9)|) as aggregate expressions."""
    err = F.col(actual) - F.col(forecast)
    return [
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.abs(err / (F.col(actual) + F.lit(MAPE_EPS)))) * 100).alias("mape"),
    ]


def forecast_metrics(pairs: DataFrame, keys: Sequence[str], actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    """Per key metrics over rows where both sides are present."""
    both = pairs.where(F.col(actual).isNotNull() & F.col(forecast).isNotNull())
    return both.groupBy(*keys).agg(*metric_aggs(actual, forecast))


def seasonal_naive_pairs(means: DataFrame, keys: Sequence[str], season: int = 7, value: str = "mean") -> DataFrame:
    """(actual, forecast) per day, the forecast being the value ``season`` grid days earlier.

    ``means`` must be a gap-free daily grid, so ``season`` rows back is ``season`` days back.
    """
    w = Window.partitionBy(*keys).orderBy("ds")
    return (
        means.select(*keys, "ds", F.col(value).alias("actual"), F.lag(value, season).over(w).alias("forecast"))
        .where(F.col("actual").isNotNull() & F.col("forecast").isNotNull())
    )


def forecast_bias(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean error (forecast - actual) and Pearson correlation; correlation null when undefined.

    ``F.corr`` would end the job with a division by zero as soon as one key has a constant side.
    """
    spread = F.stddev_pop("actual") * F.stddev_pop("forecast")
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.col("forecast") - F.col("actual")).alias("mean_error"),
        F.when(
            (F.count(F.lit(1)) >= 2)
            & (F.min("actual") < F.max("actual"))
            & (F.min("forecast") < F.max("forecast")),
            F.try_divide(F.covar_pop("actual", "forecast"), spread),
        ).alias("corr"),
    )


def equal_width_histogram(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins between its smallest and largest value.

    The largest value falls in the last bin; if all values are equal every value is in bin 1.
    The bounds are one global aggregate (two numbers), fetched and used as literals.
    """
    spark = values.sparkSession
    bounds = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n long")
    lo, width = float(bounds["lo"]), (float(bounds["hi"]) - float(bounds["lo"])) / bins
    b = F.greatest(F.lit(1), F.least(F.lit(bins), F.floor((F.col(column) - F.lit(lo)) / F.lit(width)) + 1)) if width > 0 else F.lit(1)
    counts = values.where(F.col(column).isNotNull()).groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    ).orderBy("bin")


def trend_label(recent: F.Column, forecast: F.Column) -> F.Column:
    """'increase' if forecast > 1.02 * recent, 'decrease' if < 0.98 * recent, else 'similar'.

    The band multiplies the recent mean, so with a negative recent mean an unchanged forecast
    reads as an increase.
    """
    return (
        F.when(forecast.isNull() | recent.isNull(), None)
        .when(forecast > recent * 1.02, "increase")
        .when(forecast < recent * 0.98, "decrease")
        .otherwise("similar")
    )


def trend_sentence(n_points: F.Column, recent: F.Column, forecast: F.Column, trend: F.Column) -> F.Column:
    """One sentence describing the series size and expected direction; missing parts are left out."""
    direction = (
        F.when(trend == "increase", "is expected to rise")
        .when(trend == "decrease", "is expected to fall")
        .otherwise("is expected to stay about level")
    )
    return F.concat_ws(
        " ",
        F.format_string("Based on %d daily points, the series", n_points),
        direction,
        F.when(recent.isNotNull() & forecast.isNotNull(),
               F.format_string("(recent mean %.3f, forecast mean %.3f).", recent, forecast)).otherwise(F.lit(".")),
    )


def error_sentence(mae: F.Column, rmse: F.Column) -> F.Column:
    """One sentence giving a forecast's errors on held-out days."""
    return F.format_string("On held-out days its forecast was off by %.3f on average (RMSE %.3f).", mae, rmse)


def recent_mean(series: DataFrame, keys: Sequence[str], last: int = 30, value: str = "y") -> DataFrame:
    """Mean of the last ``min(last, n)`` values of each series."""
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    return (
        series.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= last)
        .groupBy(*keys)
        .agg(F.avg(value).alias("recent_mean"))
    )

"""Exploratory statistics of daily series: autocorrelation, classical decomposition, return
distributions and scaled sliding windows for sequence models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def autocorrelation(series: DataFrame, keys: Sequence[str], max_lag: int = 30, value: str = "y") -> DataFrame:
    """acf(k) = sum_t (y_t - m)(y_{t-k} - m) / sum_t (y_t - m)^2 for k = 1..max_lag, k < n.

    Uses the whole series' mean and sum of squares; null when that sum is 0. One window pass
    builds every lag, one aggregation sums them.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    ordered = whole.orderBy("ds")
    centred = series.select(*keys, "ds", (F.col(value) - F.avg(value).over(whole)).alias("__d"))
    lagged = centred.select(
        *keys, "__d", *[F.lag("__d", k).over(ordered).alias(f"__l{k}") for k in range(1, max_lag + 1)]
    )
    sums = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        # equal values can differ from their rounded mean
        F.when(F.min("__d") == F.max("__d"), 0.0).otherwise(F.sum(F.col("__d") * F.col("__d"))).alias("__ss"),
        F.array(*[F.sum(F.col("__d") * F.col(f"__l{k}")) for k in range(1, max_lag + 1)]).alias("__num"),
    )
    return (
        sums.select(*keys, "__n", "__ss", F.posexplode("__num").alias("__i", "__s"))
        .where(F.col("__i") + 1 < F.col("__n"))
        .select(
            *keys,
            (F.col("__i") + 1).cast("int").alias("lag"),
            F.when(F.col("__ss") != 0, F.col("__s") / F.col("__ss")).alias("acf"),
        )
    )


def seasonal_decompose(series: DataFrame, keys: Sequence[str], period: int = 7, value: str = "y") -> DataFrame:
    """Additive split y = trend + seasonal + residual.

    trend: centred moving average over ``period`` days (for an even period, ``period + 1`` days
    with half weight at both ends), null where the window is incomplete. seasonal: per position
    (day number mod period) the mean detrended value, centred to sum to zero.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("ds")
    y = F.col(value)
    half = period // 2
    frame = w.rowsBetween(-half, half)
    if period % 2:
        trend = F.when(F.count(y).over(frame) == period, F.avg(y).over(frame))
    else:
        full = F.sum(y).over(frame)
        ends = F.lag(y, half).over(w) + F.lead(y, half).over(w)
        trend = F.when(F.count(y).over(frame) == period + 1, (full - ends / 2) / period)
    base = series.select(
        *keys,
        "ds",
        y.alias("y"),
        trend.alias("trend"),
        ((F.row_number().over(w) - 1) % period).cast("int").alias("__pos"),
    )
    # Position means and their centring come from windows over the key (and key, position),
    # both satisfied by the key partitioning of the trend window: no join back, no rescan.
    detr = F.col("y") - F.col("trend")
    by_pos = Window.partitionBy(*keys, "__pos")
    whole = Window.partitionBy(*keys)
    pm = F.avg(detr).over(by_pos)
    with_pm = base.select("*", pm.alias("__pm"), F.count(detr).over(by_pos).alias("__npos"))
    share = F.when(detr.isNotNull(), F.col("__pm") / F.col("__npos"))
    npos = F.size(F.collect_set(F.when(detr.isNotNull(), F.col("__pos"))).over(whole))
    centred = with_pm.select("*", (F.sum(share).over(whole) / npos).alias("__centre"))
    seasonal = F.col("__pm") - F.col("__centre")
    return centred.select(
        *keys,
        "ds",
        "y",
        "trend",
        seasonal.alias("seasonal"),
        F.when(F.col("trend").isNotNull(), F.col("y") - F.col("trend") - seasonal).alias("residual"),
    )


def return_distribution(
    series: DataFrame,
    keys: Sequence[str],
    value: str = "y",
    bins: int = 20,
    lo: float = -0.1,
    width: float = 0.01,
) -> DataFrame:
    """Moments and a fixed-bin histogram of day-to-day returns y / y_prev - 1.

    Moments: n, mean, sample std, skew = m3 / m2^1.5 and excess kurtosis m4 / m2^2 - 3 with
    central moments of divisor n. Returns below the first bin count in bin 1, those at or above
    the last bin's upper edge in the last bin.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("ds")
    prev = F.lag(value, 1).over(w)
    rets = series.select(
        *keys, F.when(prev.isNotNull() & (prev != 0) & F.col(value).isNotNull(), F.col(value) / prev - 1).alias("r")
    ).where(F.col("r").isNotNull())
    moments = rets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("r").alias("mean"),
        F.stddev_samp("r").alias("std"),
        F.skewness("r").alias("skew"),
        F.kurtosis("r").alias("kurt"),
    )
    b = F.least(F.lit(bins), F.greatest(F.lit(1), F.floor((F.col("r") - lo) / width) + 1)).cast("int")
    counts = rets.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("n_bin"))
    spine = moments.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return spine.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "n",
        "mean",
        "std",
        "skew",
        "kurt",
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * width).alias("lo"),
        (F.lit(lo) + F.col("bin") * width).alias("hi"),
        F.coalesce("n_bin", F.lit(0)).cast("long").alias("n_bin"),
    )


def scaled_windows(
    series: DataFrame, keys: Sequence[str], window: int = 30, train_share: float = 0.8, value: str = "y"
) -> DataFrame:
    """Min-max scaled sliding windows of the previous ``window`` days, for sequence models.

    The scale comes from the first ``floor(train_share * n)`` days only, so no information
    from the test part leaks into training inputs.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    w = whole.orderBy("ds")
    pos = F.row_number().over(w)
    numbered = series.select(*keys, "ds", F.col(value).alias("__y"), pos.alias("__pos"), F.count(F.lit(1)).over(whole).alias("__n"))
    in_train = F.col("__pos") <= F.floor(F.col("__n") * F.lit(train_share))
    ranged = numbered.select(
        "*",
        F.min(F.when(in_train, F.col("__y"))).over(whole).alias("__lo"),
        F.max(F.when(in_train, F.col("__y"))).over(whole).alias("__hi"),
    )
    scaled = ranged.withColumn(
        "__x",
        F.when(F.col("__hi") == F.col("__lo"), F.lit(0.0)).otherwise(
            (F.col("__y") - F.col("__lo")) / (F.col("__hi") - F.col("__lo"))
        ),
    )
    with_win = scaled.withColumn("window", F.collect_list("__x").over(w.rowsBetween(-window, -1)))
    return with_win.where(F.col("__pos") > window).select(
        *keys,
        "ds",
        "window",
        F.col("__x").alias("target"),
        F.when(in_train, "train").otherwise("test").alias("part"),
    )

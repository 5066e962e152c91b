"""Regularisation of dated values into gap-free daily series.

Raw rows are only ever reduced by a partial (map-side) aggregation per key and day, so a key
holding a large share of the rows is pre-aggregated before any shuffle. Everything after that
works on one row per key and calendar day, which stays small (about 3,650 rows per key and
decade) however many raw rows fed it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def expand_gaps(
    per_day: DataFrame, keys: Sequence[str], carry: Sequence[str], zero: Sequence[str] = (), day: str = "ds"
) -> DataFrame:
    """Complete a table of observed days (at most one row per key and day) to a gap-free grid.

    Each observed day emits itself and the empty days up to the next observed day of its key
    (found with ``lead``), so no separate grid is joined back and the input is read once. On
    empty days the ``carry`` columns are null and the ``zero`` columns 0. The result keeps the
    partitioning by key, so a following window over the same key needs no further shuffle.
    """
    keys = list(keys)
    nxt = F.lead(day, 1).over(Window.partitionBy(*keys).orderBy(day))
    gaps = F.coalesce(F.datediff(nxt, F.col(day)) - 1, F.lit(0))
    expanded = per_day.withColumn("__gaps", gaps).select("*", F.explode(F.sequence(F.lit(0), F.col("__gaps"))).alias("__gap"))
    real = F.col("__gap") == 0
    return expanded.select(
        *keys,
        F.date_add(F.col(day), F.col("__gap")).alias(day),
        *[F.when(real, F.col(c)).alias(c) for c in carry],
        *[F.when(real, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c) for c in zero],
    )


def daily_means(
    rows: DataFrame,
    keys: Sequence[str],
    time: str = "ts",
    value: str = "value",
) -> DataFrame:
    """Mean value per key and calendar day on a gap-free daily grid.

    Columns: keys, ``ds``, ``n`` (rows that day, 0 on empty days) and ``mean`` (null on empty
    days). Raw rows are reduced by a partial aggregation per key and day before any shuffle.
    """
    keys = list(keys)
    per_day = rows.groupBy(*keys, F.to_date(time).alias("ds")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean")
    )
    return expand_gaps(per_day, keys, carry=["mean"], zero=["n"]).select(*keys, "ds", "n", "mean")


def on_grid(daily: DataFrame, keys: Sequence[str], step: int | str = 1) -> DataFrame:
    """The days of a calendar-day table that a coarser grid keeps.

    ``step`` is a number of days, counted from each key's first day, or 'business' for Monday to Friday.
    """
    if step == "business":
        return daily.where(F.weekday("ds") < 5)
    if not isinstance(step, int) or step < 1:
        raise ValueError(f"grid step must be 'business' or a positive number of days, not {step!r}")
    first = F.min("ds").over(Window.partitionBy(*keys))
    return daily.withColumn("__day", F.datediff("ds", first)).where(F.col("__day") % step == 0).drop("__day")


@dataclass(frozen=True)
class CalendarStep:
    """Periods of the calendar: the ``unit`` they start with, their length, and whether their last day names them."""

    unit: str
    months: int = 0
    days: int = 0
    hours: int = 0
    named_by_end: bool = True


#: Steps other than a number of days. Others can be given to ``calendar_series``.
CALENDAR_STEPS = {
    "hour": CalendarStep("hour", hours=1, named_by_end=False),
    "week": CalendarStep("week", days=7),
    "month_end": CalendarStep("month", months=1),
    "quarter_end": CalendarStep("quarter", months=3),
}


def _period_start(time: Column, unit: str) -> Column:
    """Start of the hour, day, week (Monday), month, quarter or year that ``time`` lies in, without any time zone."""
    day = F.to_date(time) if unit in ("hour", "day") else F.trunc(F.to_date(time), unit)
    hours = F.make_dt_interval(F.lit(0), F.hour(time)) if unit == "hour" else F.make_dt_interval(F.lit(0))
    return day.cast("timestamp_ntz") + hours


def calendar_series(
    rows: DataFrame,
    keys: Sequence[str],
    steps: Mapping[str, CalendarStep] = CALENDAR_STEPS,
    time: str = "ts",
    value: str = "value",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Readings summed up by calendar period, for every step of ``steps`` at once.

    Columns: keys, ``frequency`` (the step's name), ``ts`` (the period's start, or its last day), ``n``
    readings, their ``mean``, ``y`` (the mean carried forward) and ``last`` (value of the latest reading
    so far; of readings at one time the greatest by ``tiebreak``). Each key has all periods from its
    first to its last reading. Readings are reduced to one row per key and period before any shuffle.
    """
    keys = [*keys, "frequency"]
    periods = F.array(*[F.struct(F.lit(name).alias("frequency"), _period_start(F.col(time), step.unit).alias("start")) for name, step in steps.items()])
    placed = rows.select(*keys[:-1], F.struct(time, *tiebreak).alias("at"), F.col(value).alias("v"), F.explode(periods).alias("period"))
    found = placed.groupBy(*keys[:-1], "period.frequency", "period.start").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.max_by("v", "at").alias("last")
    )
    length, to_name = F.make_interval(), F.make_interval()
    for name, step in steps.items():
        months, days, hours = F.lit(step.months), F.lit(step.days), F.lit(step.hours)
        length = F.when(F.col("frequency") == name, F.make_interval(months=months, days=days, hours=hours)).otherwise(length)
        if step.named_by_end:
            to_name = F.when(F.col("frequency") == name, F.make_interval(months=months, days=days - 1, hours=hours)).otherwise(to_name)
    # every period with readings brings the empty ones up to the next, with all that they repeat: the long grid is never sorted
    following = F.lead("start").over(Window.partitionBy(*keys).orderBy("start"))
    found = forward_fill(found, keys, "mean", "y", order="start").withColumn("following", following)
    spread = found.withColumn("ts", F.explode(F.sequence("start", F.coalesce("following", "start"), length)))
    spread = spread.where(F.col("following").isNull() | (F.col("ts") < F.col("following")))
    own = F.col("ts") == F.col("start")
    by_end = F.col("frequency").isin([name for name, step in steps.items() if step.named_by_end])
    named = F.when(by_end, F.col("ts") + to_name).otherwise(F.col("ts"))
    return spread.select(
        *keys, named.alias("ts"), F.when(own, F.col("n")).otherwise(0).alias("n"), F.when(own, F.col("mean")).alias("mean"), "y", "last"
    )


def exact_grid(df: DataFrame, keys: Sequence[str], step: str, time: str = "ts", value: str = "y") -> DataFrame:
    """Values that lie exactly on a grid from each key's first time to its last; no aggregation, no filling.

    ``step`` is an interval such as ``1 hour`` or ``1 month``, counted from the first time, whose time of day
    the grid keeps. Values beside the grid are left out. A time given twice is an error.
    """
    keys = list(keys)
    times = df.groupBy(*keys).agg(F.min(time).alias("lo"), F.max(time).alias("hi"))
    grid = times.select(*keys, F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step}"))).alias(time))
    once = df.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("times"), F.first(value).alias(value))
    twice = F.raise_error(F.concat(F.lit("time given twice: "), F.col(time).cast("string")))
    once = once.select(*keys, time, F.when(F.col("times") > 1, twice.cast(df.schema[value].dataType)).otherwise(F.col(value)).alias(value))
    return grid.join(once, [*keys, time], "left")


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str | None = None,
    order: str = "ds",
) -> DataFrame:
    """Carry the latest earlier non-null ``value`` forward without limit; leading nulls stay."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out or value, F.last(value, ignorenulls=True).over(w))


def filled_daily_series(means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Canonical daily series from ``daily_means``: ``y`` forward-filled, ``filled`` on empty days."""
    keys = list(keys)
    return forward_fill(means, keys, "mean", "y").select(
        *keys, "ds", "y", (F.col("n") == 0).alias("filled")
    )


def exact_daily_grid(df: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Values placed on a calendar-day grid from first to last day; no aggregation, no filling.

    ``df`` must hold at most one row per key and day.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(day).alias("ds"), F.col(value).alias("y"))
    return expand_gaps(rows, keys, carry=["y"])


def missing_days(means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: grid days, days without any reading, and their share."""
    return means.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("grid_days"),
        F.count_if(F.col("n") == 0).alias("missing"),
    ).withColumn("share", F.col("missing") / F.col("grid_days"))


def series_tail(series: DataFrame, keys: Sequence[str], n: int = 500, value: str = "y") -> DataFrame:
    """The last ``n`` days of each series (all days when it is shorter)."""
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    return (
        series.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= n)
        .select(*keys, "ds", value)
    )


def resample_daily_mean_filled(
    rows: DataFrame, keys: Sequence[str], time: str = "ts", value: str = "value"
) -> DataFrame:
    """Raw dated values to the canonical filled daily series in one plan."""
    return filled_daily_series(daily_means(rows, keys, time, value), keys)

"""Recursive multi-step forecasting with expression predictors.

A forecast step depends on the previous one, so each series keeps one state row: an array of
its most recent values. Steps append predictions to that array with ``aggregate`` over
``sequence(1, h)``, entirely in the JVM; every series advances in the same pass and the plan
does not grow with the horizon.

Two alignments are offered:

* ``next_step`` - the value for day T + s is the predictor applied to the features *of day
  T + s*, i.e. ``lag_1`` is the newest value. This matches how training rows are built.
* ``last_row``  - the predictor is applied to the features of the last existing day (whose
  ``lag_1`` is the day before it) and the result is appended as the next day; the newest value
  is unused at each step. Kept to reproduce forecasts made that way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.features import FeatureSpec, spec_of


def _at(arr: Column, back: int, shift: int) -> Column:
    """Element ``back`` positions before the end of ``arr`` after dropping ``shift`` elements."""
    return F.get(arr, F.size(arr) - back - shift)


def _window_values(arr: Column, n: int, shift: int) -> list[Column]:
    return [_at(arr, i, shift) for i in range(1, n + 1)]


def history_feature(arr: Column, name: str, spec: FeatureSpec, shift: int) -> Column:
    """Build one named feature from a history array; null unless all its inputs exist."""
    for k in spec.lags:
        if name == f"lag_{k}":
            return _at(arr, k, shift)
    for n in spec.mean_windows:
        if name == spec.mean_name.format(w=n):
            vals = _window_values(arr, n, shift)
            total = vals[0]
            for v in vals[1:]:
                total = total + v
            return total / n
    for n in spec.std_windows:
        if name == spec.std_name.format(w=n):
            vals = _window_values(arr, n, shift)
            total = vals[0]
            for v in vals[1:]:
                total = total + v
            mean = total / n
            ss = (vals[0] - mean) * (vals[0] - mean)
            for v in vals[1:]:
                ss = ss + (v - mean) * (v - mean)
            return F.sqrt(ss / (n - 1))
    raise ValueError(f"unknown feature {name}")


@dataclass(frozen=True)
class LinearPredictor:
    """f = intercept + sum(coef * feature), a missing feature counting as 0."""

    coefs: dict[str, float]
    intercept: float = 0.0
    preset: str | FeatureSpec = field(default="minimal")

    def expression(self, arr: Column, shift: int) -> Column:
        spec = spec_of(self.preset)
        out = F.lit(float(self.intercept))
        for name, coef in self.coefs.items():
            out = out + F.lit(float(coef)) * F.coalesce(history_feature(arr, name, spec, shift), F.lit(0.0))
        return out

    @property
    def history_needed(self) -> int:
        return spec_of(self.preset).history_needed + 1


def history_state(
    series: DataFrame, keys: Sequence[str], length: int, value: str = "y", order: str = "ds"
) -> DataFrame:
    """One row per key: its last day ``last_ds`` and its last ``length`` values in day order."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    tail = series.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= length)
    return tail.groupBy(*keys).agg(
        F.max(order).alias("last_ds"),
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col(order).alias("d"), F.col(value).alias("v")))),
            lambda s: s["v"],
        ).alias("history"),
    )


def recurse(history: Column, steps: Column, predictor: LinearPredictor, alignment: str) -> Column:
    """The ``steps`` predictions that extend ``history`` one day at a time."""
    shift = {"next_step": 0, "last_row": 1}[alignment]
    grown = F.aggregate(
        F.sequence(F.lit(1), steps),
        history,
        lambda acc, _s: F.concat(acc, F.array(predictor.expression(acc, shift))),
    )
    return F.slice(grown, F.size(history) + 1, steps)


def recursive_forecast(
    state: DataFrame,
    keys: Sequence[str],
    predictor: LinearPredictor,
    horizon: int | Column = 30,
    alignments: Sequence[str] = ("next_step",),
) -> DataFrame:
    """Forecast rows (keys, ds, step, one column per alignment) from ``history_state`` rows.

    ``horizon`` may be a column, so each key can forecast its own number of days.
    """
    steps = horizon if isinstance(horizon, Column) else F.lit(horizon)
    paths = [recurse(F.col("history"), steps, predictor, a).alias(a) for a in alignments]
    zipped = state.select(*keys, "last_ds", F.arrays_zip(*paths).alias("__z"))
    return zipped.select(*keys, "last_ds", F.posexplode("__z").alias("__i", "__p")).select(
        *keys,
        F.date_add("last_ds", (F.col("__i") + 1).cast("int")).alias("ds"),
        (F.col("__i") + 1).cast("int").alias("step"),
        *[F.col("__p")[a].alias(a) for a in alignments],
    )

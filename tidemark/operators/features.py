"""Lag and rolling-window features of daily series, computed with one window per key.

Rolling statistics cover the ``w`` rows *before* the current one and are null unless all ``w``
values are present (Spark would otherwise aggregate a partial frame). Standard deviations are
sample deviations (divisor ``w - 1``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureSpec:
    """Which lags and rolling windows to build, and how the rolling columns are named."""

    lags: tuple[int, ...]
    mean_windows: tuple[int, ...]
    std_windows: tuple[int, ...] = ()
    mean_name: str = "roll_mean_{w}"
    std_name: str = "roll_std_{w}"

    @property
    def columns(self) -> list[str]:
        return (
            [f"lag_{k}" for k in self.lags]
            + [self.mean_name.format(w=w) for w in self.mean_windows]
            + [self.std_name.format(w=w) for w in self.std_windows]
        )

    @property
    def history_needed(self) -> int:
        """Values of history needed to build every feature of the next day."""
        return max([*self.lags, *self.mean_windows, *self.std_windows, 1])


# Named feature presets: lags, rolling-mean windows, rolling-std windows.
PRESETS: dict[str, FeatureSpec] = {
    "full": FeatureSpec((1, 2, 3, 7, 14, 30), (3, 7, 14, 30), (3, 7, 14, 30)),
    "standard": FeatureSpec((1, 2, 3, 7, 14, 30), (3, 7, 14), (3, 7, 14)),
    "means_only": FeatureSpec((1, 2, 3, 7, 14, 30), (3, 7, 14)),
    "short": FeatureSpec((1, 2, 3, 7), (3, 7), (3, 7)),
    "minimal": FeatureSpec((1, 7), (7,), (), mean_name="roll_{w}"),
}


def spec_of(preset: str | FeatureSpec) -> FeatureSpec:
    """The feature spec of a preset name (or the spec itself)."""
    return PRESETS[preset] if isinstance(preset, str) else preset


def add_features(
    series: DataFrame,
    keys: Sequence[str],
    preset: str | FeatureSpec = "minimal",
    value: str = "y",
    order: str = "ds",
) -> DataFrame:
    """Add the preset's feature columns in one ``select`` (one shuffle and one sort)."""
    spec = spec_of(preset)
    w = Window.partitionBy(*keys).orderBy(order)
    y = F.col(value)
    cols = [F.lag(y, k).over(w).alias(f"lag_{k}") for k in spec.lags]
    for n in spec.mean_windows:
        frame = w.rowsBetween(-n, -1)
        cols.append(F.when(F.count(y).over(frame) == n, F.avg(y).over(frame)).alias(spec.mean_name.format(w=n)))
    for n in spec.std_windows:
        frame = w.rowsBetween(-n, -1)
        cols.append(
            F.when(F.count(y).over(frame) == n, F.stddev_samp(y).over(frame)).alias(spec.std_name.format(w=n))
        )
    return series.select("*", *cols)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Training rows: those where the label and every feature are non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)

"""Year-over-year tables: yearly aggregates on a year spine, changes versus an earlier year,
and text renderings for export.

Aggregation is one partial/final hash aggregate per key and year; the spine of years is joined
before the change is taken, so an empty year makes the next year's change null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.formatting import grouped_2dp, pct_2dp


def _check_range(from_year: int, to_year: int) -> None:
    if from_year > to_year:
        raise ValueError(f"year range is empty: from {from_year} > to {to_year}")


def year_spine(keys_df: DataFrame, keys: Sequence[str], from_year: int, to_year: int) -> DataFrame:
    """Every year of [from_year, to_year] for every distinct key of ``keys_df``."""
    _check_range(from_year, to_year)
    return keys_df.select(*keys).distinct().select(
        *keys, F.explode(F.sequence(F.lit(from_year), F.lit(to_year))).alias("year")
    )


def month_day_bound(year: Column, month_day: str) -> Column:
    """The date of 'MM-DD' in ``year``; a day missing in that year rolls forward (02-29 -> 03-01)."""
    month, day = (int(x) for x in month_day.split("-"))
    return F.date_add(F.make_date(year, F.lit(month), F.lit(1)), day - 1)


def in_month_day_span(ts: Column, start: str, end: str) -> Column:
    """Whether the day of ``ts`` lies from ``start`` to ``end`` (both 'MM-DD', inclusive) of its year."""
    d = F.to_date(ts)
    y = F.year(ts)
    return (d >= month_day_bound(y, start)) & (d <= month_day_bound(y, end))


def yearly_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    from_year: int = 2019,
    to_year: int = 2024,
    time: str = "ts",
    value: str = "value",
    tiebreak: Sequence[str] = ("line_no", "obs_id"),
    span: tuple[str, str] | None = None,
) -> DataFrame:
    """Per key and year of the range: count, avg, sum and last value (latest time, then tiebreak).

    ``span`` = ('MM-DD', 'MM-DD') restricts each year to that inclusive month-day span.
    Every key with a row gets every year; empty years have count 0 and null aggregates.

    The rows are read once: one partial/final aggregation per key and year (rows outside the
    range share one bucket per key, so keys without readings in range still get their years),
    then each key's few yearly entries are expanded over the year range.
    """
    keys = list(keys)
    _check_range(from_year, to_year)
    yr = F.year(time)
    counted = (yr >= from_year) & (yr <= to_year)
    if span is not None:
        counted = counted & in_month_day_span(F.col(time), *span)
    v = F.when(counted, F.col(value))
    order = F.when(counted, F.struct(F.col(time), *[F.col(c) for c in tiebreak]))
    agg = rows.groupBy(*keys, F.when(counted, yr).alias("__y")).agg(
        F.count_if(counted).alias("count"),
        F.avg(v).alias("avg"),
        F.sum(v).alias("sum"),
        F.max_by(v, order).alias("last"),
    )
    per_key = agg.groupBy(*keys).agg(F.collect_list(F.struct("__y", "count", "avg", "sum", "last")).alias("__e"))
    spread = per_key.select(*keys, "__e", F.explode(F.sequence(F.lit(from_year), F.lit(to_year))).alias("year"))
    entry = F.get(F.filter("__e", lambda e: e["__y"] == F.col("year")), 0)
    return spread.select(
        *keys,
        F.col("year").cast("int").alias("year"),
        F.coalesce(entry["count"], F.lit(0)).cast("long").alias("count"),
        entry["avg"].alias("avg"),
        entry["sum"].alias("sum"),
        entry["last"].alias("last"),
    )


def change_columns(value: Column, previous: Column) -> tuple[Column, Column]:
    """diff = value - previous; pct = 100 * diff / |previous|; null when either side is, pct null at 0."""
    diff = F.when(value.isNotNull() & previous.isNotNull(), value - previous)
    pct = F.when(diff.isNotNull() & (previous != 0), diff * 100 / F.abs(previous))
    return diff, pct


def yoy_change(df: DataFrame, keys: Sequence[str], value: str = "value", year: str = "year") -> DataFrame:
    """Change versus the previous row of the key in year order (on a spine: the previous year)."""
    prev = F.lag(value, 1).over(Window.partitionBy(*keys).orderBy(year))
    diff, pct = change_columns(F.col(value), prev)
    return df.select("*", diff.alias("diff"), pct.alias("pct"))


def yoy_text(df: DataFrame) -> DataFrame:
    """Formatted cells: value blank when null, diff and pct '-' when null."""
    return df.select(
        "*",
        F.coalesce(grouped_2dp(F.col("value")), F.lit("")).alias("value_text"),
        F.coalesce(grouped_2dp(F.col("diff")), F.lit("-")).alias("diff_text"),
        F.coalesce(pct_2dp(F.col("pct")), F.lit("-")).alias("pct_text"),
    )


def export_table(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The export layout: Year, Value, Count, Diff, Pct as displayed text."""
    return report.select(
        *keys,
        F.col("year").alias("Year"),
        F.col("value_text").alias("Value"),
        F.col("count").alias("Count"),
        F.col("diff_text").alias("Diff"),
        F.col("pct_text").alias("Pct"),
    )


def preaggregated_values(value: Column, count: Column) -> tuple[Column, Column]:
    """Average from an uploaded (value, count): value / count when count > 0, else value; count 0 reads 1."""
    avg = F.when(count > 0, value / count).otherwise(value)
    cnt = F.when(count == 0, F.lit(1)).otherwise(count)
    return avg, cnt

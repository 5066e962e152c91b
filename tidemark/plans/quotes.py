"""Jobs over landed daily ``quotes``: source choice, current table, daily close series,
features, splits and exploratory statistics."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import explore as X
from tidemark.operators import features as FE
from tidemark.operators import series as S
from tidemark.operators import splits as SP
from tidemark.operators import yoy as Y
from tidemark.session import output_root
from tidemark.sources import quotes as Q
from tidemark.sources.tables import read_table

KEYS = ["symbol"]


def raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed quotes table."""
    return read_table(spark, tables_dir, "quotes")


def quote_source_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of each symbol's first serving source, under an accepted spelling."""
    rows = Q.preferred_source(raw_quotes(spark, tables_dir), accepted_only=True)
    return rows.select("symbol", "source", "ticker", "trade_date", "close", "adj_close", "ingested_at")


def quote_source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that only one of a symbol's sources has, and how far their closes differ."""
    return Q.source_agreement(raw_quotes(spark, tables_dir))


def load_quotes(
    spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None = None,
    start: str = "2019-01-01", end: str = "2021-01-01",
) -> DataFrame:
    """Landed rows of the given symbols and date range (end exclusive); empty is an error."""
    return Q.load_quotes(raw_quotes(spark, tables_dir), symbols, start, end)


def daily_closes(quotes: DataFrame) -> DataFrame:
    """One close per symbol and traded day (symbol, ds, y) from the source that serves the symbol first.

    The choice is that of ``preferred_source`` with accepted spellings. Each day has its latest landing, ties
    going to the ticker first by name. y is the close, or the adjusted close if no row of the chosen
    source has a close.

    Raw rows are first reduced to one per symbol, source and day (a partial aggregation, safe for a
    symbol holding many rows); the choices are then windows over that small table, which stays
    partitioned by symbol.
    """
    q = Q.with_symbol(quotes).withColumn("__rank", Q.source_rank(F.col("source"))).where(F.col("__rank").isNotNull())
    age = F.lit(dt.datetime(2200, 1, 1)).cast("timestamp_ntz") - F.col("ingested_at")
    per_day = q.groupBy("symbol", "__rank", "trade_date").agg(
        F.min_by(F.struct("close", "adj_close"), F.struct(age, "ticker")).alias("__r"),
        F.count("close").alias("__closes"),
        F.max(Q.accepted_spelling(F.col("ticker"), F.col("symbol"), F.col("source"))).alias("__serves"),
    )
    by_symbol, by_source = Window.partitionBy("symbol"), Window.partitionBy("symbol", "__rank")
    serving = per_day.withColumn("__serves", F.max("__serves").over(by_source)).withColumn("__closes", F.sum("__closes").over(by_source))
    chosen = serving.withColumn("__best", F.min(F.when(F.col("__serves"), F.col("__rank"))).over(by_symbol)).where(F.col("__rank") == F.col("__best"))
    return chosen.select(
        "symbol",
        F.col("trade_date").alias("ds"),
        F.when(F.col("__closes") > 0, F.col("__r.close")).otherwise(F.col("__r.adj_close")).alias("y"),
    )


def prepare_close_series(quotes: DataFrame, step: int | str = 1) -> DataFrame:
    """Forward-filled close per symbol on every day of a grid; ``observed`` marks days with a close of their own.

    ``step`` is the grid's number of days or 'business' for Monday to Friday. Closes of days off the
    grid are left out.
    """
    grid = S.on_grid(S.expand_gaps(daily_closes(quotes), KEYS, carry=["y"]), KEYS, step)
    return S.forward_fill(grid.withColumn("observed", F.col("y").isNotNull()), KEYS, "y").select(
        "symbol", "ds", "y", "observed"
    )


def quote_preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gap-free daily closing series per symbol; also written as the processed series table."""
    from tidemark.session import new_run_dir
    from tidemark.sources.sinks import write_parquet

    series = prepare_close_series(raw_quotes(spark, tables_dir))
    path = write_parquet(series, new_run_dir(spark, "quote_preprocess"))
    return spark.read.parquet(path)


def business_day_closes(spark: SparkSession, tables_dir: str, step: int | str = "business") -> DataFrame:
    """Close per symbol for every Monday to Friday, holidays filled forward; other grid steps by ``step``."""
    return prepare_close_series(raw_quotes(spark, tables_dir), step)


def close_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared daily close series, as a lazy plan (no write)."""
    return prepare_close_series(raw_quotes(spark, tables_dir))


def daily_grid_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-source closes on a calendar-day grid, exact matches only, no filling."""
    primary = raw_quotes(spark, tables_dir).where(F.col("source") == "primary").withColumn("symbol", F.upper("ticker"))
    kept = Q.latest_landing(primary, ["symbol", "trade_date"])
    return S.exact_daily_grid(kept, KEYS, "trade_date", "close")


def feature_rows(series: DataFrame, preset: str) -> DataFrame:
    """Complete feature rows (y and every feature non-null) of the prepared close series."""
    cols = FE.PRESETS[preset].columns
    feats = FE.add_features(series.select("symbol", "ds", "y"), KEYS, preset)
    return FE.complete_rows(feats, ["y", *cols]).select("symbol", "ds", "y", *cols)


def quote_features_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six lags and 3/7/14-day rolling means and sample deviations of the daily close."""
    return feature_rows(close_series(spark, tables_dir), "standard")


def daily_close_features_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six lags and 3/7/14/30-day rolling means and sample deviations of the daily close."""
    return feature_rows(close_series(spark, tables_dir), "full")


def quote_backtest_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute one-step error of the last-value forecast per fold of the daily close: a yardstick for models."""
    days = Window.partitionBy(*KEYS)
    rows = daily_close_features_full(spark, tables_dir).select(*KEYS, "ds", "y", "lag_1")
    rows = rows.withColumns({"__pos": F.row_number().over(days.orderBy("ds")) - 1, "__n": F.count(F.lit(1)).over(days)})
    tests = SP.assign_test_folds(rows, KEYS, "__n", "__pos", 1000, 30, 90)
    return tests.groupBy(*KEYS, "fold_end").agg(F.min("ds").alias("cutoff_date"), F.avg(F.abs(F.col("y") - F.col("lag_1"))).alias("mae"))


def train_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronological 80/20 split of each symbol's complete standard feature rows."""
    rows = quote_features_standard(spark, tables_dir)
    return SP.chronological_split(rows, KEYS).select("symbol", "ds", F.col("row_no").cast("long"), "part")


def backtest_folds(spark: SparkSession, tables_dir: str, initial: int = 1000, horizon: int = 30, step: int = 90) -> DataFrame:
    """Rolling-origin folds over each symbol's complete full-set feature rows."""
    rows = feature_rows(close_series(spark, tables_dir), "full")
    folds = SP.rolling_origin_folds(rows, KEYS, initial, horizon, step)
    return folds.select("symbol", F.col("fold").cast("int"), "fold_end", "test_first", "test_last")


def return_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments and a 20-bin histogram of day-to-day returns of each symbol's close."""
    return X.return_distribution(close_series(spark, tables_dir), KEYS)


def yearly_close_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last observed close of each year and its change versus the previous year's."""
    obs = close_series(spark, tables_dir).where("observed")
    yearly = obs.groupBy("symbol", F.year("ds").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.max_by("y", "ds").alias("last_close")
    )
    per_symbol = yearly.groupBy("symbol").agg(
        F.min("year").alias("__a"), F.max("year").alias("__b"),
        F.collect_list(F.struct("year", "days", "last_close")).alias("__e"),
    )
    spread = per_symbol.select("symbol", "__e", F.explode(F.sequence("__a", "__b")).alias("year"))
    entry = F.get(F.filter("__e", lambda e: e["year"] == F.col("year")), 0)
    full = spread.select(
        "symbol", F.col("year").cast("int"), F.coalesce(entry["days"], F.lit(0)).cast("long").alias("days"),
        entry["last_close"].alias("last_close"),
    )
    return Y.yoy_change(full, KEYS, value="last_close")


def merge_into_quotes(quotes: DataFrame, table: str) -> DataFrame:
    """Merge landed quotes into the lasting table in the folder ``table``; merging rows again changes nothing."""
    Q.merge_into_table(quotes, table)
    return Q.stored_quotes(quotes.sparkSession, table)


def quotes_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the landed quotes into a lasting current-quotes table and return it.

    Without ``table``, every folder of landed tables has one under the session's output folder.
    """
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    return merge_into_quotes(raw_quotes(spark, tables_dir), table or os.path.join(output_root(spark), "current_quotes", source))

"""Order and repetition laws of the daily series jobs on the landed tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans.quotes import prepare_close_series, raw_quotes
from tidemark.sources.observations import parse_observations
from tidemark.sources.tables import read_table


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_close_series_ignores_order_and_repeats(spark, sf001):
    quotes = raw_quotes(spark, sf001)
    doubled = quotes.unionByName(quotes).orderBy(F.rand(7)).repartition(5)
    base = prepare_close_series(quotes)
    assert rows_of(base) == rows_of(prepare_close_series(doubled))
    spans = base.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), (F.datediff(F.max("ds"), F.min("ds")) + 1).alias("days")
    ).collect()
    assert all(r.n == r.days for r in spans)


def test_typed_readings_ignore_redelivery(spark, sf001):
    raw = read_table(spark, sf001, "observations")
    again = raw.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 3 DAYS"))
    assert rows_of(parse_observations(raw)) == rows_of(parse_observations(raw.unionByName(again).repartition(7)))

"""Landed daily quotes: symbol spelling, source preference, latest landing and the mergeable
current-quotes table.

Quotes come from three sources in order of preference (``primary``, ``mirror``,
``archive``) and may be landed more than once; a later landing of the same ticker, source
and day restates it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.common import first_by_order
from tidemark.sources.merging import merge_partitions, read_partitioned

# Sources in order of preference.
SOURCE_ORDER = ["primary", "mirror", "archive"]
#: Spellings of tickers that a filter lists at most.
MAX_SPELLINGS = 5000
QUOTE_KEY = ["ticker", "source", "trade_date"]
QUOTE_VALUES = ["open", "high", "low", "close", "adj_close", "volume", "ingested_at"]


def symbol_of(ticker: Column) -> Column:
    """Upper-case ticker with a trailing '.us' (any case) removed: 'abcde.us' -> 'ABCDE'."""
    return F.upper(F.regexp_replace(ticker, r"(?i)\.us$", ""))


def source_rank(source: Column) -> Column:
    """Position of a source in the preference order; null for unknown sources."""
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(SOURCE_ORDER))):
        rank = F.when(source == name, F.lit(i)).otherwise(rank)
    return rank


def accepted_spelling(ticker: Column, symbol: Column, source: Column) -> Column:
    """A source serves a symbol under its own spelling, its lower case, or (archive) lower case + '.us'."""
    return (
        (ticker == symbol)
        | (ticker == F.lower(symbol))
        | ((source == "archive") & (ticker == F.concat(F.lower(symbol), F.lit(".us"))))
    )


def with_symbol(quotes: DataFrame) -> DataFrame:
    """Add the symbol derived from the ticker."""
    return quotes.withColumn("symbol", symbol_of(F.col("ticker")))


def preferred_source(quotes: DataFrame, accepted_only: bool = False) -> DataFrame:
    """All rows of each symbol's most preferred source that has any rows for it.

    With ``accepted_only``, a source has to hold the symbol under an accepted spelling to be chosen.

    The choice is a per-symbol ``min`` (a partial aggregation, safe for a symbol holding many
    rows) joined back with a left-semi join on (symbol, rank).
    """
    q = with_symbol(quotes).withColumn("__rank", source_rank(F.col("source"))).where(F.col("__rank").isNotNull())
    serving = q.where(accepted_spelling(F.col("ticker"), F.col("symbol"), F.col("source"))) if accepted_only else q
    best = serving.groupBy("symbol").agg(F.min("__rank").alias("__rank"))
    return q.join(best, ["symbol", "__rank"], "left_semi").drop("__rank")


def source_agreement(quotes: DataFrame) -> DataFrame:
    """How far the closes of each symbol's sources agree, for every two sources that have closes for it.

    Only the latest landing of a day counts (ties to the ticker first by name), if it has a close. Days are
    compared in the span that both sources cover: those with both closes, and those of one source
    alone. A day's gap is the difference relative to the first source's close; ``worst_day`` has the largest
    gap after rounding to 9 decimals, the earliest of equals.
    """
    q = with_symbol(quotes).withColumn("rank", source_rank(F.col("source"))).where("rank IS NOT NULL")
    age = F.lit(dt.datetime(2200, 1, 1)).cast("timestamp_ntz") - F.col("ingested_at")
    latest = q.groupBy("symbol", "trade_date", "rank").agg(F.min_by(F.struct("close"), F.struct(age, "ticker"))["close"].alias("close"))
    closes = latest.where("close IS NOT NULL").withColumns({
        "first": F.min("trade_date").over(Window.partitionBy("symbol", "rank")), "last": F.max("trade_date").over(Window.partitionBy("symbol", "rank")),
    })
    spans = closes.groupBy("symbol").agg(F.array_sort(F.collect_set(F.struct("rank", "first", "last"))).alias("spans"))
    day = closes.groupBy("symbol", "trade_date").agg(F.map_from_entries(F.collect_list(F.struct("rank", "close"))).alias("by_rank"))
    pairs = spans.select("symbol", F.explode("spans").alias("a"), "spans").select("symbol", "a", F.explode("spans").alias("b")).where("a.rank < b.rank")
    pairs = pairs.withColumns({"start": F.greatest("a.first", "b.first"), "end": F.least("a.last", "b.last")})
    met = pairs.join(day, "symbol", "left").withColumns({"close_a": F.col("by_rank")[F.col("a.rank")], "close_b": F.col("by_rank")[F.col("b.rank")]})
    inside = F.col("trade_date").between(F.col("start"), F.col("end"))
    has_a, has_b = F.col("close_a").isNotNull(), F.col("close_b").isNotNull()
    gap = F.when(inside, F.abs(F.col("close_b") - F.col("close_a")) / F.nullif(F.abs("close_a"), F.lit(0.0)))
    met = met.withColumn("gap", gap)
    compared = met.groupBy("symbol", F.col("a.rank").alias("a"), F.col("b.rank").alias("b")).agg(
        F.count_if(inside & has_a & has_b).alias("days_both"),
        F.count_if(inside & has_a & ~has_b).alias("days_only_a"),
        F.count_if(inside & ~has_a & has_b).alias("days_only_b"),
        F.avg("gap").alias("mean_gap"),
        F.max("gap").alias("max_gap"),
        F.min_by("trade_date", F.when(F.col("gap").isNotNull(), F.struct(-F.round("gap", 9), "trade_date"))).alias("worst_day"),
    )
    name = F.array(*map(F.lit, SOURCE_ORDER))
    counts = ["days_both", "days_only_a", "days_only_b", "mean_gap", "max_gap", "worst_day"]
    return compared.select("symbol", F.get(name, F.col("a")).alias("source_a"), F.get(name, F.col("b")).alias("source_b"), *counts)


def latest_landing(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key the row with the latest ``ingested_at`` (rows tied there are identical)."""
    return first_by_order(rows, keys, [F.col("ingested_at").desc()])


def spelled(ticker: Column, symbols: Sequence[str]) -> Column:
    """Whether ``ticker`` can be a spelling of a symbol: a plain filter that Parquet files can answer by themselves.

    It lists all ways to mix capitals, with and without '.us'. Long lists are replaced by the range of text
    that holds them, capitals being smaller than small letters.
    """
    if sum(5 << sum(c.isalpha() for c in symbol) for symbol in symbols) > MAX_SPELLINGS:
        return ticker.between(min(symbols), max(symbol.lower() + ".us" for symbol in symbols))
    return ticker.isin([
        "".join(letters) for symbol in symbols for ending in ("", ".US") for letters in product(*({c, c.lower()} for c in symbol + ending))
    ])


def load_quotes(
    quotes: DataFrame,
    symbols: Sequence[str] | None = None,
    start: str = "2019-01-01",
    end: str = "2021-01-01",
) -> DataFrame:
    """Stored rows of the listed symbols with start <= trade_date < end, plus ``symbol``.

    The date range and the spellings of the symbols are plain predicates, so they reach the Parquet scan.
    Raises ``ValueError`` naming the symbols when nothing qualifies.
    """
    sel = quotes.where((F.col("trade_date") >= F.lit(start).cast("date")) & (F.col("trade_date") < F.lit(end).cast("date")))
    sel = with_symbol(sel)
    if symbols:
        listed = [s.upper().removesuffix(".US") for s in symbols]
        sel = sel.where(spelled(F.col("ticker"), listed) & F.col("symbol").isin(listed))
    if sel.isEmpty():
        raise ValueError(f"no quotes for symbols {list(symbols) if symbols else 'ALL'} in [{start}, {end})")
    return sel.select("symbol", *quotes.columns)


def batch_state(batch: DataFrame) -> DataFrame:
    """A landed batch reduced to merge state: per key the latest row and the set of landing times."""
    return batch.groupBy(*QUOTE_KEY).agg(
        F.max_by(F.struct(*QUOTE_VALUES), "ingested_at").alias("row"),
        F.array_sort(F.collect_set("ingested_at")).alias("landings"),
    )


def merge_quote_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a landed batch into the current-quotes state.

    The state keeps, per key, the latest row and the distinct landing times seen, so merging
    is order-independent and idempotent: merging a batch twice, or batches in any order or
    split, gives the same state.
    """
    incoming = batch_state(batch)
    if current is None:
        return incoming
    return merge_states(current.select(*QUOTE_KEY, "row", "landings").unionByName(incoming))


def merge_states(states: DataFrame) -> DataFrame:
    """Combine several merge states (rows of QUOTE_KEY, row, landings) into one."""
    return states.groupBy(*QUOTE_KEY).agg(
        F.max_by("row", F.col("row.ingested_at")).alias("row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("landings")))).alias("landings"),
    )


STATE_SCHEMA = (
    "ticker string, source string, trade_date date, row struct<open: double, high: double, low: double, "
    "close: double, adj_close: double, volume: bigint, ingested_at: timestamp_ntz>, landings array<timestamp_ntz>"
)


def merge_into_table(batch: DataFrame, table: str, owner: str | None = None) -> None:
    """Merge landed quotes into the lasting state in the folder ``table``, which is partitioned by month of trade."""
    month = F.date_format("trade_date", "yyyy-MM").alias("month")
    merge_partitions(batch_state(batch).select("*", month), table, "month", lambda states: merge_states(states).select("*", month), owner)


def stored_quotes(spark: SparkSession, table: str) -> DataFrame:
    """The current-quotes table as the last merge left it; empty before the first."""
    return current_quotes(read_partitioned(spark, table, STATE_SCHEMA, "month"))


def current_quotes(state: DataFrame) -> DataFrame:
    """The current-quotes table: the latest row per key and its number of revisions."""
    return state.select(
        *QUOTE_KEY,
        *[F.col(f"row.{c}").alias(c) for c in QUOTE_VALUES],
        (F.size("landings") - 1).cast("int").alias("revisions"),
    ).select(*QUOTE_KEY[:3], "open", "high", "low", "close", "adj_close", "volume", "ingested_at", "revisions")

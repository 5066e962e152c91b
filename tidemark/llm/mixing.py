"""Mix documents of several sources towards target weights with whole-number block quotas.

The words of the mix are dealt out in blocks of equal size. Sainte-Lague apportionment (each next
block to the claimant with the highest quotient ``votes / (2 * blocks + 1)``) turns the sources'
targets into whole blocks per source, and those into whole blocks per shard of a source. Within a
shard, documents stand in a seeded order, and its quota takes the leading blocks of that order,
starting over when the shard is used up. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def apportion(claims: DataFrame, group: list[str], claimant: list[str], votes: str, seats: str, out: str) -> DataFrame:
    """Add column ``out``: the whole seats each claimant wins of its group's ``seats``.

    ``claims`` has one row per (group, claimant); ``seats`` repeats on each row of a group. With n
    claimants and M seats the winning divisor lies within n / 2 seats of the plain quota, so each
    claimant is sure of a lower number of seats and only about 3 n quotients are ranked, however
    many seats there are. Ties go to the smaller claimant. Groups without votes win nothing.
    """
    g = Window.partitionBy(*group)
    share = F.col(votes) * F.col(seats) / F.nullif(F.col("_v"), F.lit(0))
    spread = F.col("_n") / (2 * F.greatest(F.col(seats), F.lit(1)))
    sure = (
        claims.withColumns({"_v": F.sum(votes).over(g), "_n": F.count(F.lit(1)).over(g)})
        .withColumn("_q", F.coalesce(share, F.lit(0.0)).cast("double"))
        .withColumn("_lo", F.greatest(F.floor(F.col("_q") * (1 - spread) - 0.5), F.lit(0)).cast("long"))
        .withColumn("_hi", F.ceil(F.col("_q") * (1 + spread) + 0.5).cast("long"))
        .withColumn("_left", F.col(seats) - F.sum("_lo").over(g))
    )
    ranked = Window.partitionBy(*group).orderBy(F.col("_quotient").desc(), *claimant)
    won = (
        sure.where((F.col(votes) > 0) & (F.col("_hi") > F.col("_lo")))
        .select(*group, *claimant, "_left", votes, F.explode(F.sequence("_lo", F.col("_hi") - 1)).alias("_s"))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_s") + 1))
        .withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") <= F.col("_left"))
        .groupBy(*group, *claimant)
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    return (
        sure.join(won, [*group, *claimant], "left")
        .withColumn(out, F.when(F.col("_v") > 0, F.col("_lo") + F.coalesce("_won", F.lit(0))).otherwise(0))
        .drop("_v", "_n", "_q", "_lo", "_hi", "_left", "_won")
    )


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of one row per source (``_null``, ``_source``, ``source_size``).

    Sources in order (by name, null last) take the ``weights`` in turn and share the words of all
    sources. A target stops at ``max_repeats`` times its source; what is above is shared again by
    weight. The shares that remain have one common level, found from running sums in the order in
    which sources reach their limit.
    """
    whole = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(whole.orderBy("_null", "_source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    filling = whole.orderBy("_reach", "_null", "_source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    free = F.col("_level") * F.col("_w") <= F.col("_cap")
    return (
        sources.withColumns({"_w": weight, "_cap": (max_repeats * F.col("source_size")).cast("double")})
        .withColumns({"_reach": F.col("_cap") / F.col("_w"), "_all": F.sum("source_size").over(whole)})
        .withColumn("_level", (F.col("_all") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(after))
        .withColumn("_common", F.max(F.when(free, F.col("_level"))).over(whole))
        .withColumn("target", F.when(free, F.col("_common") * F.col("_w")).otherwise(F.col("_cap")))
        .drop("_w", "_cap", "_reach", "_level", "_common")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 32,
    shard_documents: int = 4096,
    seed: int = 17,
) -> DataFrame:
    """Words that a weighted mix takes from each document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts the words of the whole text (0 for a null or empty text, from which nothing is
    taken). A document is taken at most ``max_repeats`` times; the last pass over a shard may end
    inside a document. A null source is a source of its own. Repeated rows of a document count as
    rows of their own. The result depends on ids, texts, sources and ``seed`` only.
    """
    sizes = cut_lineage(
        docs.select(
            "doc_id",
            F.col("source").isNull().alias("_null"),
            F.coalesce("source", F.lit("")).alias("_source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    shards = sizes.count() // shard_documents + 1
    source, cell = ["_null", "_source"], ["_null", "_source", "_shard"]
    dealt = sizes.withColumn("_shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)))
    cells = dealt.groupBy(*cell).agg(F.sum("size").alias("_words"))
    targets = source_targets(cells.groupBy(*source).agg(F.sum("_words").alias("source_size")), weights, max_repeats)
    targets = targets.withColumns({"_mix": F.lit(0), "_seats": F.ceil(F.col("_all") / block_words)})
    blocks = apportion(targets, ["_mix"], source, "target", "_seats", "_blocks").drop("_mix", "_seats", "_all")
    quotas = apportion(cells.join(blocks, source), source, ["_shard"], "_words", "_blocks", "_quota").withColumn(
        "_take", F.least(F.col("_quota") * block_words, F.col("_words") * max_repeats)
    )
    line = Window.partitionBy(*cell).orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    whole = F.expr("CASE WHEN _words > 0 THEN _take DIV _words ELSE 0 END")
    rest = F.col("_take") - F.col("_whole") * F.col("_words")
    part = F.greatest(F.least(F.col("_end"), rest) - (F.col("_end") - F.col("size")), F.lit(0))
    return (
        dealt.join(quotas, cell)
        .withColumns({"_end": end, "_whole": whole})
        .select("doc_id", "size", "source_size", "target", (F.col("_whole") * F.col("size") + part).cast("long").alias("taken"))
    )

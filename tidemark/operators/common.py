"""Small plan patterns shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row of ``df`` as literals.

    ``scalars`` must be the result of a global ``agg`` (exactly one row of a few numbers), so
    fetching it is bounded; no join, and so no cartesian product, is needed.
    """
    row = scalars.first()
    fields = {f.name: f.dataType for f in scalars.schema.fields}
    return df.select("*", *[F.lit(row[name]).cast(t).alias(name) for name, t in fields.items()])


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (ties between identical rows are harmless)."""
    rn = "__rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def global_ordinal(
    df: DataFrame, order_col: str | Sequence[str], out: str = "ordinal", partitions: int | None = None, weight: str | None = None
) -> DataFrame:
    """Number all rows 1, 2, ... by ``order_col`` without moving them into one partition.

    With ``weight``, a column of whole numbers, ``out`` is its running total, the row's own included.

    Rows are range-partitioned on ``order_col`` (sampled bounds), so partition i holds the
    i-th range; per-partition totals (one number per partition) give each partition's
    offset, and rows are numbered within their partition. The partitioned rows are
    checkpointed so that counting and numbering see the same partitions.
    """
    from tidemark.session import cut_lineage, shuffle_partitions

    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    step = F.col(weight) if weight else F.lit(1)
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order).withColumn("__pid", F.spark_partition_id()))
    counts = sorted((r["__pid"], r["n"]) for r in ranged.groupBy("__pid").agg(F.sum(step).alias("n")).collect())
    offsets, running = {}, 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    if not offsets:
        return ranged.withColumn(out, F.lit(0).cast("long")).drop("__pid")
    offset_of = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    local = F.sum(step).over(Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn(out, offset_of[F.col("__pid")] + local).drop("__pid")

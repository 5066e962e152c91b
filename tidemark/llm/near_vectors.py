"""Find near-duplicate vectors by exact cosine comparison of tiles, leading components first.

Vectors are turned so that the directions of most variance come first. Blocks of neighbouring
vectors are compared pairwise: products of the leading components plus the product of what is left
of both norms bound the cosine, and pairs whose bound falls below the threshold are given up
before their other components are read. Blocks travel in bands: one task compares all blocks of two
bands, so a block is sent once for each band it meets and not for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.vectors import is_usable, matrix
from tidemark.session import cut_lineage, ship_package, shuffle_partitions

#: Leading components after which pairs are judged, and those whose ranges are kept per block.
STEPS = (4, 12, 28)
RANGED = 4
#: Cosines this close to the threshold are computed anew from the given vectors.
ROUNDING = 1e-9
#: Bytes of vectors in one band of blocks, about.
BAND_BYTES = 16 << 20


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length in ``vectors`` (``unit``), its axes by falling share of the squares.

    The mean is not taken away, so turning keeps inner products. Tasks send sums of products only.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for n in np.unique(lengths).tolist():
                own = matrix(batch.column("unit").filter(pa.array(lengths == n)))
                sums[n] = sums.get(n, 0) + own.T @ own
        for n, square in sums.items():
            yield pa.record_batch([pa.array([n] * n * n, pa.int32()), pa.array(np.arange(n * n)), pa.array(square.ravel())], ["length", "cell", "value"])

    cells = vectors.select("length", "unit").mapInArrow(products, "length int, cell long, value double").groupBy("length", "cell").agg(F.sum("value").alias("value"))
    axes = {}
    for n, own in cells.toPandas().groupby("length"):
        square = np.zeros(n * n)
        square[own["cell"]] = own["value"]
        axes[n] = np.linalg.eigh(square.reshape(n, n))[1][:, ::-1]
    return axes


_BLOCK = "block long, label string, length int, low array<double>, high array<double>, ids binary, copies binary, given binary"


def _blocks(axes: dict[int, np.ndarray], rows: int):
    """Cut partitions sorted by label and leading component into blocks of one label and length."""

    def pack(number: int, label: str, length: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        own = pa.Table.from_batches(parts).combine_chunks()
        unit = matrix(own["unit"])
        turned = unit @ axes[length]
        values = [number, label, length, turned[:, :RANGED].min(0), turned[:, :RANGED].max(0)]
        values += [x.tobytes() for x in (own["id"].to_numpy(), own["copies"].to_numpy(), unit)]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, _BLOCK_TYPES)], _BLOCK_NAMES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, key, held, size = TaskContext.get().partitionId() << 32, None, [], 0
        for batch in batches:
            labels, lengths = batch.column("label").to_pylist(), batch.column("length").to_pylist()
            at = 0
            while at < len(labels):
                if (labels[at], lengths[at]) != key or size >= rows:
                    if held:
                        yield pack(number, *key, held)
                        number += 1
                    key, held, size = (labels[at], lengths[at]), [], 0
                end = at
                while end < len(labels) and end - at < rows - size and (labels[end], lengths[end]) == key:
                    end += 1
                held.append(batch.slice(at, end - at))
                size += end - at
                at = end
        if held:
            yield pack(number, *key, held)

    return cut


_BLOCK_NAMES = [x.split()[0] for x in _BLOCK.split(", ")]
_BLOCK_TYPES = [{"long": pa.int64(), "string": pa.string(), "int": pa.int32(), "array<double>": pa.list_(pa.float64()), "binary": pa.binary()}[x.split()[1]] for x in _BLOCK.split(", ")]


def near_pairs(a: np.ndarray, b: np.ndarray, given_a: np.ndarray, given_b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of two blocks of turned unit vectors whose cosine reaches the threshold.

    Components are added up step by step. After each step a pair can gain at most the product of
    its two remaining norms; rows without a pair that can still reach the threshold are dropped.
    """
    i, j = np.arange(len(a)), np.arange(len(b))
    total, done = np.zeros((len(a), len(b))), 0
    for step in (*[s for s in STEPS if s < a.shape[1]], a.shape[1]):
        if not total.size:
            break
        total += a[i, done:step] @ b[j, done:step].T
        rest_a, rest_b = (np.sqrt((x[:, step:] ** 2).sum(1)) for x in (a[i], b[j]))
        able = total + np.outer(rest_a, rest_b) >= threshold - ROUNDING
        rows, columns = able.any(1), able.any(0)
        i, j, total, done = i[rows], j[columns], total[np.ix_(rows, columns)], step
    x, y = np.nonzero(total >= threshold - ROUNDING)
    close = total[x, y] < threshold + ROUNDING
    x, y = i[x], j[y]
    close[close] = np.einsum("ij,ij->i", given_a[x[close]], given_b[y[close]]) < threshold
    return x[~close], y[~close]


def spanning_links(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ids as the links (x, y), one for each id but the smallest of a group."""
    ids, at = np.unique(np.concatenate([x, y]), return_inverse=True)
    x, y = at[: len(x)], at[len(x) :]
    root = np.arange(len(ids))
    while (root[x] != root[y]).any():
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (root != root[root]).any():
            root = root[root]
    joined = root != np.arange(len(ids))
    return ids[joined], ids[root[joined]]


def _compare(threshold: float, axes: dict[int, np.ndarray]):
    """Compare each block of a table with the blocks named in its ``others``."""

    def compare(table: pa.Table) -> pa.Table:
        blocks = {}
        for row in table.to_pylist():
            ids, copies = (np.frombuffer(row[x], np.int64) for x in ("ids", "copies"))
            given = np.frombuffer(row["given"]).reshape(len(ids), -1)
            blocks[row["block"]] = ids, copies, given, given @ axes[given.shape[1]], np.zeros(len(ids), np.int64)
        joined = np.zeros((2, 0), np.int64)
        for first, others in zip(table["block"].to_pylist(), table["others"].to_pylist()):
            ids_a, copies_a, given_a, a, links_a = blocks[first]
            for second in others:
                ids_b, copies_b, given_b, b, links_b = blocks[second]
                x, y = near_pairs(a, b, given_a, given_b, threshold)
                if first == second:
                    x, y = x[x < y], y[x < y]
                if len(x):
                    np.add.at(links_a, x, copies_b[y])
                    np.add.at(links_b, y, copies_a[x])
                    joined = np.hstack([joined, spanning_links(ids_a[x], ids_b[y])])
        u, v = spanning_links(*joined)
        ids, links = (np.concatenate([block[i] for block in blocks.values()]) for i in (0, 4))
        ids, links = ids[links > 0], links[links > 0]
        to = pa.array(np.concatenate([np.zeros(len(ids), np.int64), v]), mask=np.arange(len(ids) + len(u)) < len(ids))
        return pa.table([pa.array(np.concatenate([ids, u])), pa.array(np.concatenate([links, np.zeros(len(u), np.int64)])), to], ["id", "links", "linked"])

    return compare


def _in_bands(near: DataFrame, most: int) -> DataFrame:
    """Where each block goes to meet others: its ``block``, the two bands compared there, and the ``others`` it meets.

    ``near`` has pairs of blocks with their places ``nth`` and ``nth_b`` among the blocks of one label and length.
    Bands hold up to ``most`` blocks, fewer as long as there are too few pairs to keep all tasks busy.
    """
    size = max(1, min(most, int((near.count() / (4 * shuffle_partitions(near.sparkSession))) ** 0.5)))
    ends = F.array(F.struct("block", F.col("block_b").alias("other")), F.struct(F.col("block_b").alias("block"), F.lit(None).cast("long").alias("other")))
    bands = [F.floor(F.col(nth) / size).alias(band) for nth, band in (("nth", "band"), ("nth_b", "band_b"))]
    ends = near.select("label", "length", *bands, F.explode(ends).alias("end"))
    return ends.groupBy("label", "length", "band", "band_b", "end.block").agg(F.collect_list("end.other").alias("others"))


def near_vectors(vectors: DataFrame, threshold: float = 0.93, block_rows: int = 1024) -> DataFrame:
    """Near-duplicate groups of ``vectors`` (``vec_id``, ``embedding``, ``label``), one row per vector.

    Vectors with the same label and a cosine of at least ``threshold`` are linked. ``n_links`` counts
    the vectors linked directly, ``component_id`` is the smallest id reachable, and ``kept`` marks it.
    Vectors that are null, zero or hold a null or non-finite component link with nothing, nor do
    vectors without a label or of different lengths. Equal vectors are compared once, however many.
    Repeated rows are vectors of their own; a row without an id takes part in no comparison.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), v.alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("vector"))).where(square > 0)
    distinct = cut_lineage(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    unit = distinct.select(
        "label", "id", "copies", F.size("vector").alias("length"), F.transform("vector", lambda x: x / F.sqrt(square)).alias("unit")
    )
    axes = principal_axes(unit)
    leading = {n: axis[:, 0] for n, axis in axes.items()}

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            first = np.zeros(len(lengths))
            for n in np.unique(lengths).tolist():
                first[lengths == n] = matrix(batch.column("unit").filter(pa.array(lengths == n))) @ leading[n]
            yield pa.record_batch([*batch.columns, pa.array(first)], [*batch.schema.names, "lead"])

    led = unit.mapInArrow(lead, "label string, id long, copies long, length int, unit array<double>, lead double")
    ordered = led.repartitionByRange("label", "length", "lead").sortWithinPartitions("label", "length", "lead")
    blocks = cut_lineage(ordered.mapInArrow(_blocks(axes, block_rows), _BLOCK))
    places = Window.partitionBy("label", "length").orderBy("block")
    ranges = cut_lineage(blocks.select("block", "label", "length", "low", "high", F.row_number().over(places).alias("nth")))
    other = ranges.select("label", "length", *[F.col(c).alias(f"{c}_b") for c in ("block", "low", "high", "nth")])
    # unit vectors at least this close have squared distance at most 2 - 2 * threshold
    gap = F.zip_with(
        F.zip_with("low", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0))
    )
    distance = F.aggregate(gap, F.lit(0.0), lambda s, x: s + x * x)
    near = ranges.join(other, ["label", "length"]).where("block <= block_b").where(distance <= 2 - 2 * threshold + ROUNDING)
    near = cut_lineage(near.select("label", "length", "block", "block_b", "nth", "nth_b"))
    visits = _in_bands(near, BAND_BYTES // (8 * block_rows * max(axes, default=1)))
    tasks = ["label", "length", "band", "band_b"]
    tiles = visits.join(blocks.select("block", "ids", "copies", "given"), "block").repartition(shuffle_partitions(spark), *tasks)
    found = cut_lineage(tiles.groupBy(*tasks).applyInArrow(_compare(threshold, axes), "id long, links long, linked long"))
    groups = connected_components(found.where("linked IS NOT NULL").select(F.col("id").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(classes, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )

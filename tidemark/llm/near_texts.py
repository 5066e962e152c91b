"""Exact Jaccard join of documents by their word shingles.

1. Documents with equal shingle sets form a class; one of each class goes on.
2. A document with more shingles of its own than a similar partner could miss is ruled out. Seen
   shingles are counted over all documents through fingerprints packed by bucket.
3. The others' shingles are ranked, rarest first. Two similar sets share a shingle among their
   leading ones (the prefix filter), so documents with a common leading shingle and near sizes form
   families, and no link crosses families.
4. Within a family, index lists are read from the first set of fitting size on, and the overlaps of
   a set are derived from those of the set before it: only lists of shingles in which the two
   differ are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import rows_by_key, shingle_sets
from tidemark.llm.components import connected_components
from tidemark.llm.near_vectors import spanning_links
from tidemark.llm.tables import written
from tidemark.session import ship_package

#: Documents whose shingles travel together; their places fit 16 bits.
CHUNK = 2048
#: Sets of one family that are compared in one task.
BLOCK = 1024


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``width`` words; sets are similar when 100 * common >= percent * united."""

    width: int = 5
    percent: int = 80

    def missing(self, size):
        """Most shingles of a set of ``size`` that a similar set may lack."""
        return size - (self.percent * size + 99) // 100


def _describe(rule: Similarity):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for own in shingle_sets(batch.column("text"), rule.width):
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own) if len(own) else None)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())], ["doc_id", "n", "digest"])

    return describe


def _sets(rule: Similarity):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                sets = list(shingle_sets(part.column("text"), rule.width))
                yield pa.record_batch([part.column("doc_id"), pa.array([x.tobytes() for x in sets], pa.binary())], ["doc_id", "tokens"])

    return build


_PACKED = "chunk long, bucket long, tokens binary, owners binary, counts binary"
_PACKED_NAMES = [x.split()[0] for x in _PACKED.split(", ")]


def _packed(chunk, bucket, tokens, owners, counts=b"") -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array([v], t) for v, t in zip((chunk, bucket, tokens, owners, counts), types)], _PACKED_NAMES)


def _deal(rule: Similarity | None, share: float, buckets: int):
    """Send the shingles of each chunk of documents to buckets by their high bits.

    With a ``rule``, texts are read and a fixed ``share`` of all possible shingles goes on as 32-bit
    fingerprints; else sets are read and go on whole. One more row per chunk, for a bucket of its
    own, holds the documents and their sizes.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                if rule:
                    sets = list(shingle_sets(part.column("text"), rule.width))
                else:
                    sets = [np.frombuffer(x.as_py(), np.uint64) for x in part.column("tokens")]
                sizes = np.array([len(x) for x in sets], np.int64)
                tokens = np.concatenate(sets)
                owners = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
                del sets
                if share < 1:
                    drawn = (tokens & np.uint64(1023)) < int(1024 * share)
                    tokens, owners = tokens[drawn], owners[drawn]
                # the high 32 bits, scaled, give the bucket; the bits below tell shingles of a bucket apart
                place = (tokens >> np.uint64(32)) * np.uint64(buckets)
                bucket = (place >> np.uint64(32)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                sent = ((place & np.uint64(0xFFFFFFFF)) ^ (tokens & np.uint64(0xFFFFFC00))).astype(np.uint32) if share < 1 else tokens
                sent, owners = sent[order], owners[order]
                yield _packed(chunk, -1 - chunk, part.column("doc_id").to_numpy().tobytes(), sizes.tobytes())
                for b in np.flatnonzero(np.diff(cuts)).tolist():
                    yield _packed(chunk, b, sent[cuts[b] : cuts[b + 1]].tobytes(), owners[cuts[b] : cuts[b + 1]].tobytes())
                chunk += 1

    return deal


def _count(whole: bool):
    """Count every shingle of a bucket and answer each chunk.

    The answer names the owners of shingles seen once or, for ``whole`` shingles, those seen more
    often with their owners and counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in rows_by_key(batches, "bucket"):
            if bucket < 0:
                yield from (_packed(*(row[x] for x in _PACKED_NAMES)) for row in rows)
                continue
            parts = [np.frombuffer(row["tokens"], np.uint64 if whole else np.uint32) for row in rows]
            tokens = np.concatenate(parts)
            order = np.argsort(tokens)
            new = np.concatenate([[True], np.diff(tokens[order]) != 0])
            seen = np.empty(len(tokens), np.uint32)
            seen[order] = np.diff(np.flatnonzero(np.append(new, True)))[np.cumsum(new) - 1]
            ends = np.cumsum([len(x) for x in parts])
            for row, part, end in zip(rows, parts, ends.tolist()):
                own, owners = seen[end - len(part) : end], np.frombuffer(row["owners"], np.uint16)
                pick = own > 1 if whole else own == 1
                extra = (part[pick].tobytes(), owners[pick].tobytes(), own[pick].tobytes()) if whole else (b"", owners[pick].tobytes(), b"")
                yield _packed(row["chunk"], bucket, *extra)

    return count


def _split_answers(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, list[dict]]:
    head = next(row for row in rows if row["bucket"] < 0)
    return np.frombuffer(head["tokens"], np.int64), np.frombuffer(head["owners"], np.int64), [row for row in rows if row["bucket"] >= 0]


def _possible(rule: Similarity):
    """Documents that may have a similar partner: few enough shingles seen nowhere else."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in rows_by_key(batches, "chunk"):
            ids, sizes, answers = _split_answers(rows)
            alone = sum((np.bincount(np.frombuffer(r["owners"], np.uint16), minlength=len(ids)) for r in answers), np.zeros(len(ids), np.int64))
            yield pa.record_batch([pa.array(ids[(alone <= rule.missing(sizes)) & (sizes > 0)])], ["doc_id"])

    return possible


def _leading(rule: Similarity):
    """Leading shingles, rarest first, of each document; those seen once are counted and left out."""

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in rows_by_key(batches, "chunk"):
            ids, sizes, answers = _split_answers(rows)
            if not answers:
                continue
            tokens, owners, counts = (np.concatenate([np.frombuffer(r[c], t) for r in answers]) for c, t in (("tokens", np.uint64), ("owners", np.uint16), ("counts", np.uint32)))
            order = np.lexsort((tokens, counts, owners))
            tokens, owners = tokens[order], owners[order]
            shared = np.bincount(owners, minlength=len(ids))
            rank = np.arange(len(owners)) - np.repeat(np.cumsum(shared) - shared, shared) + (sizes - shared)[owners]
            lead = rank <= rule.missing(sizes)[owners]
            tokens, owners = tokens[lead].view(np.int64), owners[lead]
            yield pa.record_batch([tokens, ids[owners], sizes[owners]], ["token", "doc_id", "n"])

    return leading


def _exchange(rows: DataFrame, deal, count, gather, schema: str) -> DataFrame:
    counted = rows.mapInArrow(deal, _PACKED).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, _PACKED)
    return counted.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(gather, schema)


def similar_pairs(sets: list[np.ndarray], rule: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """All similar pairs (i < j) of ``sets``, which stand in order of size.

    The index has one sorted list of places per shingle. For each set, lists are read only between
    the first and last place of fitting size. Where the set before it holds most of the same
    shingles, its overlaps are taken over and corrected by the lists of the shingles that differ.
    """
    count, sizes = len(sets), np.array([len(x) for x in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    index = np.sort(tokens * count + np.repeat(np.arange(count), sizes))
    places = index % count
    own = np.split(tokens, np.cumsum(sizes)[:-1])
    last = np.searchsorted(sizes, sizes * 100 // rule.percent, "right")

    def overlaps(wanted: np.ndarray, start: int, end: int) -> np.ndarray:
        """How many of the ``wanted`` shingles each set from ``start`` to ``end`` holds."""
        a, b = np.searchsorted(index, wanted * count + start), np.searchsorted(index, wanted * count + end)
        lengths = b - a
        at = np.repeat(a - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))
        return np.bincount(places[at], minlength=end)[start:end]

    found, before, reach, answers = [], None, 0, np.zeros(0, np.int64)
    for i in range(count):
        start, end = i + 1, int(last[i])
        if end <= start:
            before = None
            continue
        now = own[i]
        gone = new = None
        if before is not None:
            gone, new = np.setdiff1d(before, now, True), np.setdiff1d(now, before, True)
        if gone is not None and len(gone) + len(new) < len(now) // 2:
            taken = answers[1 : reach - start + 1]  # overlaps of the set before with the same places
            taken = taken - overlaps(gone, start, reach) + overlaps(new, start, reach)
            answers = np.concatenate([taken, overlaps(now, reach, end)]) if end > reach else taken
        else:
            answers = overlaps(now, start, end)
        before, reach = now, max(end, reach) if len(answers) > end - start else end
        hit = np.flatnonzero(100 * answers >= rule.percent * (sizes[i] + sizes[start : start + len(answers)] - answers))
        found.append((np.full(len(hit), i), hit + start))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _join(rule: Similarity):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in rows_by_key(batches, "tile"):
            rows.sort(key=lambda row: len(row["tokens"]))
            ids = np.array([row["doc_id"] for row in rows], np.int64)
            i, j = similar_pairs([np.frombuffer(row["tokens"], np.uint64) for row in rows], rule)
            if len(i):
                yield pa.record_batch(list(spanning_links(ids[i], ids[j])), ["a", "b"])

    return join


def _tiles(families: DataFrame) -> DataFrame:
    """``doc_id`` and the tiles in which it is compared; every two documents of a family and of near size meet in one.

    A family of up to ``BLOCK`` documents is one tile. A larger one is cut into blocks by hash, and
    each two blocks make a tile.
    """
    blocks = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("own")))
    tile = F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other"))
    return families.join(blocks, "family").withColumn("own", own).withColumn("other", F.explode(others)).select("doc_id", tile.alias("tile"))


def near_texts(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Groups of similar documents: ``doc_id``, ``n_shingles``, ``component_id`` for every row.

    Words are runs without white space, with A-Z in lower case. A text with fewer than ``rule.width``
    words has its whole word sequence as its one shingle; a null text or one without words has no
    shingle and links with nothing. ``component_id`` is the smallest id reachable through similar
    documents, the document itself included. Rows that share an id are one document. A row without an
    id takes the component of the texts with its shingles, if any has an id, and else null.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where("doc_id IS NOT NULL")
    described = written(texts.mapInArrow(_describe(rule), "doc_id long, n long, digest binary"), "shingle_digests")
    classes = described.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"))

    share = min(1.0, 2.5 * (100 - rule.percent) / 100)
    possible = _exchange(named, _deal(rule, min(share, 0.999), buckets), _count(False), _possible(rule), "doc_id long")
    chosen = written(possible.join(classes, F.col("doc_id") == F.col("first"), "left_semi"), "possible_documents")
    sets = written(named.join(chosen, "doc_id").mapInArrow(_sets(rule), "doc_id long, tokens binary"), "shingle_sets")

    leading = written(_exchange(sets, _deal(None, 1, buckets), _count(True), _leading(rule), "token long, doc_id long, n long"), "leading_shingles")
    # sizes of one band are within the threshold of each other; similar sizes differ by one band at most
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / rule.percent)) + 1e-9).alias("band")
    listed = leading.select("token", "doc_id", band)
    heads = listed.groupBy("token", "band").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("listed"))
    after = Window.partitionBy("token").orderBy("band")
    next_band = heads.withColumns({"next": F.lead("band").over(after), "b": F.lead("head").over(after)}).where("next = band + 1")
    stars = listed.join(heads.where("listed > 1"), ["token", "band"]).select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    families = connected_components(stars.union(next_band.select(F.col("head").alias("a"), "b")))
    tiles = _tiles(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")))
    compared = sets.join(tiles, "doc_id").repartition("tile").sortWithinPartitions("tile")
    links = connected_components(compared.mapInArrow(_join(rule), "a long, b long"))

    grouped = classes.join(links, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("component", "first").alias("component"))
    return described.join(grouped, "digest", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))

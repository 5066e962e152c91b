"""Remove every byte that lies in a long string which also starts earlier in the corpus.

The suffixes of all texts, read to a fixed depth, are dealt with one bucket at a time, so that no
step holds more than a bucket. A suffix's bucket is given by a sample of positions that covers all
long strings: of the short strings inside the first ``length`` bytes, the one with the smallest
fingerprint. Equal suffixes have the same sample whatever their offsets, so they share a bucket,
and neighbouring suffixes with one sample form a span.

1. Spans that are equal as a whole are settled by their fingerprints: all but the first are repeats.
2. Different spans of one sample send their bytes to its bucket, where their suffixes are grouped;
   every suffix but the first of a group is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import Fingerprints, rows_by_key, utf8_parts
from tidemark.llm.tables import written
from tidemark.session import ship_package

#: Bytes of the short strings whose fingerprints choose the sample.
SHORT = 24
#: Longer texts are read in pieces of so many bytes, which overlap by one string.
PIECE = 1 << 16
#: The low bits of a fingerprint give way to a position in the piece: the leftmost of equal ones is chosen.
PLACE = np.uint64(17)

_SPANS = "bucket long, sample binary, span binary, doc binary, start binary, count binary"
_BYTES = "bucket long, sample binary, doc binary, start binary, count binary, bytes binary"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def text_spans(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Sample, span fingerprint, first position and number of positions of each span of a text.

    Together the spans hold every position at which a string of ``length`` bytes starts. The strings
    of one span share one place of the sample, so no two of them are equal.
    """
    parts = []
    for at in range(0, max(len(data) - length + 1, 0), PIECE):
        prints = Fingerprints(data[at : at + PIECE + length - 1])
        short = prints.every(SHORT) >> PLACE << PLACE
        chosen = _sliding_least(short | np.arange(len(short), dtype=np.uint64), length - SHORT + 1)
        start = np.flatnonzero(np.diff(chosen, prepend=~chosen[:1]))
        end = np.append(start[1:], len(chosen))
        parts.append((chosen[start] >> PLACE, prints.of(start, end + length - 1), start + at, end - start))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2


def _row(values, names: str) -> pa.RecordBatch:
    fields = [x.split() for x in names.split(", ")]
    return pa.record_batch([pa.array([v], pa.int64() if kind == "long" else pa.binary()) for v, (_, kind) in zip(values, fields)], [n for n, _ in fields])


def _deal(bucket: np.ndarray, columns: tuple[np.ndarray, ...]) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """The columns' rows of each bucket, and which rows they are."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        rows = order[a:b]
        yield int(bucket[rows[0]]), [c[rows] for c in columns], rows


def _bucket(sample: np.ndarray, buckets: int) -> np.ndarray:
    return ((sample * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _send_spans(length: int, buckets: int, texts: int = 4096):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, texts):
                part = batch.slice(at, texts)
                data, offsets = utf8_parts(part.column("text"))
                found = [text_spans(data[a:b], length) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                sample, span, start, count = (np.concatenate(x) for x in zip(*found))
                docs = np.repeat(part.column("doc_id").to_numpy(), [len(x[0]) for x in found])
                columns = (sample, span, docs, start, count.astype(np.int32))
                for bucket, own, _ in _deal(_bucket(sample, buckets), columns):
                    yield _row((bucket, *(x.tobytes() for x in own)), _SPANS)

    return send


def _columns(rows: list[dict], kinds: dict[str, type]) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(row[name], kind) for row in rows]) for name, kind in kinds.items()]


_KINDS = {"sample": np.uint64, "doc": np.int64, "start": np.int64, "count": np.int32}


def _settle_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that repeat an earlier equal span, and those that share a sample with different ones (``open``)."""
    for _, rows in rows_by_key(batches, "bucket"):
        sample, doc, start, count, span = _columns(rows, _KINDS | {"span": np.uint64})
        order = np.lexsort((start, doc, span, sample))
        sample, span, doc, start, count = (x[order] for x in (sample, span, doc, start, count))
        new_sample = np.append(True, sample[1:] != sample[:-1])
        first = new_sample | np.append(True, span[1:] != span[:-1])
        group = np.cumsum(new_sample) - 1
        unlike = np.bincount(group, first)[group] > 1
        earliest = np.flatnonzero(first)[np.cumsum(first) - 1]
        again = (doc != doc[earliest]) | (start != start[earliest])  # not just another row of the same document
        told = again | first & unlike
        yield pa.record_batch([doc[told], start[told], count[told], ~again[told]], ["doc_id", "start", "count", "open"])


def _send_bytes(length: int, buckets: int):
    """The bytes of open spans, by bucket; a row of the input has a text and the spans told of it."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                data, offsets = utf8_parts(part.column("text"))
                told = part.column("spans")
                sizes = np.diff(told.offsets.to_numpy())
                spans = told.flatten()
                start, count = (spans.field(x).to_numpy().astype(np.int64) for x in ("start", "count"))
                docs, begin = np.repeat(part.column("doc_id").to_numpy(), sizes), np.repeat(offsets[:-1], sizes) + start
                # all positions of a span have its sample: take it from the first string
                sample = np.empty(len(start), np.uint64)
                for k in range(0, len(start), 8192):
                    strings = data[begin[k : k + 8192, None] + np.arange(length)]
                    prints = Fingerprints(strings.ravel()).every(SHORT)
                    inside = np.arange(len(strings))[:, None] * length + np.arange(length - SHORT + 1)
                    sample[k : k + 8192] = prints[inside].min(1) >> PLACE
                lengths = count + length - 1
                for bucket, own, rows in _deal(_bucket(sample, buckets), (sample, docs, start, count.astype(np.int32))):
                    held = b"".join([data[a:b].tobytes() for a, b in zip(begin[rows].tolist(), (begin[rows] + lengths[rows]).tolist())])
                    yield _row((bucket, *(x.tobytes() for x in own), held), _BYTES)

    return send


def _settle_strings(length: int):
    """Group the suffixes of a bucket's spans to their depth and tell the stretches covered by repeats."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in rows_by_key(batches, "bucket"):
            sample, doc, start, count = _columns(rows, _KINDS)
            data = np.frombuffer(b"".join(row["bytes"] for row in rows), np.uint8)
            del rows
            lengths = count + np.int64(length - 1)
            begin, counts = np.cumsum(lengths) - lengths, count.astype(np.int64)
            inner = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
            place = np.repeat(begin, counts) + inner
            prints = Fingerprints(data).of(place, place + length)
            order = np.lexsort((start, doc))  # spans from the earliest on, so that the first of equal suffixes comes first
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            by = np.lexsort((inner, np.repeat(rank, counts), prints))
            owner = np.repeat(np.arange(len(counts)), counts)
            new = np.append(True, prints[by][1:] != prints[by][:-1])
            earliest = by[np.flatnonzero(new)[np.cumsum(new) - 1]]
            repeat = np.empty(len(by), bool)
            at = start[owner] + inner
            repeat[by] = (doc[owner[by]] != doc[owner[earliest]]) | (at[by] != at[earliest])
            edge = np.append(True, (repeat[1:] != repeat[:-1]) | (owner[1:] != owner[:-1]))
            a = np.flatnonzero(edge)
            b = np.append(a[1:], len(repeat))
            a, b = a[repeat[a]], b[repeat[a]]
            yield pa.record_batch([doc[owner[a]], at[a], (b - a).astype(np.int32)], ["doc_id", "start", "count"])

    return settle


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                data, offsets = utf8_parts(part.column("text"))
                spans, kept = [], []
                for a, b, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), part.column("spans")):
                    own = data[a:b]
                    if not found.is_valid or not len(found.values):
                        spans.append([])
                        kept.append(own.tobytes())
                        continue
                    start, count = (found.values.field(x).to_numpy() for x in ("start", "count"))
                    change = np.bincount(start, minlength=len(own) + 1) - np.bincount(start + count + length - 1, minlength=len(own) + 1)
                    gone = np.cumsum(change)[: len(own)] > 0
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                    spans.append([{"start": x, "end": y} for x, y in edges.tolist()])
                    kept.append(own[~gone].tobytes())
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed_spans", "kept"])

    return cut


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed_spans`` and ``kept`` of every whole text, as UTF-8 bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a document
    with a smaller id, or further ahead in the same one. Overlaps count, and strings never run from
    one document into the next. ``removed_spans`` are the longest removed runs (``start``, ``end``)
    and ``kept`` has the other bytes, which need not be whole characters. Null and short texts stay as
    they are, and so do rows without an id. Rows that share an id are one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def by_bucket(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket")

    sent = by_bucket(texts.where("doc_id IS NOT NULL").mapInArrow(_send_spans(length, buckets), _SPANS))
    told = written(sent.mapInArrow(_settle_spans, "doc_id long, start long, count int, open boolean"), "span_repeats")
    spans = F.collect_list(F.struct("start", "count")).alias("spans")
    opened = texts.join(told.where("open").groupBy("doc_id").agg(spans), "doc_id")
    settled = by_bucket(opened.mapInArrow(_send_bytes(length, buckets), _BYTES)).mapInArrow(_settle_strings(length), "doc_id long, start long, count int")
    repeats = told.where("NOT open").drop("open").union(settled).groupBy("doc_id").agg(spans)
    result = "doc_id long, n_bytes long, removed_spans array<struct<start long, end long>>, kept binary"
    return texts.join(repeats, "doc_id", "left").mapInArrow(_cut(length), result)

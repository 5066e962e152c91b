"""Draw the documents that look most like a target collection, by importance resampling.

Words fall into hashed buckets, and each bucket's gain compares its share in the target with its
share in the documents. A document's mean gain plus seeded noise is its score, and the highest scores
are drawn. A radix sort over the digits of score and id gives every document its exact rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.llm.words import LETTERS_AND_DIGITS, CodedWords, byte_slices, coded_words
from tidemark.session import cut_lineage, ship_package

#: Bytes of text whose words a task codes at a time.
_CHUNK = 8 << 20
#: Bits sorted by one pass, and rows that a pass counts and ranks together.
_DIGIT_BITS = 11
_BLOCK_ROWS = 16_384


def _bucketed(words: CodedWords, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words up to ``longest``: the runs' buckets, and the runs before each text."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    single = words.vocabulary.take(pa.array(words.codes)) if longest > 1 else None
    for width in range(1, longest + 1):
        if width == 1:
            codes, runs, own = words.codes, words.vocabulary, text
        else:
            count = max(len(text) - width + 1, 0)
            whole = text[:count] == text[width - 1 :]
            space = pa.scalar(b" ", pa.large_binary())
            joined = pc.binary_join_element_wise(*(single.slice(k, count).filter(pa.array(whole)) for k in range(width)), space).dictionary_encode()
            codes, runs, own = joined.indices.to_numpy(), joined.dictionary, text[:count][whole]
        hashed = np.fromiter((zlib.crc32(run) % buckets for run in runs.to_pylist()), np.int64, len(runs))
        yield hashed[codes], np.searchsorted(own, np.arange(len(words.bounds)))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """Word runs in each bucket over all of ``texts`` (``text``); that many numbers reach the driver."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in byte_slices(batches, "text", _CHUNK):
            for found, _ in _bucketed(coded_words(batch.column("text"), LETTERS_AND_DIGITS), longest, buckets):
                counts += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents, rounded down.

    Every bucket counts one run more than it has, so that none is empty.
    """
    s_all, t_all = (float(counts.sum() + len(counts)) for counts in (documents, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weighed(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", _CHUNK):
            words = coded_words(batch.column("text"), LETTERS_AND_DIGITS)
            features, total = np.zeros((2, batch.num_rows), np.int64)
            for found, bounds in _bucketed(words, longest, len(gain)):
                features += np.diff(bounds)
                total += np.diff(np.concatenate([[0], np.cumsum(gain[found])])[bounds])
            columns = [batch.column("doc_id"), *(pa.array(c) for c in (np.diff(words.bounds), features, total // np.maximum(features, 1)))]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _digits(rows: DataFrame, keys: list[str]) -> list:
    """Digits of the keys' values, least significant first; digits that all rows share are left out."""
    ends = rows.agg(*[end(k) for k in keys for end in (F.min, F.max)]).first()
    digits = []
    for key, low, high in reversed(list(zip(keys, ends[::2], ends[1::2]))):
        if low is None:
            continue
        # from the lowest value up, or with the sign bit flipped if that distance needs all 64 bits
        wide = high - low >= 1 << 63
        value = F.col(key).bitwiseXOR(F.lit(-(1 << 63))) if wide else F.col(key) - F.lit(low)
        for shift in range(0, 64 if wide else (high - low).bit_length(), _DIGIT_BITS):
            digits.append(F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1)))
    return digits


def radix_places(rows: DataFrame, keys: list[str], block_rows: int = _BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2... in ascending order of the integer ``keys`` (the first leads).

    Each pass sorts by one digit and keeps the order of the passes before among equal digits. Rows lie
    in blocks; a row's new place is the number of rows with smaller digits, plus those with its
    digit in earlier blocks, plus those before it in its own. So no task sorts more than a block. Rows
    with equal keys take neighbouring places. Keys aren't null.
    """
    spark, columns = rows.sparkSession, rows.columns
    placed = cut_lineage(rows.select("*", F.spark_partition_id().cast("long").alias("_block"), F.monotonically_increasing_id().alias("place")))
    # without digits all rows are equal; one pass still numbers them
    for digit in _digits(placed, keys) or [F.lit(0).cast("long")]:
        within = Window.partitionBy("_block", "_digit").orderBy("place")
        local = placed.withColumn("_digit", digit).withColumn("_local", F.row_number().over(within) - 1)
        sizes = placed.groupBy("_block", digit.alias("_digit")).agg(F.count(F.lit(1)).alias("_n"))
        totals = sizes.groupBy("_digit").agg(F.sum("_n").alias("n")).toPandas().sort_values("_digit")
        smaller = [(int(d), int(n)) for d, n in zip(totals["_digit"], totals["n"].cumsum() - totals["n"])]
        starts = F.broadcast(spark.createDataFrame(smaller, "_digit long, _smaller long"))  # one row for each value of a digit
        earlier = F.coalesce(F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        offsets = sizes.withColumn("_earlier", earlier).join(starts, "_digit").select("_block", "_digit", (F.col("_smaller") + F.col("_earlier")).alias("_offset"))
        moved = local.join(offsets, ["_block", "_digit"]).select(*columns, (F.col("_offset") + F.col("_local")).alias("place"))
        placed = cut_lineage(moved.withColumn("_block", F.floor(F.col("place") / block_rows)))
    return placed.select(*columns, "place")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Weight, score and rank of every document of ``docs`` (``doc_id``, ``text``) towards ``target`` (``text``).

    Features are runs of 1 to ``longest`` words (digits, letters and non-ASCII characters; A-Z count as
    a-z). ``weight`` is their mean gain, rounded down, 0 without any. ``score`` adds Gumbel noise that
    depends on ``seed`` and ``doc_id`` only, so that drawing the highest scores samples without
    replacement in proportion to the weights. Of the documents with ``min_words`` words or more,
    ``percent`` in a hundred (rounded down) are drawn; they have a ``rank``, ties going to the smaller
    ``doc_id``. A null text has no words. Each repeated row counts and is ranked by itself; a row
    without an id gets the noise of an empty one and is ranked after equal scores.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_by.cast("double") + 0.5) / 4294967296.0)))
    scored = written(_weighed(docs, gain, longest).withColumn("score", F.col("weight") + noise), "document-scores")
    enough = F.col("n_words") >= min_words
    sizes = scored.where(enough).agg(F.count(F.lit(1)), F.max("score")).first()
    keyed = scored.where(enough).withColumn("_fall", F.lit(sizes[1] or 0) - F.col("score"))
    keyed = keyed.withColumn("_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    drawn = F.when(F.col("place") < percent * sizes[0] // 100, F.col("place") + 1)
    result = ["doc_id", "n_features", "weight", "score"]
    ranked = radix_places(keyed, ["_fall", "_id"]).select(*result, drawn.alias("rank"))
    return ranked.union(scored.where(~enough).select(*result, F.lit(None).cast("long").alias("rank")))

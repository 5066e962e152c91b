"""Remove runs of sentences and lines that an earlier document, or an earlier place, already has.

Texts are cut into units at line ends and at sentence ends. Neighbouring units that are long enough
together form passages, of which the shortest are hashed; a long unit is a passage of its own. The
digests are grouped over all documents, and each digest's first occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ship_package

#: A unit ends with its line, or after punctuation that white space follows; that space belongs to it.
#: Chinese and Japanese full stops end it without a space, with the quotes and brackets they close.
_UNIT = re.compile(r"[^\n.!?。！？｡]++(?:[.!?]++(?=\S)[^\n.!?。！？｡]*+)*+[.!?。！？｡]*+[」』”’）]*+\s*+")
#: Letters of scripts that put no spaces between words: about two (Chinese, Japanese) or four (Thai,
#: Lao, Burmese, Khmer) make a word. The latter mark the ends of sentences by spaces.
_TWO_A_WORD = "\u2e80-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff"
_FOUR_A_WORD = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
_UNSPACED = re.compile(f"[{_TWO_A_WORD}{_FOUR_A_WORD}]")
_FOUR = re.compile(f"[{_FOUR_A_WORD}]")
_SENTENCE_SPACE = re.compile(rf"(?<=[{_FOUR_A_WORD}])\s+(?=[{_FOUR_A_WORD}])")


def _length(unit: str) -> float:
    """Words of a unit, also if some of its scripts have no spaces."""
    spaced, letters = _UNSPACED.subn(" ", unit)
    return len(spaced.split()) + letters / 2 - len(_FOUR.findall(unit)) / 4


def _cut(text: str) -> list[tuple[list[str], float, int, int]]:
    """Words, length in words, start and end of each unit that is not blank."""
    unspaced = not text.isascii() and _UNSPACED.search(text) is not None
    units = []
    for found in _UNIT.finditer(text):
        inner = [m.end() for m in _SENTENCE_SPACE.finditer(found[0])] if unspaced else []
        for start, end in zip([0, *inner], [*inner, len(found[0])]):
            unit = found[0][start:end]
            if words := unit.lower().split():
                units.append((words, _length(unit) if unspaced else len(words), found.start() + start, found.start() + end))
    return units


def _passages(lengths: list[float], least: float) -> list[tuple[int, int]]:
    """First and last unit of the shortest passages of ``least`` words from each unit on, and up to each unit.

    Together they cover every unit of any passage that is long enough.
    """
    found = set()
    for unit, length in enumerate(lengths):
        for step, stop in ((1, len(lengths)), (-1, -1)):
            total, last = length, unit
            while total < least and last + step != stop:
                last += step
                total += lengths[last]
            if total >= least:
                found.add((min(unit, last), max(unit, last)))
    return sorted(found)


#: Place of a passage in characters, and the words before its start and its end.
_PASSAGE = "digest binary, doc_id long, start int, end int, words_before float, words_to_end float"
_PASSAGE_NAMES = [part.split()[0] for part in _PASSAGE.split(", ")]


def _hashed(min_words: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                rows: tuple[list, ...] = ([], [], [], [], [], [])
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    units = _cut(text.as_py() or "")
                    words = [0, *accumulate(u[1] for u in units)]
                    for first, last in _passages([u[1] for u in units], min_words):
                        own = units[first : last + 1]
                        digest = xxhash.xxh3_128_digest(" ".join([w for u in own for w in u[0]]))
                        for column, value in zip(rows, (digest, doc_id, own[0][2], own[-1][3], words[first], words[last + 1])):
                            column.append(value)
                types = (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.float32(), pa.float32())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(rows, types)], _PASSAGE_NAMES)

    return hashed


def repeated_spans(docs: DataFrame, min_words: int = 6, min_run: int = 30) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``end`` in characters, in order) of each document's repeated passages.

    A unit is repeated if it belongs to a passage of whole neighbouring units, ``min_words`` words or
    more in all, and an equal passage, apart from case and white space, stands in a document with a
    smaller ``doc_id`` or wholly further ahead in the same one. Shorter passages are common phrases
    and never count. In scripts without spaces, letters are counted instead of words (two Chinese or
    Japanese, four Thai, Lao, Burmese or Khmer ones for a word). Documents without repeated units
    have no row. Passages that overlap or follow each other directly make one span, which counts if it
    has ``min_run`` words. The larger a corpus, the more ordinary sentences stand in it twice by
    chance; they stay out this way.

    Texts are hashed twice, since a stored table of all passages would be as large as the texts.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    passages = texts.mapInArrow(_hashed(min_words), _PASSAGE)
    first = F.min(F.struct("doc_id", "start", "end"))
    repeated = passages.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = passages.join(repeated, "digest").where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.end")))
    along = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opened = later.select("doc_id", "start", "end", "words_before", "words_to_end", F.when(F.col("start") <= reached, 0).otherwise(1).alias("opens"))
    numbered = opened.withColumn("span", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    words = F.max("words_to_end") - F.min("words_before")
    spans = numbered.groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), words.alias("words")).where(F.col("words") >= min_run)
    return spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, min_words: int = 6, min_run: int = 30) -> DataFrame:
    """``docs`` with its columns, ``text`` without long repeated runs, and ``removed_spans``.

    Repeated passages go where they add up to an unbroken run of ``min_run`` words (see ``repeated_spans``). Spans are offsets in the text as it was; what stays is joined in order. Texts without repeats,
    null and empty texts stay as they are, with no spans. Rows that share an id are treated as one
    document; a row without an id stays whole. A column named ``removed_spans`` is replaced.
    """
    spans = repeated_spans(docs, min_words, min_run).select(F.col("doc_id").alias("id"), "spans")
    text, found = F.col("row.text"), F.col("spans")  # the row stays whole, so that no column names clash
    kept = F.transform(
        F.sequence(F.lit(0), F.size(found)),
        lambda i: F.struct(
            F.when(i == 0, 0).otherwise(F.get(found, i - 1)["end"]).alias("start"), F.coalesce(F.get(found, i)["start"], F.length(text)).alias("end")
        ),
    )
    shorter = F.array_join(F.transform(kept, lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"])), "")
    joined = docs.select(F.struct("*").alias("row")).join(spans, F.col("row.doc_id") == F.col("id"), "left")
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns["text"] = F.when(found.isNull(), text).otherwise(shorter)
    columns["removed_spans"] = F.coalesce(found, F.array().cast("array<struct<start:int,end:int>>"))
    return joined.select(*[value.alias(name) for name, value in columns.items()])

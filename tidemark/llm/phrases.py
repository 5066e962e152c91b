"""Find word sequences that stand together more often than their parts.

Every place where a word stands begins a suffix, cut after a few words. The suffixes are dealt to
groups by their first words: prefixes that a group's memory can hold are packed together, and more
frequent ones are extended by a word until they fit. Each group sorts its suffixes into a tree of
its own and reads the count of every phrase from the totals of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import mix
from tidemark.llm.tables import written
from tidemark.llm.words import byte_set, byte_slices, coded_words
from tidemark.session import ship_package, shuffle_partitions

#: Phrases don't run across these characters: . , ; : ! ? and line ends.
_BREAKS = byte_set(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
_WORD = ~(_BREAKS | byte_set((0x09, 0x09), (0x20, 0x20)))
#: Bytes of text whose suffixes a task sorts at a time.
_CHUNK = 6 << 20
#: Prefix cells for each group; more cells fill the groups more evenly.
_CELLS_A_GROUP = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Suffixes:
    """The suffixes of some texts of one language: a column of word codes for each place in them.

    Code 0 stands for the end of the piece of text, and ``vocabulary[c - 1]`` for the word of code c.
    """

    def __init__(self, texts: pa.Array, lang: str, longest: int):
        words = coded_words(texts, _WORD)
        self.vocabulary = words.vocabulary
        piece = np.searchsorted(np.flatnonzero(_BREAKS[words.data]), words.starts)
        self.columns = [words.codes + 1]
        for ahead in range(1, longest):
            column = np.zeros_like(words.codes)
            same = piece[ahead:] == piece[:-ahead]
            column[: len(same)][same] = words.codes[ahead:][same] + 1
            self.columns.append(column)
        digests = (xxhash.xxh3_64_intdigest(w) for w in self.vocabulary.to_pylist())
        self._word_hash = np.concatenate([np.zeros(1, np.uint64), np.fromiter(digests, np.uint64, len(self.vocabulary))])
        self._seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))

    def cells(self, depth: int, cells: int) -> np.ndarray:
        """A cell for every suffix, which those with the same first ``depth`` words share."""
        hashed = np.full(len(self.columns[0]), self._seed)
        for column in self.columns[:depth]:
            hashed = mix(hashed * _STEP + self._word_hash[column])
        return (hashed % np.uint64(cells)).astype(np.int64)

    def groups(self, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Group of every suffix (-1: its prefix needs another word) and the length of the prefix that decides."""
        group, depth = np.full(len(self.columns[0]), -1), np.zeros(len(self.columns[0]), np.int8)
        for level, table in enumerate(levels, 1):
            open_ = group < 0
            group[open_] = table[self.cells(level, len(table))[open_]]
            depth[open_] = level
        return group, depth


def _by_language(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[str, Suffixes]]:
    for batch in byte_slices(batches, "text", _CHUNK):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            yield lang, Suffixes(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"), lang, longest)


def _sort_keys(columns: list[np.ndarray]) -> np.ndarray:
    """One integer for each row of ``columns``; they compare as the rows do, first column first."""
    key, size = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        width = int(column.max(initial=0)) + 1
        if size * width >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            size = len(key) + 1
        key = key * width + column
        size *= width
    return key


def _prefix_groups(texts: DataFrame, longest: int, budget: int) -> list[np.ndarray]:
    """For each prefix length, the group of every cell; -1 where the prefixes need another word.

    Frequent prefixes are counted again with a word more until each fits ``budget``. At full length
    they needn't fit, since a task sends equal suffixes as one. Eight numbers for each group reach
    the driver, in one table for each prefix length.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = _CELLS_A_GROUP * (1 + total // (4 * budget))
    levels: list[np.ndarray] = []
    groups = 0
    while len(levels) < longest:

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(cells, np.int64)
            for _, suffixes in _by_language(batches, longest):
                at = suffixes.cells(len(levels) + 1, cells)
                counts += np.bincount(at[suffixes.groups(levels)[0] < 0] if levels else at, minlength=cells)
            found = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(found), pa.array(counts[found])], ["cell", "n"])

        found = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(cells, np.int64)
        counts[found["cell"]] = found["n"]
        fits = counts <= budget if len(levels) + 1 < longest else np.ones(cells, bool)
        packed = np.cumsum(np.where(fits, counts, 0)) // budget
        levels.append(np.where(fits, groups + packed, -1))
        groups += int(packed[-1]) + 1
        if fits.all():
            break
    return levels


def _sorted_suffixes(longest: int, levels: list[np.ndarray]):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, suffixes in _by_language(batches, longest):
            group, depth = suffixes.groups(levels)
            key = _sort_keys([group, *suffixes.columns])
            order = np.argsort(key)
            first = np.flatnonzero(np.diff(key[order], prepend=-1))
            times = np.diff(first, append=len(order)).astype(np.uint32)
            kept = order[first]
            group, depth = group[kept], depth[kept]
            columns = [c[kept] for c in suffixes.columns]
            edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            for start, end in zip(edges[:-1], edges[1:]):
                used, codes = np.unique(np.concatenate([[0], *(c[start:end] for c in columns)]), return_inverse=True)
                codes = codes[1:].astype(_code_type(len(used)))
                row = (int(group[start]), int(depth[start]), lang, suffixes.vocabulary.take(pa.array(used[1:] - 1)).to_pylist(), codes.tobytes(), times[start:end].tobytes())
                yield pa.record_batch([pa.array([value], t) for value, t in zip(row, _BLOCK_TYPES)], _BLOCK_NAMES)

    return blocks


_BLOCK = "part long, depth int, lang string, words array<binary>, codes binary, times binary"
_BLOCK_NAMES = ["part", "depth", "lang", "words", "codes", "times"]
_BLOCK_TYPES = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.binary()), pa.binary(), pa.binary()]


def _code_type(words: int) -> type:
    return np.uint16 if words <= 1 << 16 else np.uint32


def _subtrees(longest: int, min_count: int):
    """Counts of the phrases of one group, from the sorted suffixes of its blocks."""

    def counted(blocks: pa.Table) -> pa.Table:
        out: list[tuple] = []
        for lang in pc.unique(blocks.column("lang")).to_pylist():
            own = blocks.filter(pc.equal(blocks.column("lang"), lang))
            coded = pc.list_flatten(own.column("words")).combine_chunks().dictionary_encode()
            shared, vocabulary = coded.indices.to_numpy() + 1, coded.dictionary
            parts, times, at = [], [], 0
            for size, codes, counts in zip(pc.list_value_length(own.column("words")).to_pylist(), own.column("codes").to_pylist(), own.column("times").to_pylist()):
                lookup = np.concatenate([[0], shared[at : at + size]]).astype(np.int32)
                parts.append(lookup[np.frombuffer(codes, _code_type(size + 1))].reshape(longest, -1))
                times.append(np.frombuffer(counts, np.uint32))
                at += size
            columns, n = np.concatenate(parts, axis=1), np.concatenate(times).astype(np.int64)
            order = np.argsort(_sort_keys(list(columns)))
            columns, n = columns[:, order], n[order]
            out.append((lang, b"", int(n.sum())))
            split_by = own.column("depth")[0].as_py()  # phrases shorter than the group's prefixes continue in other groups
            opens = np.zeros(len(n), bool)
            opens[0] = True
            for depth in range(1, longest + 1):
                opens[1:] |= columns[depth - 1, 1:] != columns[depth - 1, :-1]
                first = np.flatnonzero(opens)
                totals = np.add.reduceat(n, first)
                kept = (columns[depth - 1, first] > 0) & ((totals >= min_count) | (depth < split_by))
                words = [vocabulary.take(pa.array(columns[d, first[kept]] - 1)).to_pylist() for d in range(depth)]
                out += [(lang, b" ".join(phrase), total) for *phrase, total in zip(*words, totals[kept].tolist())]
        langs, phrases, totals = zip(*out)
        return pa.table([pa.array(langs), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64())], ["lang", "phrase", "n"])

    return counted


def count_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30, budget: int = 2_000_000) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words with ``min_count`` or more places.

    Words are parted by spaces and tabs, A-Z count as a-z, and no phrase runs across punctuation
    (``.,;:!?``) or a line end. Overlapping places all count. A null ``lang`` is ``und``. The row with an
    empty phrase has the number of all words. ``budget`` bounds the suffixes that one task sorts.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    levels = _prefix_groups(texts, longest, budget)
    blocks = texts.mapInArrow(_sorted_suffixes(longest, levels), _BLOCK)
    nodes = blocks.groupBy("part").applyInArrow(_subtrees(longest, min_count), "lang string, phrase string, n long")
    counts = nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, top: int = 2000, budget: int = 2_000_000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of two or more words is cut in two at each place between words. With ``a`` places of the
    phrase and ``l`` and ``r`` places of its parts, the cut scores ``floor(2000000 * a / (l + r))``;
    a phrase has its lowest score, of equals the one with the shortest first part. A phrase that
    stands in a longer one for 80 percent of its places or more is left out. Ranks go by score, then
    places, then the phrase's bytes. ``n`` is the number of words of the language. ``docs`` needs
    ``text`` and ``lang``; null and empty texts have no words, and repeated rows count again.
    """
    counts = written(count_phrases(docs, longest, min_count, budget), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("head", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
    cuts = cuts.withColumn("tail", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " "))
    parted = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    parted = parted.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as long)")
    scored = parted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), w -> transform(sequence(1, size(words) - w + 1), s -> array_join(slice(words, s, w), ' '))))"
    )
    longer = phrases.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("inner"))
    longer = longer.groupBy("lang", F.col("inner").alias("phrase")).agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("within IS NULL OR 5 * within < 4 * a")

    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs.sparkSession)))  # no task ranks a whole language
    leading = kept.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best)))
    ranked = leading.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    sizes = counts.where("phrase = ''").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

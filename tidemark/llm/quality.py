"""Score the quality of texts with boosted trees over document statistics.

The statistics count bytes, words and lines and know nothing of languages. Gradient boosting grows
its trees on histograms of binned statistics; the trees are kept as flat arrays, through which
NumPy walks all rows and trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import utf8_parts
from tidemark.llm.words import CodedWords, byte_set, byte_slices, coded_words
from tidemark.session import ship_package

#: Bytes of text whose statistics a task computes at a time.
_CHUNK = 4 << 20
_LINE_BYTES = ~byte_set((0x0A, 0x0A))
_WORD_BYTES = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: Kinds of bytes whose shares are statistics.
_KINDS = {
    "capitals": byte_set((0x41, 0x5A)),
    "letters": byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)),
    "digits": byte_set((0x30, 0x39)),
    "sentence marks": byte_set(*((ord(c), ord(c)) for c in ".,;:!?'\"()-")),
    "white space": ~_WORD_BYTES,
    "controls": byte_set((0x00, 0x08), (0x0E, 0x1F), (0x7F, 0x7F)),
}
STATISTICS = [
    "bytes",
    *_KINDS,
    "other symbols",
    "words",
    "bytes a word",
    "distinct words",
    "words like the one before",
    "share of the most frequent word",
    "lines",
    "words a line",
    "distinct lines",
]


def _repeats(found: CodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each text, and places of its most frequent one."""
    texts = len(found.bounds) - 1
    text = np.repeat(np.arange(texts), np.diff(found.bounds))
    keys, n = np.unique(text * (len(found.vocabulary) + 1) + found.codes, return_counts=True)
    owner = keys // (len(found.vocabulary) + 1)
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, owner, n)
    return np.bincount(owner, minlength=texts), most


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares are 0 where there is nothing to share."""
    data, offsets = utf8_parts(texts)
    size = np.diff(offsets)
    kinds = [np.diff(np.concatenate([[0], np.cumsum(flags[data])])[offsets]) for flags in _KINDS.values()]
    words, lines = (coded_words(texts, found) for found in (_WORD_BYTES, _LINE_BYTES))
    n_words, n_lines = np.diff(words.bounds), np.diff(lines.bounds)
    distinct, most = _repeats(words)
    again = np.concatenate([[0], np.cumsum(np.diff(words.codes, prepend=-1) == 0)])
    after_first = np.minimum(words.bounds[:-1] + 1, words.bounds[1:])  # a text's first word follows none
    symbols = size - sum(kinds[1:])

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    columns = [
        size,
        share(kinds[0], kinds[1]),
        *(share(kind, size) for kind in kinds[1:]),
        share(symbols, size),
        n_words,
        share(size - kinds[4], n_words),
        share(distinct, n_words),
        share(again[words.bounds[1:]] - again[after_first], n_words),
        share(most, n_words),
        n_lines,
        share(n_words, n_lines),
        share(_repeats(lines)[0], n_lines),
    ]
    return np.stack(columns, axis=1).astype(float)


@dataclass
class BoostedTrees:
    """Trees of one depth as arrays: node ``i`` of a tree leads to ``2 * i + 1``, or ``2 * i + 2`` above its cut.

    ``statistic`` and ``cut`` have a row for each tree with its inner nodes, ``leaf`` with its leaves.
    """

    statistic: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees, inner = self.statistic.shape
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), trees), np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[row, self.statistic[tree, node]] > self.cut[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - inner].sum(axis=1)))


def fit_trees(rows: np.ndarray, label: np.ndarray, weight: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 5.0) -> BoostedTrees:
    """Boost ``trees`` trees on the log loss of 0/1 labels.

    Every statistic is binned at ``bins`` quantiles at most. A node is cut where the two sides'
    gradients gain most, with the weight of ``least`` rows or more on each side; a node without such
    a cut sends all rows one way. Rows of one label only give that label's share without trees.
    """
    weight = weight * len(weight) / max(weight.sum(), 1e-12)
    # one row of each label is added to the shares, so that they are never 0 or 1
    positive = (weight[label == 1].sum() + 1) / (weight.sum() + 2)
    inner = (1 << depth) - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(positive / (1 - positive))))
    if len(np.unique(label)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    margin = np.full(len(rows), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = weight * (label - chance), weight * chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-9)
            own = (node - first) * bins
            for statistic, edge in enumerate(edges):
                at = own + binned[:, statistic]
                g, h, n = (np.cumsum(np.bincount(at, v, width * bins).reshape(width, bins), axis=1) for v in (slope, curve, weight))
                below, above = (g[:, :-1], h[:, :-1]), (g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1])
                gain = sum(a * a / (b + 1) for a, b in (below, above)) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(n[:, :-1] < least) | (n[:, -1:] - n[:, :-1] < least)] = 0
                chosen = gain.argmax(axis=1)
                better = np.flatnonzero((gain[np.arange(width), chosen] > best) & (chosen < len(edge)))
                best[better] = gain[better, chosen[better]]
                model.statistic[tree, first + better] = statistic
                model.cut[tree, first + better] = edge[chosen[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.statistic[tree, node]] > model.cut[tree, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        model.leaf[tree] = rate * g / (h + 1)
        margin += model.leaf[tree, node - inner]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_per_label: int = 10_000, seed: int = 11) -> BoostedTrees:
    """Fit trees on the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``label`` 0 or 1) marks.

    Up to ``max_per_label`` documents of each label, drawn by a hash of their ids, have their
    statistics brought to the driver; weights restore the labels' shares. Rows with nulls are left out.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").selectExpr("cast(doc_id as long) known_id", "cast(label as int) label").distinct()
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = reduce(DataFrame.union, (known.where(F.col("label") == x).orderBy(F.xxhash64("known_id", F.lit(seed)), "known_id").limit(max_per_label) for x in (0, 1)))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn), F.col("doc_id") == F.col("known_id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", _CHUNK):
            rows = statistics(batch.column("text"))
            yield pa.record_batch([batch.column("known_id"), batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], ["id", "label", "row"])

    described = texts.select("known_id", "label", "text").mapInArrow(describe, "id long, label int, row array<double>")
    found = described.dropDuplicates(["id", "label"]).orderBy("id", "label").toPandas()  # the same order, so the same trees, every time
    label = found["label"].to_numpy(np.int64)
    weight = np.array([totals[x] for x in label]) / np.maximum(np.bincount(label, minlength=2)[label], 1)
    return fit_trees(np.array(found["row"].tolist(), float).reshape(-1, len(STATISTICS)), label, weight)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every whole text; a null is scored like an empty text."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", _CHUNK):
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.scores(statistics(batch.column("text"))))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, "doc_id long, score double")

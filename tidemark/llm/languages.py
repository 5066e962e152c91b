"""Label the languages of texts, also of texts that mix several.

The script of a word narrows the languages it can be in; scores of its letter sequences rank them.
A Viterbi pass over the words, with a penalty for each switch of language, then labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

#: Letter sequences (one to three letters, with word borders) are counted in so many hashed cells.
CELLS = 1 << 15
#: First code points of the script ranges that are told apart.
SCRIPTS = {
    "latin": 0x0041,
    "greek": 0x0370,
    "cyrillic": 0x0400,
    "armenian": 0x0530,
    "hebrew": 0x0590,
    "arabic": 0x0600,
    "indic": 0x0900,
    "thai": 0x0E00,
    "other": 0x0E80,
    "latin extended": 0x1E00,
    "greek extended": 0x1F00,
    "symbols": 0x2000,
    "kana": 0x3040,
    "han": 0x3400,
    "hangul": 0xAC00,
    "rest": 0xD7B0,
}
_FIRST = np.array(list(SCRIPTS.values()))
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Words kept with their scores by one task; when full, the memory of words starts anew.
REMEMBERED_WORDS = 150_000
#: Texts whose words are labelled in step; more take more memory, fewer more steps.
TEXTS = 2500
UNDETERMINED = "und"


def letter_cells(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of three letter sequences per letter (alone, with the one before, with both neighbours),
    the place of each word's first letter among the letters, and each word's script."""
    codes = np.frombuffer(("\1" + "\1".join(words) + "\1").encode("utf-32-le"), np.uint32).astype(np.uint64)
    letter = np.flatnonzero(codes != 1)
    one = codes * np.uint64(0x9E3779B97F4A7C15)
    two = one[letter] + (one[letter - 1] << np.uint64(7)) + np.uint64(1)
    three = two + one[letter + 1] * np.uint64(0xC2B2AE3D27D4EB4F)
    cells = np.stack([one[letter], two, three], 1)
    cells = ((cells ^ (cells >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)) % np.uint64(CELLS)
    first = np.flatnonzero(codes[letter - 1] == 1)
    script = np.maximum(np.searchsorted(_FIRST, codes[letter[first]], "right") - 1, 0)
    return cells.astype(np.int64), first, script


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class LanguageModel:
    """Log scores per hashed letter sequence and language, and the languages seen in each script."""

    def __init__(self, languages: list[str], counts: np.ndarray, switch_penalty: float = 12.0, script_share: float = 0.01):
        """``counts``: one row per language; cells of letter sequences, then words per script."""
        self.languages, self.switch_penalty = languages, switch_penalty
        cells = counts[:, :CELLS] + 0.5
        self.scores = (np.log(cells) - np.log(cells.sum(1, keepdims=True))).T.astype(np.float32).copy()
        scripts = counts[:, CELLS:]
        self.written = (scripts > 0) & (scripts >= script_share * scripts.sum(1, keepdims=True))
        self.numbers, self.known = _Numbers(), np.zeros((0, len(languages)), np.float32)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores of each word in each language, 0 for the best one."""
        cells, first, script = letter_cells(words)
        scores = np.add.reduceat(self.scores[cells].sum(1), first)
        fits = self.written[:, script].T
        fits |= ~fits.any(1, keepdims=True)
        worst = np.where(fits, scores, np.inf).min(1, keepdims=True)
        scores = np.where(fits, scores, worst - 20)
        return (scores - scores.max(1, keepdims=True)).astype(np.float32)

    def label(self, texts: list[str | None]) -> list[np.ndarray]:
        """The language number of every word of every text, by Viterbi over all texts in step."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.numbers, self.known = _Numbers(), self.known[:0]
        found = []
        for text in texts:
            words = _WORD.findall((text or "").lower())
            found.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        new = list(islice(self.numbers, len(self.known), None))
        for at in range(0, len(new), 20_000):
            self.known = np.concatenate([self.known, self.word_scores(new[at : at + 20_000])])
        lengths = np.array([len(x) for x in found])
        order = np.argsort(-lengths, kind="stable")
        steps = np.arange(1, (lengths.max() if len(lengths) else 0) + 1)
        running = np.searchsorted(-lengths[order], -steps, "right")  # texts that have a word at each step
        begin = np.concatenate([[0], np.cumsum(running)])
        word = np.empty(begin[-1], np.int32)
        for place, text in enumerate(order):
            word[begin[: lengths[text]] + place] = found[text]
        stayed = np.empty((begin[-1], len(self.languages)), bool)  # else the best language came before
        best_before = np.empty(begin[-1], np.int16)
        total = np.zeros((len(texts), len(self.languages)), np.float32)
        for a, b in zip(begin[:-1], begin[1:]):
            now = total[: b - a]
            top = now.max(1, keepdims=True)
            best_before[a:b] = now.argmax(1)
            stayed[a:b] = now >= top - self.switch_penalty
            np.maximum(now - top, -self.switch_penalty, out=now)
            now += self.known[word[a:b]]
        label = np.empty(begin[-1], np.int16)
        state = total.argmax(1)
        for a, b in zip(begin[-2::-1], begin[:0:-1]):
            now = state[: b - a]
            label[a:b] = now
            state[: b - a] = np.where(stayed[np.arange(a, b), now], now, best_before[a:b])
        out = [np.zeros(0, np.int16)] * len(texts)
        for place, text in enumerate(order):
            out[text] = label[begin[: lengths[text]] + place]
        return out


def learn_languages(labelled: DataFrame, max_per_language: int = 5_000, seed: int = 7) -> LanguageModel:
    """Fit a model on ``labelled`` (``text``, ``lang``); rows without either are left out.

    Of each language about ``max_per_language`` rows, drawn evenly by a hash of their text, are
    counted; with fewer rows, all are. So every labelled language is learnt, however rare it is among
    the rows. What reaches the driver is one count per language and cell, whatever the input.
    """
    ship_package(labelled.sparkSession)
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30))
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", draw.alias("draw"))
    share = F.lit(max_per_language) / F.count(F.lit(1))
    # the lowest draw always counts: many copies of one text have the same
    limits = rows.groupBy(F.col("lang").alias("of")).agg(F.greatest(share * (1 << 30), F.min("draw") + 1).alias("limit"))
    drawn = rows.join(F.broadcast(limits), F.col("lang") == F.col("of")).where("draw < limit").select("text", "lang")
    found = drawn.mapInArrow(_count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), CELLS + len(SCRIPTS)))
    counts[np.searchsorted(languages, found["lang"]), found["cell"]] = found["n"]
    return LanguageModel(languages, counts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            own = counts.setdefault(lang, np.zeros(CELLS + len(SCRIPTS), np.int64))
            if words := _WORD.findall(text.lower()):
                cells, _, script = letter_cells(words)
                np.add.at(own, cells.ravel(), 1)
                np.add.at(own, CELLS + script, 1)
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(own[at])], ["lang", "cell", "n"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every whole text.

    ``spans`` lists the stretches of one language (``lang``, ``first_word``, ``n_words``; words are
    runs of letters). ``lang_pred`` is the language of most words (of equals, the first by name) and
    ``score`` its share of the words. A text that is null or has no letter is ``und`` with score 0,
    as is any text if the model has seen no language.
    """
    ship_package(docs.sparkSession)
    names = np.array([*model.languages, UNDETERMINED], object)
    known = len(model.languages)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            texts = batch.column("text").to_pylist()
            labels = model.label(texts) if known else [np.zeros(0, np.int16)] * len(texts)
            best, score, sizes, parts = [], [], [], []
            for own in labels:
                votes = np.bincount(own, minlength=max(known, 1))
                best.append(int(votes.argmax()) if len(own) else known)
                score.append(votes.max() / max(len(own), 1))
                starts = np.flatnonzero(np.diff(own, prepend=-1))
                sizes.append(len(starts))
                parts.append((own[starts], starts, np.diff(starts, append=len(own))))
            langs, starts, counts = (np.concatenate([p[k] for p in parts] or [[]]).astype(np.int64) for k in range(3))
            spans = pa.StructArray.from_arrays([pa.array(names[langs], pa.string()), pa.array(starts), pa.array(counts)], ["lang", "first_word", "n_words"])
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.ListArray.from_arrays(ends, spans)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang string, first_word long, n_words long>>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(identify, schema)

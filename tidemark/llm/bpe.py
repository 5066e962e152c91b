"""Encode texts with a word-level BPE vocabulary and decode them back, in linear time.

A word's tokens are found from left to right: an Aho-Corasick automaton gives the longest token at
each position, and a token is accepted if merging, run on the two neighbours' text, would leave
the border between them (checked against a table of merges). When none fits, the encoder steps
back. The only sequence in which all neighbours agree is the one that the merges themselves give.
Decoding copies the tokens' bytes out of one table by their offsets.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tidemark.session import ship_package

#: Words kept with their ids by one worker; when full, the memory of words starts anew.
REMEMBERED_WORDS = 700_000
#: Stands for a word's end while matching; texts are turned to byte letters first, so it is never part of one.
_END = "￿"


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe(dict):
    """A BPE vocabulary with word ends; as a mapping, from a split word to its ids as bytes.

    Ids are little-endian unsigned 32-bit integers. ``spec`` is the content of a tokenizer's JSON
    file that lower-cases, splits words by a pattern and marks their ends by a suffix.
    """

    def __init__(self, spec: dict):
        super().__init__()
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.letters = _byte_letters()
        mark = lambda token: token[: -len(suffix)] + _END if token.endswith(suffix) and token != suffix else token
        self.spelled = {mark(token): i.to_bytes(4, "little") for token, i in model["vocab"].items()}
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[int, str, str]] = {}
        for n, pair in enumerate(model["merges"]):
            left, right = map(mark, pair if isinstance(pair, list) else pair.split(" "))
            self.rank[left, right] = n
            self.parts.setdefault(left + right, (n, left, right))
        #: The next shorter token that a token begins with, if any.
        self.shorter = {t: next((t[:k] for k in range(len(t) - 1, 0, -1) if t[:k] in self.spelled), "") for t in self.spelled}
        self.tokens = ahocorasick.Automaton()
        for token in self.spelled:
            self.tokens.add_word(token, len(token))
        self.tokens.make_automaton()
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.outside = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        written = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        spelled = [(written.get(i, "") + " ").encode() for i in range(max(written) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(x) for x in spelled])])
        self.table = np.frombuffer(b"".join(spelled), np.uint8)
        self.fits = lru_cache(1 << 17)(self._fits)

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging keeps the border between two neighbouring tokens.

        The merges that built the two are undone from the latest; at each step the pair that faces
        the border must not have been due before the merge just undone. Of equal merges, the one
        further left is due first.
        """
        due = len(self.rank)
        while True:
            if self.rank.get((left, right), due) < due:
                return False
            at_left, at_right = self.parts.get(left), self.parts.get(right)
            if at_left is None and at_right is None:
                return True
            if at_right is None or at_left is not None and at_left[0] > at_right[0]:
                due, left = at_left[0], at_left[2]
            else:
                due, right = at_right[0] + 1, at_right[1]

    def split(self, letters: str) -> list[str]:
        """The tokens of one word, given in byte letters."""
        text = letters + _END
        longest = [0] * (len(text) + 1)  # length of the longest token that starts at each position
        for end, length in self.tokens.iter(text):
            longest[end - length + 1] = length
        path: list[str] = []
        at, token, dead = 0, text[: longest[0]], set()
        while at < len(text):
            while token and (at + len(token) in dead or path and not self.fits(path[-1], token)):
                token = self.shorter[token]
            if token:
                path.append(token)
                at += len(token)
                token = text[at : at + longest[at]]
            elif path:  # no token fits here: take back the last one and try a shorter one
                dead.add(at)
                at -= len(path[-1])
                token = self.shorter[path.pop()]
            else:
                raise ValueError(f"the vocabulary has no tokens for {letters!r}")
        return path

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        letters = word if word.isascii() and word.isprintable() else "".join(self.letters[b] for b in word.encode())
        ids = self[word] = b"".join([self.spelled[t] for t in self.split(letters)])
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text; special tokens written in it count as themselves."""
        if self.outside is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(self.special[x] if x in self.special else self._encode_plain(x) for x in self.outside.split(text))

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():  # lower case letter by letter: no special form at a word's end
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.__getitem__, self.words.findall(text.lower())))

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 bytes of the tokens as the vocabulary writes them, with one space between two."""
        at = np.frombuffer(ids, "<u4")
        start = self.offsets[at]
        lengths = self.offsets[at + np.uint32(1)] - start
        before = np.cumsum(lengths) - lengths
        return self.table[np.repeat(start - before, lengths) + np.arange(int(lengths.sum()))][:-1].tobytes()


@lru_cache(1)
def _vocabulary(name: str) -> WordBpe:
    """The vocabulary file that Spark has brought here, kept with its words for the worker's next task."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return WordBpe(json.load(file))


def encode_texts(docs: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (binary, unsigned 32-bit little-endian) of every whole text.

    ``vocabulary`` is the path of the tokenizer's JSON file; Spark hands it to the executors. With
    ``decode``, column ``decoded`` has the text that the ids stand for. A null text counts as empty:
    no tokens, no ids, an empty decoded text. Each row is encoded by itself.
    """
    name = _share(docs, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(name)
        for part in _slices(batches):
            ids = [bpe.encode(x.as_py() or "") for x in part.column("text")]
            columns = [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decode:
                columns.append(_texts(bpe, ids))
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids", "decoded"][: len(columns)])

    schema = "doc_id long, n_tokens long, ids binary" + ", decoded string" * decode
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``decoded``, the text that the ids of ``encoded`` stand for (empty for null)."""
    name = _share(encoded, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(name)
        for part in _slices(batches):
            yield pa.record_batch([part.column("doc_id"), _texts(bpe, part.column("ids").to_pylist())], ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, decoded string")


def _texts(bpe: WordBpe, ids: list[bytes | None]) -> pa.Array:
    return pa.array([bpe.decode(x or b"") for x in ids], pa.binary()).cast(pa.string())


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Small parts of the batches, so that results leave the worker before the next part is made."""
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def _share(df: DataFrame, vocabulary: str) -> str:
    ship_package(df.sparkSession)
    df.sparkSession.sparkContext.addFile(vocabulary)
    return vocabulary.rstrip("/").rsplit("/", 1)[-1]

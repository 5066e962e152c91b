"""Small tables for the tests of text and vector operators; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, n long, spans string"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, periodic text, and null, blank and very short texts."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(30, 200)) for _ in range(12)]
    shared = " ".join(words(rng, 40))
    out = [None, "", "  \n\t", "one", "two words", "=" * 400, "ab " * 200, "Über ÄÖ ß — 中文 text.\nÜber ÄÖ ß — 中文 text."]
    for text in base:
        out.append(" ".join(text))
        for edits in (0, 0, 1, 4):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            out.append(" ".join(copy).replace("edited", "Edited"))
        out.append(" ".join(text[:10]) + f". {shared}. " + " ".join(words(rng, 30)))
    rng.shuffle(out)
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with ids, a repeated row, a row without an id, and columns whose names operators use inside."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", len(t or ""), "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (None, *rows[20][1:])], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)

"""Phrases, importance resampling and quality scores against plain Python versions; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import importance, phrases, quality


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_phrases(rows, longest, min_count, top):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words)) for k in range(1, min(longest, len(words) - i) + 1))
    frequent = {key: n for key, n in counts.items() if n >= min_count}
    inside = {
        (lang, words[i : i + k])
        for (lang, words), n in frequent.items()
        for k in range(2, len(words))
        for i in range(len(words) - k + 1)
        if 100 * n >= 80 * frequent[lang, words[i : i + k]]
    }
    found = defaultdict(list)
    for (lang, words), a in frequent.items():
        if len(words) > 1 and (lang, words) not in inside:
            cuts = [(frequent[lang, words[:k]], frequent[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)
    )


@pytest.fixture(scope="module")
def chatter():
    """Texts of few words, so that phrases repeat; one phrase stands in a third of them."""
    rng = random.Random(3)
    words = ["the", "Of", "é", "中文", "a-b", "x", "new", "york", "city", "\x01"]
    texts = ["", None, "one", " \t ", "new york city, " * 300]
    for _ in range(200):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, 40)))
        texts.append(text + "in the City of new york" * rng.randint(0, 1))
    return [(i, t, rng.choice(["en", "en", "fr", None])) for i, t in enumerate(texts)]


@pytest.mark.parametrize("budget, longest, top", [(1_000_000, 4, 2000), (150, 4, 7), (20, 3, 2000)])
def test_phrases_equal_counts_of_all_runs(spark, chatter, budget, longest, top):
    docs = spark.createDataFrame(chatter, "doc_id long, text string, lang string").selectExpr("*", "1 n", "'x' phrase").repartition(3)
    found = phrases.collocations(docs, longest=longest, min_count=5, top=top, budget=budget)
    expected = best_phrases([(t, lang) for _, t, lang in chatter], longest, 5, top)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_small_budget_extends_frequent_prefixes(spark, chatter):
    texts = spark.createDataFrame(chatter, "doc_id long, text string, lang string").selectExpr("coalesce(lang, 'und') lang", "text").where("text IS NOT NULL")
    assert len(phrases._prefix_groups(texts, 4, 1_000_000)) == 1
    levels = phrases._prefix_groups(texts, 4, 150)
    assert len(levels) > 2 and (levels[0] < 0).any() and (levels[-1] >= 0).all()


def test_no_texts_have_no_phrases(spark, documents, empty):
    assert phrases.collocations(empty).count() == 0
    assert phrases.collocations(documents.withColumnRenamed("n", "score"), min_count=3).columns[:3] == ["lang", "rank", "phrase"]


def resampled(rows, target, longest, percent, min_words):
    def features(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text).encode())
        return len(words), [zlib.crc32(b" ".join(words[i : i + k])) % 10_000 for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    own = [(i, *features(text)) for i, text in rows]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    out = []
    for i, words, found in own:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    able = sorted((r for r in out if r[4] >= min_words), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    drawn = [(*r[:4], rank) for rank, r in enumerate(able[: percent * len(able) // 100], 1)]
    return Counter(drawn + [(*r[:4], None) for r in [*able[len(drawn) :], *(r for r in out if r[4] < min_words)]])


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_sort(spark, documents, texts, longest):
    target = [texts[20], texts[21], None, ""]
    found = importance.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, longest=longest)
    expected = resampled([(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()], target, longest, 40, 20)
    assert Counter(map(tuple, found.collect())) == expected


def test_resampling_of_nothing(spark, documents, empty):
    assert importance.resample(empty, documents).count() == 0
    assert importance.resample(documents, empty).count() == documents.count()


@pytest.mark.parametrize("keys", [["a", "b"], ["b"], ["wide", "a"], ["same"]])
def test_radix_places_are_a_sorted_order(spark, keys):
    rng = random.Random(8)
    rows = [(rng.randint(-3, 3), rng.randint(0, 5000), rng.choice([-(1 << 63), -1, 0, 7, (1 << 63) - 1]), 5) for _ in range(700)]
    table = spark.createDataFrame(rows, "a long, b long, wide long, same long").repartition(4)
    placed = importance.radix_places(table, keys, block_rows=50).collect()
    assert sorted(r.place for r in placed) == list(range(700))
    ordered = [tuple(r[k] for k in keys) for r in sorted(placed, key=lambda r: r.place)]
    assert ordered == sorted(ordered) and Counter(tuple(r)[:4] for r in placed) == Counter(rows)


def test_text_statistics():
    import pyarrow as pa

    rows = quality.statistics(pa.array(["A a a b\nA a a b\nB1 $$", "", None, "é"]))
    first = dict(zip(quality.STATISTICS, rows[0]))
    assert first["bytes"] == 21 and first["words"] == 10 and first["lines"] == 3
    assert first["capitals"] == pytest.approx(3 / 9) and first["digits"] == pytest.approx(1 / 21)
    assert first["other symbols"] == pytest.approx(2 / 21) and first["distinct lines"] == pytest.approx(2 / 3)
    assert first["distinct words"] == pytest.approx(4 / 10) and first["share of the most frequent word"] == pytest.approx(6 / 10)
    assert first["words like the one before"] == pytest.approx(4 / 10)
    assert not rows[1].any() and not rows[2].any() and dict(zip(quality.STATISTICS, rows[3]))["letters"] == 1


def test_flat_trees_walk_like_nested_ones():
    rng = np.random.default_rng(4)
    rows = np.round(rng.normal(size=(400, 5)), 1)
    label = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(int)
    model = quality.fit_trees(rows, label, np.ones(400), trees=30, depth=3)
    scores = model.scores(rows)
    for row, score in zip(rows[:50], scores):
        total = model.start
        for tree in range(30):
            node = 0
            while node < 7:
                node = 2 * node + (2 if row[model.statistic[tree, node]] > model.cut[tree, node] else 1)
            total += model.leaf[tree, node - 7]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))
    assert ((scores >= 0.5) == label).mean() > 0.95


def test_quality_of_unseen_texts(spark, empty):
    """Prose is marked good; shouted and repeated words are marked bad."""
    rng = random.Random(6)
    rows, marks = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
        bad = i % 4 == 0
        text = " ".join(words) + "." if not bad else " ".join(w.upper() + "!!" for w in words) if i % 8 else f"{words[0]} " * 60
        rows.append((i, text, "x", 0.5))
        marks.append((i, int(not bad)))
    rows += [(None, "no id", "x", 0.5), (5000, None, "x", 0.5), (5001, "", "x", 0.5), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score double").repartition(3)
    labels = spark.createDataFrame([*marks[:400], marks[3], (None, 1), (8, None)], "doc_id long, label int")
    model = quality.learn_quality(docs, labels)
    found = quality.score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    assert sum((score[i] >= 0.5) == bool(mark) for i, mark in marks[400:]) >= 196
    untrained = quality.learn_quality(docs, labels.where("doc_id < 0"))
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}
    assert quality.score_quality(empty, model).count() == 0

"""Text deduplication against plain passes over the same rows."""

from __future__ import annotations

import random

from tests.llm.conftest import words
from tidemark.llm.near_texts import Similarity, near_texts
from tidemark.llm.repeated_lines import remove_repeats
from tidemark.llm.repeated_strings import remove_repeated_strings


def plain_groups(texts, width, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_similar_documents_match_all_pairs(documents, texts, empty):
    for rule in (Similarity(), Similarity(4, 85), Similarity(2, 50)):
        rows = near_texts(documents, rule).collect()
        assert len(rows) == len(texts) + 2
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
        unnamed = found.pop(None)
        assert found == plain_groups(texts, rule.width, rule.percent)
        assert unnamed == found[20]  # a row without an id takes the group of its text
    assert near_texts(empty).collect() == []


def test_repeated_strings_match_a_byte_by_byte_pass(documents, texts, empty):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        expected[i] = (len(data), bytes(b for k, b in enumerate(data) if k not in gone))
    rows = remove_repeated_strings(documents).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row.doc_id is None:  # never compared
            assert bytes(row.kept) == texts[20].encode()
            continue
        assert (row.n_bytes, bytes(row.kept)) == expected[row.doc_id]
        assert row.n_bytes - sum(s.end - s.start for s in row.removed_spans) == len(row.kept)
    assert remove_repeated_strings(empty).collect() == []


def test_repeated_lines_stay_once_with_their_offsets(spark, documents, empty):
    line = "This made-up notice stands in many documents."
    docs = spark.createDataFrame(
        [(3, f"First words of three. {line}\nA short one."), (1, f"{line}\nA short one."), (2, f"x\n{line.upper()}\n{line}"), (4, None), (5, "")], "doc_id long, text string"
    )
    rows = {r.doc_id: (r.text, [tuple(s) for s in r.removed_spans]) for r in remove_repeats(docs, min_run=6).collect()}
    assert rows[1] == (f"{line}\nA short one.", [])
    assert rows[2] == ("x\n", [(2, 3 + 2 * len(line))])
    assert rows[3] == ("First words of three. ", [(22, 35 + len(line))])
    assert rows[4] == (None, []) and rows[5] == ("", [])
    cleaned = remove_repeats(documents)
    assert cleaned.columns == [*documents.columns, "removed_spans"] and cleaned.count() == documents.count()
    assert remove_repeats(empty).collect() == []


def test_repeated_passages_of_short_units_go_whole(spark):
    # all texts are made up for the test
    short = "We came.\nWe saw.\nWe left again.\n"
    mixed = "This sentence has more than six words. So it is. That sentence has more than six words, too. Yes."
    chinese, thai = "今天的天气非常好我们去公园散步。", "วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะ"
    chant = "la\n" * 6
    texts = [short + mixed, f"New.\n{short}Other.", f"Begin here. {mixed}", "We came.\nYes.", f"甲。{chinese}乙。", f"丙。{chinese}丁。", f"ก {thai} ข", f"ค {thai} ง", chant + "la\nla\n", chant * 2]
    rows = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), min_run=6).collect()}
    assert rows == dict(enumerate([texts[0], "New.\nOther.", "Begin here. ", texts[3], texts[4], "丙。丁。", texts[6], "ค ง", texts[8], ""]))


def test_every_unit_of_a_long_enough_repeated_passage_goes(spark):
    rng = random.Random(8)
    lines = [" ".join(rng.choices("abc", k=rng.choice([1, 1, 2, 3, 7]))) for _ in range(12)]
    texts = [[rng.choice(lines) for _ in range(rng.randint(1, 25))] for _ in range(60)]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        gone = set()
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                passage = " ".join(text[a:b])
                if len(passage.split()) >= 6:
                    doc, end = seen.setdefault(passage, (i, b))
                    if doc < i or a >= end:
                        gone.update(range(a, b))
        expected[i] = "".join(f"{line}\n" for k, line in enumerate(text) if k not in gone)
    docs = spark.createDataFrame([(i, "".join(f"{line}\n" for line in text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeats(docs, min_run=6).collect()} == expected


def test_only_long_runs_of_repeats_go(spark):
    """A shared sentence stays; a shared passage of several sentences goes, also in a script without spaces."""
    rng = random.Random(9)
    sentences = [" ".join(words(rng, 12)).capitalize() + ". " for _ in range(8)]
    passage, han = "".join(sentences[:5]), "这是一个为测试而编造的句子而且它很长。" * 7
    texts = [passage + sentences[5] + han, "Own words here. " + sentences[5] + "More of them.", "Before it. " + passage + "After it.", han + "End.", "", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert rows == {0: passage + sentences[5] + han[: len(han) // 7], 1: texts[1], 2: "Before it. After it.", 3: "End.", 4: "", 5: None}

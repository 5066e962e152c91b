"""Licence scan, source mix, languages, token encoding, page archives and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import bpe, languages, licenses, mixing, warc
from tidemark.session import new_run_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_licence_expressions():
    assert licenses.postfix("MIT OR (Apache-2.0 AND BSD-3-Clause)") == ["mit", "apache-2.0", "bsd-3-clause", "and", "or"]
    assert licenses.licences("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT") == ["gpl-2.0-only", "mit"]
    assert licenses.permits("MIT OR GPL-3.0-only", {"mit"}) and not licenses.permits("MIT AND GPL-3.0-only", {"mit"})
    for broken in ("", "AND", "(MIT", "MIT OR", "MIT) OR X", "((", "MIT MIT"):
        licenses.permits(broken, {"mit"})


def test_licence_findings(spark, documents, empty):
    rows = [(1, "a b CC-BY x, the MIT\nLicense; cc by"), (2, "# SPDX-License-Identifier: Apache-2.0 OR MIT"), (3, None), (4, "emit license")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:7] == (10, 3, 2, 8, "cc-by,mit", "cc-by,mit")
    assert found[2].labels == "apache-2.0,mit" and found[2].n_base == 0 and found[2].first_word is None
    assert tuple(found[3])[1:7] == (0, 0, None, None, "", "") and found[4].labels == ""
    assert licenses.scan_licenses(documents).count() == documents.count() and licenses.scan_licenses(empty).count() == 0


def test_licence_phrases_equal_a_plain_search(spark):
    """Texts thrown together from pieces of phrases, in any case and with any separators."""
    rng = random.Random(7)
    pieces = ["GNU", "general public", "License", "apache", "license", "cc", "BY", "mit", "é", "x1", "MIT License", "CC-BY", "gnu general public license"]
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", "\n", ", ", "_", "-", ""]) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    expected = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for phrase, label in licenses.NAMED.items() for at in range(len(words)) if words[at : at + phrase.count(" ") + 1] == phrase.split()]
        starts = [at for at, _ in places]
        expected[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    found = licenses.scan_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == expected and sum(n[1] for n in expected.values()) > 100


def test_tagged_texts_are_judged_by_allowed_licences(spark):
    tag = "SPDX-License-Identifier: "
    rows = [(1, tag + "MIT OR GPL-3.0-only"), (2, tag + "GPL-3.0-only"), (3, f"{tag}MIT\n{tag}MPL-2.0"), (4, "MIT License"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = lambda *allowed: {r.doc_id: r.permitted for r in licenses.scan_licenses(docs, *allowed).collect()}
    assert judged() == {1: True, 2: False, 3: False, 4: None, 5: None}
    assert judged({"gpl-3.0-only", "mit", "mpl-2.0"}) == {1: True, 2: True, 3: True, 4: None, 5: None}


def test_apportionment_gives_each_seat_to_the_highest_quotient(spark):
    rng = random.Random(1)
    claims, expected = [], {}
    for group in range(12):
        votes, seats = [rng.choice([0, 1, 5, 40, 900]) + rng.random() for _ in range(rng.randint(1, 9))], rng.choice([0, 1, 3, 50, 400])
        won = [0] * len(votes)
        for _ in range(seats):
            won[max(range(len(votes)), key=lambda i: votes[i] / (2 * won[i] + 1))] += 1
        claims += [(group, i, v, seats) for i, v in enumerate(votes)]
        expected |= {(group, i): n for i, n in enumerate(won)}
    table = spark.createDataFrame(claims, "g int, c int, votes double, seats long")
    assert {(r.g, r.c): r.won for r in mixing.apportion(table, ["g"], ["c"], "votes", "seats", "won").collect()} == expected


def test_source_mix_meets_targets(spark, documents, empty):
    rng = random.Random(2)
    sizes = [(i, "w " * rng.randint(0, 80), rng.choice(["a", "a", "a", "a", "a", "a", "b", "c", None])) for i in range(3000)]
    table = spark.createDataFrame(sizes, "doc_id long, text string, source string")
    rows = mixing.mix_sources(table, shard_documents=300).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(table.repartition(7), shard_documents=300).collect()))
    source = {i: s for i, _, s in sizes}
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == sizes[r.doc_id][1].count("w") and 0 <= r.taken <= 3 * r.size
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    limit, total = {s: 3 * n for s, n in size.items()}, sum(size.values())
    weight, fixed = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), {}
    while over := [s for s in weight if s not in fixed and (total - sum(fixed.values())) * weight[s] / sum(w for x, w in weight.items() if x not in fixed) > limit[s]]:
        fixed |= {s: limit[s] for s in over}
    for s in weight:
        wanted = fixed.get(s, (total - sum(fixed.values())) * weight[s] / max(sum(w for x, w in weight.items() if x not in fixed), 1))
        assert target[s] == pytest.approx(wanted) and abs(taken[s] - wanted) <= 0.02 * wanted + 32
    assert mixing.mix_sources(documents).count() == documents.count() and mixing.mix_sources(empty).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark, documents, empty):
    rng = random.Random(4)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "авгде"}
    text = lambda lang, n: " ".join("".join(rng.choices(letters[lang] + "xyz" * (lang != "cc"), k=5)) for _ in range(n))
    labelled = spark.createDataFrame([(text(lang, 60), lang) for lang in letters for _ in range(30)] + [(None, "aa"), ("abc", None)], "text string, lang string")
    model = languages.learn_languages(labelled)
    rows = [(i, text(lang, 40)) for i, lang in enumerate(letters)] + [(3, text("aa", 30) + " " + text("bb", 50)), (4, None), (5, "12 !"), (None, text("cc", 2000))]
    found = {r.doc_id: r for r in languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["aa", "bb", "cc", "bb", "und", "und"] and found[None].lang_pred == "cc"
    assert [(s.lang, round(s.n_words, -1)) for s in found[3].spans] == [("aa", 30), ("bb", 50)] and found[4].score == 0
    assert languages.identify_languages(documents, model).count() == documents.count()
    assert languages.identify_languages(documents, languages.learn_languages(empty)).where("lang_pred <> 'und'").count() == 0


def test_texts_in_several_known_languages_stay(spark):
    import corpus_pipeline

    # the languages are made up for the test
    parts = [" ".join([word] * 40) for word in ("abcde", "fghij", "klmno")]
    rows = [(i, text, f"l{i}") for i, text in enumerate(parts)] + [(3, " ".join(parts), None), (4, "12 !", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1, 2, 3}


def test_rare_languages_are_learnt_from_large_tables(spark):
    # the languages are made up for the test; one has a single text in many copies
    rows = spark.range(20_000).selectExpr("concat('abcde ', id) text", "'common' lang")
    copies = spark.range(3_000).selectExpr("'klmno' text", "'copied' lang")
    rare = spark.createDataFrame([("fghij", "rare")], "text string, lang string")
    model = languages.learn_languages(rows.union(copies).union(rare), max_per_language=100)
    assert model.languages == ["common", "copied", "rare"]
    assert [model.languages[model.label([text])[0][0]] for text in ("abcde", "klmno", "fghij")] == model.languages


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no word_bpe_49k.json")
def test_tokens_equal_the_tokenizers_library(spark, documents, empty):
    from tokenizers import Tokenizer

    expected = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(6)
    pieces = ["a", "in", "the", "ing", "!", "..", "É", "é", "Σ", "İ", "ﬁ", "中", " ", "\n", "'s", "1", "½", "<|endoftext|>", "<|", "🎉", "\x00"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 15))) for _ in range(3000)] + ["a" * 3000, "=" * 999, ""]
    table = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    encoded = bpe.encode_texts(table, VOCABULARY, decode=True).cache()
    decoded = {r.doc_id: r.decoded for r in bpe.decode_ids(encoded, VOCABULARY).collect()}
    for row in encoded.collect():
        ids = expected.encode(texts[row.doc_id] if row.doc_id >= 0 else "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == decoded[row.doc_id] == expected.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(documents, VOCABULARY).count() == documents.count() and bpe.encode_texts(empty, VOCABULARY).count() == 0


def test_merging_runs():
    rng = random.Random(7)
    for count in range(9):
        runs = [sorted(rng.randint(0, 20) for _ in range(rng.choice([0, 1, 5, 30]))) for _ in range(count)]
        assert [runs[i][k] for i, k in warc.merge_runs(runs)] == sorted(x for run in runs for x in run)


def test_archives_round_trip(spark):
    bodies = ["<p>ü</p>", "", None, "line\r\n\r\nWARC/1.1\r\n\r\n", "<p>ü</p>", "x" * 100_000, "<p>ü</p>"]
    urls = ["http://b.example/1", "https://www.a.example/x?y#z", None, "not a url\r\nWARC-Type: x", "http://a.example:8080/", "http://[bad", "http://b.example/1"]
    pages = spark.createDataFrame([*zip(range(10, 17), urls, bodies), (None, urls[0], "own")], "page_id long, url string, html string").repartition(3)
    folder = new_run_dir(spark, "archives")
    warc.write_archives(pages, folder, "2025-01-01T00:00:00Z", pages_per_archive=2)
    rows = warc.read_captures(spark, folder).collect()
    first = defaultdict(list)
    for i, body in enumerate(bodies):
        first[body or ""].append(i + 10)
    assert len(rows) == 8 and [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    for row in rows:
        body = (bodies[row.page_id - 10] or "") if row.page_id else "own"
        original = first[body][0] if row.page_id else None
        assert row.payload_bytes == len(body.encode()) and row.payload_digest == base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if original == row.page_id else ("revisit", original))
    none = new_run_dir(spark, "archives")
    warc.write_archives(pages.where("page_id < 0"), none, "2025-01-01T00:00:00Z")
    assert warc.read_captures(spark, none).collect() == []


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no word_bpe_49k.json")
def test_pipeline_stages_keep_columns_and_take_effect(spark, documents, empty):
    import corpus_pipeline

    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    for table in (documents.select(columns), empty.select(columns)):
        docs, counts = table, [table.count()]
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.written(stage(spark, docs, ""), "stage")
            counts.append(docs.count())
            assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
        assert counts[2] < counts[1] < counts[0] or counts[0] == 0

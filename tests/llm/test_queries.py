"""The jobs on landed tables: the rules that they add to their operators. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import pytest

from tidemark.llm import queries


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path, rng = str(tmp_path_factory.mktemp("tables")), random.Random(4)
    own = [*texts, *("gut und schön ist das haus heute" if i % 2 else "the house is good and nice today" for i in range(40))]
    rows = [(i, t, "de" if t and "gut" in t else "en", f"s{i % 3}") for i, t in enumerate(own)]
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(4)] if i != 7 else [1.0, None, 0.0, 0.0], i % 2) for i in range(60)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string"),
        "labels": ([(i, i % 2, 0) for i in range(len(own))], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, own[-1])], "item_id long, text string"),
        "embeddings": (vectors, "vec_id long, embedding array<double>, label int"),
        "pages": ([(1, "http://a.example/x", "<p>one</p>"), (2, "http://b.example/", "<p>one</p>"), (3, "http://a.example/y", None)], "page_id long, url string, html string"),
    }
    for name, (own_rows, schema) in tables.items():
        spark.createDataFrame(own_rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path, rows, vectors


def test_products_are_taken_in_steps(spark, folder):
    path, _, vectors = folder
    whole = {i: [math.floor(64 * x) for x in v] for i, v, _ in vectors if None not in v}
    expected = []
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    assert sorted(tuple(r)[:4] for r in queries.nearest_by_product(spark, path).collect()) == expected


@pytest.mark.parametrize("job, parts, rest", [(queries.document_languages, 4, 2), (queries.document_quality, 3, 1)])
def test_held_out_documents(spark, folder, job, parts, rest):
    path, rows, _ = folder
    found = {r.doc_id: r for r in job(spark, path).collect()}
    assert {i: r.held_out for i, r in found.items()} == {r[0]: zlib.crc32(str(r[0]).encode()) % parts == rest for r in rows}
    assert all(0 <= r.score <= 1 for r in found.values())
    if job is queries.document_quality:
        assert all(r.predicted == int(r.score >= 0.5) for r in found.values())
    else:
        assert all(found[i].lang_pred == lang for i, text, lang, _ in rows[-40:])


def test_digests_of_kept_bytes(spark, folder):
    path, rows, _ = folder
    found = {r.doc_id: r for r in queries.documents_without_repeated_strings(spark, path).collect()}
    untouched = [(i, (text or "").encode()) for i, text, *_ in rows if not found[i].n_removed]
    assert len(found) == len(rows) > len(untouched) > 40
    assert all((found[i].n_bytes, found[i].n_spans, found[i].kept_sha256) == (len(data), 0, hashlib.sha256(data).hexdigest()) for i, data in untouched)


def test_pages_of_equal_payload_refer_to_the_first(spark, folder):
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in queries.page_captures(spark, folder[0]).collect()}
    assert found == {1: (10, "response", None), 2: (10, "revisit", 1), 3: (0, "response", None)}


@pytest.mark.parametrize("job, columns", [
    (queries.near_duplicate_vectors, ["vec_id", "n_links", "component_id", "kept"]),
    (queries.similar_documents, ["doc_id", "n_shingles", "component_id"]),
    (queries.license_findings, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels"]),
    (queries.source_mix, ["doc_id", "size", "source_size", "target", "taken"]),
    (queries.documents_without_repeats, ["doc_id", "n_removed"]),
    (queries.documents_like_benchmark, ["doc_id", "n_features", "weight", "score", "rank"]),
])
def test_one_row_for_each_row(spark, folder, job, columns):
    path, rows, vectors = folder
    found = job(spark, path)
    assert set(columns) <= set(found.columns)
    assert sorted(r[0] for r in found.select(columns[0]).collect()) == [r[0] for r in (vectors if columns[0] == "vec_id" else rows)]


def test_collocations_by_language(spark, folder):
    found = queries.document_collocations(spark, folder[0])
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and found.where("a < 30").count() == 0

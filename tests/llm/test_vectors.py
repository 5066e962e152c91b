"""Vector operators against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.near_vectors import _in_bands, near_vectors
from tidemark.llm.top_products import top_products


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * rng.choice([0.05, 0.25, 1.0])).tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, rows[0][1], 0) for i in range(40)]  # equal vectors
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [float("inf")] * 16, [1.0, 2.0]]
    return rows + [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, rows[0][1], None), (None, rows[0][1], 0)]


def usable(rows):
    return [r for r in rows if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all()]


def test_near_vectors_match_all_pairs(spark, vectors):
    schema = "vec_id long, embedding array<double>, label int"
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(vectors, schema), block_rows=32).collect()}
    assert len(found) == len(vectors)
    links = {r[0]: set() for r in vectors}
    full = [r for r in usable(vectors) if r[2] is not None and any(r[1]) and len(r[1]) == 16]
    unit = np.array([np.array(r[1]) / np.linalg.norm(r[1]) for r in full])
    for i, j in zip(*np.nonzero(unit @ unit.T >= 0.93)):
        if i != j and full[i][2] == full[j][2]:
            links[full[i][0]].add(full[j][0])
    for start in [r[0] for r in vectors if r[0] is not None]:
        reached, todo = {start}, [start]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert found[start] == (len(links[start]), min(reached), min(reached) == start)
    assert near_vectors(spark.createDataFrame([], schema)).collect() == []


def test_blocks_are_sent_once_for_each_band_they_meet(spark):
    pairs = [("x", 4, i, j, i, j) for i in range(96) for j in range(i, 96)]
    near = spark.createDataFrame(pairs, "label string, length int, block long, block_b long, nth int, nth_b int")
    visits = _in_bands(near, 8).collect()
    assert sorted((r.block, o) for r in visits for o in r.others) == [p[2:4] for p in pairs]
    assert len(visits) <= 96 * 13  # 12 bands of 8 blocks; one visit for each pair would be 4,656


def test_top_products_match_full_scores(spark, vectors):
    whole = [(i, [float(np.floor(4 * x)) if x is not None and np.isfinite(x) else x for x in v] if v is not None else None) for i, v, _ in vectors]
    table = spark.createDataFrame(whole, "id long, vector array<double>")
    found = top_products(table, table.where("id % 5 = 0"), k=7, shard_rows=50).collect()
    expected = []
    for i, v in usable(whole):
        if i % 5 == 0:
            scores = sorted((-int(np.dot(v, w)), j) for j, w in usable(whole) if j != i and len(w) == len(v))
            expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores[:7])]
    assert sorted(map(tuple, found)) == sorted(expected)
    none = table.where("id < 0")
    assert top_products(none, none, k=3).collect() == []


def test_repeated_rows_are_searched_and_found_once(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.integers(-9, 9, 8).astype(float).tolist()) for i in range(300)]
    rows += rows[:60] + rows[:20] + [(i, rng.integers(-9, 9, 8).astype(float).tolist()) for i in range(40, 50)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = top_products(table, table.where("id % 5 = 0"), k=7, shard_rows=50).collect()
    best = {}
    for i, v in rows:
        for j, w in rows:
            if i % 5 == 0 and i != j:
                best[i, j] = max(best.get((i, j), -np.inf), np.dot(v, w))
    expected = []
    for i in range(0, 300, 5):
        scores = sorted((-score, j) for (q, j), score in best.items() if q == i)
        expected += [(i, rank + 1, j, int(-score)) for rank, (score, j) in enumerate(scores[:7])]
    assert sorted(map(tuple, found)) == expected

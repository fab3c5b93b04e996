"""Vector operators against brute force on small invented rows, odd ones included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelpie.llm import near_vectors, search
from kelpie.llm.graph import components

SCHEMA = "vec_id long, embedding array<float>, label int, n int"


def table(spark, whole: bool = False):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + pick.normal(size=16) * 0.05 * (i % 3)).tolist(), i % 2, 1) for i in range(300)]
    rows += [(300 + i, rows[5][1], 1, 1) for i in range(20)]
    if whole:
        rows = [(i, np.floor(np.array(v) * 9).tolist(), label, n) for i, v, label, n in rows]
    odd = [(400, None, 1, 1), (401, [0.0] * 16, 1, 1), (402, [None] + [1.0] * 15, 1, None), (404, rows[5][1], None, 1)]
    return spark.createDataFrame(rows + odd + [rows[7]], SCHEMA).repartition(4), rows


def test_near_vectors_match_all_pairs(spark):
    vectors, rows = table(spark)
    found = {r.vec_id: r for r in near_vectors.link_near_vectors(vectors).collect()}
    x = np.array([r[1] for r in rows]).astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (same[:, None] == same)
    n = linked.sum(1) - 1
    n[linked[:, 7]] += 1  # row 7 stands in the table twice
    got = np.array([found[r[0]].n_links for r in rows])
    assert (got <= n).all() and got.sum() >= 0.97 * n.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in (400, 401, 402, 404))
    assert found[300].component_id == found[5].component_id
    assert near_vectors.link_near_vectors(vectors.where("false")).count() == 0


def test_dense_groups_are_linked_completely(spark):
    pick = np.random.default_rng(9)
    x = pick.normal(size=(6000, 64))
    x[:2000] = x[0] + pick.normal(size=(2000, 64)) * 0.14  # a third of all, around the threshold
    x = x.astype(np.float32).astype(float)
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(x)]
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.98).sum(1) - 1
    assert expected.sum() > 100_000
    assert [r.n_links for r in found] == expected.tolist()


def test_non_finite_vectors_are_linked_with_nothing(spark):
    rows = [(i, [float("nan") if i == 1 else 1.0, float("inf") if i == 2 else 2.0], 0, 0) for i in range(5)]
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == [2, 0, 0, 2, 2]


def test_pivots_keep_their_distance(spark):
    pick = np.random.default_rng(3)
    x = pick.normal(size=(40, 8))[pick.integers(0, 40, 500)] + pick.normal(size=(500, 8)) * 0.2
    unit, stay = x / np.linalg.norm(x, axis=1, keepdims=True), []
    for i in range(len(x)):
        if all(unit[i] @ unit[j] < near_vectors.APART for j in stay):
            stay.append(i)
    assert 40 < len(stay) < 400
    for step in (1, 7, 64, 1024):
        assert (near_vectors.spread_pivots(x, step) == x[stay]).all()


@pytest.mark.parametrize("block_bytes", [1 << 22, 2000])
def test_search_matches_all_inner_products(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(search, "CANDIDATE_BYTES", 4 * block_bytes)
    monkeypatch.setattr(search, "QUERY_BYTES", block_bytes)
    vectors, rows = table(spark, whole=True)
    vectors = vectors.where("vec_id < 401")
    found = sorted(search.search_top(vectors, F.col("id") % 20 == 0, 5).collect())
    expected = []
    for i, q, *_ in rows:
        if i % 20 == 0:
            scores = sorted((-int(np.dot(q, v)), j) for j, v, *_ in rows if j != i)[:5]
            expected += [(i, k + 1, j, -s) for k, (s, j) in enumerate(scores)]
    assert found == sorted(expected)
    assert search.search_top(vectors.where("false"), F.lit(True), 5).count() == 0
    assert search.search_top(vectors.where("vec_id < 3"), F.lit(True), 5).count() == 6


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (201, 200), (200, 201), (300, 300)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}


def test_empty_vectors_and_other_lengths_take_no_part(spark):
    rows = [(i, [1.0, 2.0 + i % 2], 0, 0) for i in range(6)] + [(10, [], 0, 0), (11, [1.0], 0, 0), (12, [1.0, 2.0, 0.0], 0, 0)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.vec_id: r for r in near_vectors.link_near_vectors(vectors).collect()}
    assert len(found) == 9 and all(found[i].n_links == 0 and found[i].kept for i in (10, 11, 12)) and found[4].component_id == 0
    best = search.search_top(vectors, F.lit(True), 2).collect()
    assert {r.query_id for r in best} | {r.vec_id for r in best} == set(range(6))
    assert search.search_top(vectors.where("vec_id = 10"), F.lit(True), 2).count() == 0

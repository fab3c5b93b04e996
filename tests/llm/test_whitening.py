"""Whitened embeddings against a full decomposition, and the contour method by itself."""

import math

import numpy as np
import pytest

from kelpie.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_eigenvalues_are_found_and_counted():
    pick = np.random.default_rng(1)
    turn, _ = np.linalg.qr(pick.normal(size=(30, 30)))
    for values in (np.arange(1.0, 31), np.repeat([3.0, 2.0, 1.0], 10), np.r_[1e6, 1e-3, np.zeros(28)], np.ones(30), 1 + np.arange(30) * 1e-6):
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        for shift in (0.5, 1.5, 2.5, 17.3):
            assert whitening.count_above(matrix, shift) == (values > shift).sum()
        found, vectors = whitening.main_components(matrix)
        expected = np.sort(values[values > 1e-9])[::-1][:8]
        assert found == pytest.approx(expected, rel=1e-8, abs=1e-14 * max(values))
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10 * max(values)
        assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-10
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert len(whitening.main_components(np.zeros((4, 4)))[0]) == 0


def test_vectors_are_whitened(spark):
    pick = np.random.default_rng(2)
    good = pick.normal(size=(300, 12)) * np.arange(1, 13) * 0.1
    good[7] = good[3]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)]
    odd = [None, [], [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0, 2.0]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, k) for i in range(300) for k in range(1, 9)]
    x = np.floor(good.astype(np.float32).astype(float) * 1024).astype(int) + 100_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    values, vectors = values[::-1], vectors[:, ::-1]
    got = np.zeros((300, 8))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == int(((300 * x[r.vec_id] - x.sum(0)) ** 2).sum()) and r.n == 300 and r.identity_error < 1e-10
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
    expected = centred @ vectors[:, :8] / np.sqrt(values[:8])
    assert np.abs(got) == pytest.approx(np.abs(expected), abs=1e-8)
    assert np.abs((got * expected).sum(0)) == pytest.approx(np.full(8, 300))  # one sign for all rows


def test_few_directions_give_few_components(spark):
    line = spark.createDataFrame([(i, [float(i), 0.0, 1.0], 0) for i in range(5)], SCHEMA)
    assert sorted({r.component for r in whitening.whiten_embeddings(line).collect()}) == [1]
    assert whitening.whiten_embeddings(line.where("vec_id = 1")).count() == 0
    assert whitening.whiten_embeddings(line.where("false")).count() == 0

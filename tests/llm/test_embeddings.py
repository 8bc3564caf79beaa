"""Whitening and hard negatives against plain numpy, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives, whitening
from shoplens.llm.eigen import leading_components

SCHEMA = "vec_id long, embedding array<float>, label int, score string, n int"
NAN, INF = float("nan"), float("inf")
ODD = [None, [], [None] * 6, [NAN] * 6, [0.5, INF, 0.0, 0.0, 0.0, 0.0], [1e30] * 6, [0.25] * 3]


def table(spark, cells, labels, odd=True):
    rows = [(i, [float(c) for c in row], label, "clash", 1) for i, (row, label) in enumerate(zip(cells, labels))]
    if odd:
        rows += [(1000 + i, vector, i % 3, "clash", 1) for i, vector in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def cells():
    random = np.random.default_rng(3)
    cells = random.normal(0, 0.4, (240, 6)) @ random.normal(0, 1, (6, 6))
    cells[200:] = cells[7]
    return np.float32(cells)


@pytest.mark.parametrize("kind", ["random", "equal", "clusters", "zero", "one"])
def test_components_solve_the_eigenproblem(kind):
    random = np.random.default_rng(1)
    turn, _ = np.linalg.qr(random.normal(size=(30, 30)))
    values = {"random": random.normal(size=30), "equal": np.ones(30), "zero": np.zeros(30), "one": np.ones(1),
              "clusters": np.r_[np.full(8, 5.0), 3 + 1e-9 * np.arange(8), np.zeros(14)]}[kind]
    turn = turn if len(values) == 30 else np.eye(1)
    matrix = turn * values @ turn.T
    found, vectors = leading_components(matrix, 20)
    assert np.allclose(found, np.sort(values)[::-1][:20], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitened_vectors_match_a_plain_decomposition(spark, cells):
    got = {r.vec_id: r for r in whitening.whiten(spark, table(spark, cells, [0] * 240), 4, 64).collect()}
    assert sorted(got) == list(range(240))
    steps = np.floor(64 * cells.astype(np.float64)).astype(np.int64)
    n, mean = len(steps), steps.mean(axis=0)
    values, vectors = np.linalg.eigh((steps - mean).T @ (steps - mean) / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = (steps - mean) @ vectors / np.sqrt(values)
    whitened = np.array([got[i].whitened for i in range(n)])
    assert np.allclose(whitened * np.sign((whitened * want).sum(axis=0)), want, atol=1e-9)
    assert [got[i].deviation for i in range(n)] == ((n * steps - steps.sum(axis=0)) ** 2).sum(axis=1).tolist()
    total = ((steps - mean) ** 2).sum() / n
    assert np.allclose(got[0].explained, values / total) and got[0].n == n and got[0].identity_error < 1e-9


def test_vectors_without_differences_have_no_components(spark):
    same = whitening.whiten(spark, table(spark, [[0.5] * 6] * 3, [0] * 3), 4).collect()
    assert [(r.whitened, r.deviation, r.identity_error) for r in same] == [([], 0, 0.0)] * 3
    assert whitening.whiten(spark, table(spark, [], [], odd=False)).collect() == []
    line = whitening.whiten(spark, table(spark, [[0.5] * 6, [1.0] * 6], [0, 0]), 4).collect()
    assert [abs(r.whitened[0]) for r in line] == pytest.approx([1, 1]) and len(line[0].whitened) == 1


def plain_negatives(rows, anchors):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    steps = np.floor(256 * np.array([r[2] for r in rows], dtype=np.float64)).astype(np.int64)
    out = []
    for i in np.flatnonzero(np.isin(ids, anchors)):
        score = steps @ steps[i]
        order = np.lexsort([ids, -score])
        order = order[order != i]
        for p in order[labels[order] == labels[i]][:5]:
            fits = (30 * score[p] <= 100 * score[order]) & (100 * score[order] <= 90 * score[p])
            far = order[(labels[order] != labels[i]) & fits][:10]
            out += [(ids[i], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(far)]
    return sorted(map(tuple, np.array(out).tolist()))


@pytest.mark.parametrize("rows, fewest", [(1 << 15, 1 << 12), (50, 10)])
def test_negatives_match_a_full_comparison(spark, cells, monkeypatch, rows, fewest):
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    monkeypatch.setattr(hard_negatives, "FEWEST_ROWS", fewest)
    labels = [0 if i % 3 else i % 5 for i in range(240)]
    vectors = table(spark, cells, labels).unionByName(
        spark.createDataFrame([(None, [0.5] * 6, 1, "clash", 1), (2000, [0.5] * 6, None, "clash", 1)], SCHEMA))
    got = hard_negatives.mine(spark, vectors, F.col("vec_id") % 4 == 0).collect()
    want = plain_negatives(list(zip(range(240), labels, cells)), range(0, 240, 4))
    assert want and sorted(map(tuple, got)) == want


def test_long_vectors_leave_the_scan_early(spark):
    random = np.random.default_rng(6)
    cells = np.float32(random.normal(0, 1, (400, 96)) * 0.8 ** np.arange(96))
    labels = random.integers(0, 3, 400).tolist()
    got = hard_negatives.mine(spark, table(spark, cells, labels), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain_negatives(list(zip(range(400), labels, cells)), range(0, 400, 10))


def test_no_negatives_without_another_label(spark, cells):
    one = hard_negatives.mine(spark, table(spark, cells[:20], [1] * 20, odd=False), F.col("vec_id") < 3)
    assert one.collect() == []
    assert hard_negatives.mine(spark, table(spark, [], [], odd=False), F.lit(True)).collect() == []

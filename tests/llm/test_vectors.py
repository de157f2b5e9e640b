"""Vector search and whitening against plain computations over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import vector_search
from ledgerframe.llm.eigenpairs import count_above, largest_eigenpairs
from ledgerframe.llm.vector_search import nearest_vectors
from ledgerframe.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(1000, None, 1), (1001, [], 1), (1002, [1.0, None, 0.0], 1), (1003, [math.nan] * 3, 1), (1100, [math.inf, 0.0, 0.0], 1)]


def _vectors(n, length, seed=0):
    found = np.random.default_rng(seed).normal(size=(n, length)).astype(np.float32).tolist()
    return [(i, x, 0) for i, x in enumerate(found)]


def _nearest(rows, every, k):
    whole = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (query, q) in enumerate(whole):
        if query % every == 0:
            scores = sorted((-sum(map(int.__mul__, q, x)), i) for other, (i, x) in enumerate(whole) if other != at)
            found += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def _search(spark, rows, every=5, k=4):
    return sorted(map(tuple, nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, k).collect()))


def test_search_equals_comparing_all_pairs(spark):
    copies = [(200 + i, [0.5, 0.25, -1.0, 2.0, 0.0], 0) for i in range(30)]
    rows = _vectors(150, 5) + copies + ODD
    assert _search(spark, rows) == _nearest(rows, 5, 4)


def test_search_over_several_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 20)
    rows = _vectors(333, 8, 1)
    assert _search(spark, rows, 4, 10) == _nearest(rows, 4, 10)


def test_search_with_few_rows_and_large_numbers(spark):
    assert _search(spark, []) == []
    assert _search(spark, [(5, [1.0, 2.0], 0)]) == []
    rows = [(0, [3e5, 1.0], 0), (1, [3e5, 2.0], 0), (2, [-3e5, 0.0], 0), (5, [3e5, 1.0], 0)]
    assert _search(spark, rows) == _nearest(rows, 5, 4)


def _whitened(spark, rows, components=32):
    return sorted(map(tuple, whiten(spark.createDataFrame(rows, SCHEMA), components).collect()))


@pytest.mark.parametrize(("n", "length"), [(300, 6), (90, 40), (20, 40)])
def test_whitening_equals_a_dense_decomposition(spark, n, length):
    rows = _vectors(n, length, 2)
    found = _whitened(spark, rows + ODD[:4])
    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for _, v, _ in rows])
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    most = min(32, length, n - 1)
    expected = ((x - x.mean(0)) @ directions[:, ::-1] / np.sqrt(np.abs(values[::-1])))[:, :most]
    got = np.array([r[4] for r in found]).reshape(n, most)
    signs = np.sign((got * expected).sum(0))
    assert np.allclose(got, expected * signs, atol=1e-6)
    assert [r[:3] for r in found[:most]] == [(0, i + 1, n) for i in range(most)]
    assert [r[3] for r in found[::most]] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for row in x]
    assert np.allclose([r[5] for r in found[:most]], values[::-1][:most] / values.sum())
    assert {r[6] for r in found} == {found[0][6]} and found[0][6] < 1e-8


def test_whitening_without_variance(spark):
    assert _whitened(spark, []) == [] == _whitened(spark, ODD) == _whitened(spark, [(1, [1.0, 2.0], 0)] * 3)
    flat = _whitened(spark, [(i, [float(i), 7.0], 0) for i in range(4)])
    assert [r[1] for r in flat] == [1] * 4 and flat[0][5] == pytest.approx(1)


@pytest.mark.parametrize("values", [[5.0] * 20, [3.0] * 9 + [2.0] * 9 + [1.0] * 9, [10.0**-i for i in range(25)], [1.0, 0, 0]])
def test_eigenpairs_with_ties_and_wide_ranges(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    symmetric = turn * np.array(values) @ turn.T
    found, vectors = largest_eigenpairs((symmetric + symmetric.T) / 2, 12)
    assert np.allclose(found, [v for v in values if v > 2e-11][:12], rtol=1e-4)
    assert np.allclose(symmetric @ vectors, vectors * found, atol=1e-12)
    assert count_above(symmetric, 0.7) == sum(v > 0.7 for v in values)


@pytest.mark.parametrize("spread", [1e-2, 1e-4, 1e-7, 1e-10])
def test_eigenpairs_that_lie_close_together(spread):
    random = np.random.default_rng(4)
    turn, values = np.linalg.qr(random.normal(size=(64, 64)))[0], 1 + spread * random.normal(size=64)
    symmetric = turn * values @ turn.T
    found, vectors = largest_eigenpairs((symmetric + symmetric.T) / 2, 32)
    assert np.allclose(found, np.sort(values)[:-33:-1], rtol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(32), atol=1e-12)
    assert np.allclose(symmetric @ vectors, vectors * found, atol=1e-12)

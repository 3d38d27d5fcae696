"""Components equal those of a plain eigenvalue solver; whitened vectors have the identity as covariance."""

import numpy as np
import pytest

from eventmart.llm import eigen, whitening


def _covariance(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn * values @ turn.T


@pytest.mark.parametrize("values", [np.arange(64.0), np.r_[np.ones(30), 2.0, 2.0, 2.0, 2.0, 2.0, 5.0], np.r_[1e6, 1.0, 1e-3, np.zeros(20)], np.ones(5), np.array([3.0]),
                                    1 + 1e-9 * np.arange(40), np.linspace(0, 1, 150) ** 4])
@pytest.mark.parametrize("k", [1, 4, 60])
def test_equals_a_plain_solver(values, k):
    matrix = _covariance(values)
    got, vectors = eigen.greatest(matrix, k)
    want = np.sort(values)[::-1][:k]
    want = want[want > 1e-12 * values.sum()]
    assert len(got) == len(want) and np.allclose(got, want, rtol=1e-9, atol=1e-12 * values.sum())
    assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-9)
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-11 * values.sum()


def test_counts_eigenvalues():
    matrix = _covariance(np.arange(20.0))
    assert [eigen.count_above(matrix, x) for x in (-1, 0.5, 9.5, 18.9, 19.1)] == [20, 19, 10, 1, 0]


def test_equals_plain_whitening(spark):
    rng = np.random.default_rng(1)
    x = np.rint(rng.standard_normal((400, 6)) * [100, 60, 30, 9, 5, 2] + 40).astype(int)
    x[200:] = x[0]  # half of the rows are copies, which count once
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(900, None, ""), (901, [], ""), (902, [1, 2], ""), (5, x[5].tolist(), "")]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, n string"), 4).collect()
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * 401 and {r.vec_id for r in got} == set(range(400))
    for r in got:
        want = (x[r.vec_id] - sums / n) @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(want)) < 1e-8
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_odd_tables(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [3, 4]), (2, [3, 4])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema), 4).collect() == []
    flat = whitening.whiten(spark.createDataFrame([(1, [3, 4]), (2, [5, 4])], schema), 4).collect()
    assert sorted((r.vec_id, r.component, abs(r.whitened), r.deviation) for r in flat) == [(1, 1, 1.0, 4), (2, 1, 1.0, 4)]
    [far, _] = whitening.whiten(spark.createDataFrame([(1, [2**40]), (2, [0])], schema), 4).collect()
    assert far.deviation is None

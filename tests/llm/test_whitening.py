"""Whitened embeddings against numpy's eigenvectors and exact integer sums."""

import random

import numpy as np
import pytest

from trajlake.llm import whitening as W


@pytest.fixture
def make_vectors(spark):
    """Embeddings with further columns named like the operator's own."""

    def make(rows):
        return spark.createDataFrame([(*r, "x", "x") for r in rows], "vec_id long, embedding array<float>, n string, component string")

    return make


def vectors(count, size, seed=1):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(count, size)) * np.linspace(3, 0.1, size)) @ draw.normal(size=(size, size)) / size


def test_factor_and_rotations_give_the_eigenvectors():
    for size, rank in ((1, 1), (5, 5), (20, 20), (12, 4)):
        y = vectors(200, size) @ np.diag([1.0] * rank + [0.0] * (size - rank))
        covariance = y.T @ y / len(y)
        factor = W.pivoted_cholesky(covariance)
        assert factor.shape == (size, rank)
        assert np.allclose(factor @ factor.T, covariance, atol=1e-12)
        order = [int(np.flatnonzero(np.abs(factor[:, k:]).sum(1))[0]) for k in range(rank)]
        assert len(order) == rank
        values, directions = W.one_sided_jacobi(factor)
        assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:rank], rtol=1e-10)
        assert np.allclose(covariance @ directions, directions * values, atol=1e-12)


def test_equals_numpy_over_all_usable_rows(make_vectors):
    good = vectors(300, 10).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    odd = [(900, None), (901, []), (902, [None] + [0.0] * 9), (903, [float("nan")] * 10), (904, [float("inf")] * 10), (905, [1.0, 2.0])]
    got = W.whiten(make_vectors(rows + odd + [(None, rows[0][1]), (5, rows[0][1])])).collect()

    used = np.vstack([good, good[:1], good[:1]])
    x = np.floor(1024 * used.astype(np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    y = x - sums / n
    values, directions = np.linalg.eigh(y.T @ y / n)
    values, directions = values[::-1], directions[:, ::-1]
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert len(got) == 8 * n and {r.component for r in got} == set(range(1, 9))
    assert {r.n for r in got} == {n} and len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9
    ids = {i: v for i, v in enumerate(range(300)) if i != 5}
    signs = {}
    for r in got:
        if r.vec_id in ids:
            want = y[r.vec_id] @ directions[:, r.component - 1] / np.sqrt(values[r.component - 1])
            sign = signs.setdefault(r.component, np.sign(want * r.whitened))
            assert r.whitened == pytest.approx(sign * want, abs=1e-8)
            assert r.deviation == deviation[r.vec_id]
            assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)


def test_deviations_beyond_a_long():
    x = np.array([[3, 5], [4_000_000_000, 7]])
    sums = [4_000_000_003, 12]
    exact = [sum((2 * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert W._deviations(x, 2, sums) == [d if d < 1 << 63 else None for d in exact]
    draw = random.Random(2)
    x = np.array([[draw.randrange(10**6) for _ in range(3)] for _ in range(50)])
    sums = [int(s) for s in x.sum(axis=0)]
    assert W._deviations(x, 50, sums) == [sum((50 * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]


def test_tables_without_any_spread_give_no_rows(make_vectors):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert W.whiten(make_vectors(rows)).collect() == []


def test_fewer_dimensions_than_components(make_vectors):
    got = W.whiten(make_vectors([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [2.0, 1.0])])).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, r.explained) for r in got] == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]
    assert [abs(r.whitened) for r in got] == pytest.approx([1.5**0.5, 0, 1.5**0.5])

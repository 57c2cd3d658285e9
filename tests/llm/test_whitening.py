from fractions import Fraction

import numpy as np
import pytest

from meterbook.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def _vectors(offset=0.0, rows=300, width=12):
    draw = np.random.default_rng(5)
    spread = np.linspace(3, 0.2, width)
    values = (draw.normal(size=(rows, width)) * spread + offset).astype(np.float32).tolist()
    return values + values[:40] + [values[0]] * 200  # repeated vectors


def _table(spark, vectors):
    return spark.createDataFrame([(k, v, "n", "x") for k, v in enumerate(vectors)], SCHEMA).repartition(5)


@pytest.mark.parametrize("offset", [0.0, 1000.0])
def test_values_equal_a_plain_decomposition(spark, offset):
    vectors = _vectors(offset)
    whole = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64)
    known = np.unique(whole, axis=0)
    n, sums = len(known), known.sum(0)
    exact = [[Fraction(int(v)) - Fraction(int(s), n) for v, s in zip(row, sums)] for row in known.tolist()]
    centred = np.array(exact, dtype=float)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    rows = whitening.whiten(_table(spark, vectors)).collect()
    assert len(rows) == len(vectors) * 4
    for r in rows:
        own = directions[:, r.component - 1]
        distance = [n * int(v) - int(s) for v, s in zip(whole[r.vec_id], sums)]
        assert (r.n, r.deviation) == (n, sum(d * d for d in distance))
        assert abs(r.whitened) == pytest.approx(abs(np.array(distance) / n @ own) / np.sqrt(values[r.component - 1]), rel=1e-7, abs=1e-8)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-10) and r.identity_error < 1e-9


def test_one_factor_gives_eigenvalues_over_many_magnitudes():
    draw = np.random.default_rng(1)
    basis, _ = np.linalg.qr(draw.normal(size=(20, 20)))
    wanted = 10.0 ** np.arange(0, -10, -0.5)
    columns = whitening.orthogonal_columns(whitening.cholesky(basis * wanted @ basis.T))
    assert (columns**2).sum(0) == pytest.approx(wanted, rel=1e-5)
    lengths = np.sqrt((columns**2).sum(0))
    assert np.abs((columns / lengths).T @ (columns / lengths) - np.eye(20)).max() < 1e-13


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 2.0], [2.0, -1.0], [0.5], [0.5, 0.0], [-1.0, 0.0]]
    rows = whitening.whiten(_table(spark, [*good, None, [nan, 1.0], [1.0, None], [inf, 0.0], [0.0, -inf]])).collect()
    assert {r.vec_id for r in rows} == set(range(5)) and {r.component for r in rows} == {1, 2} and {r.n for r in rows} == {4}
    assert {r.component: r.whitened for r in rows if r.vec_id == 2} == {r.component: r.whitened for r in rows if r.vec_id == 3}


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_no_variance_no_rows(spark, vectors):
    assert whitening.whiten(_table(spark, vectors)).collect() == []


def test_directions_without_variance_have_no_component(spark):
    rows = whitening.whiten(_table(spark, [[float(k), 2.0 * k, 7.0] for k in range(9)])).collect()
    assert len(rows) == 9 and {r.component for r in rows} == {1} and rows[0].explained == pytest.approx(1)


def test_large_numbers_stay_exact(spark):
    rows = whitening.whiten(_table(spark, [[2.0**30, 0.0], [-(2.0**30), 1.0], [0.0, 3.0]])).collect()
    far = [r for r in rows if r.vec_id == 0 and r.component == 1]
    assert far[0].deviation is None and far[0].whitened != 0

"""Hard negatives and whitening against plain versions on small rows made up for the tests."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from dqaudit.llm import eigen, hard_negatives, vectors, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


@pytest.fixture(scope="module")
def embeddings():
    rng = np.random.default_rng(3)
    middle = rng.normal(size=(4, 12))
    found = {i: ((middle[i % 4] + rng.normal(size=12)).round(2).tolist(), i % 4) for i in range(240)}
    found.update({i: found[8] for i in range(240, 260)})  # ties
    return found


@pytest.fixture(scope="module")
def rows(spark, embeddings):
    """The vectors with odd rows, a repeated row and a repeated id, and a column with a clashing name."""
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None] * 6, 1), (903, [float("nan")] * 12, 1), (904, [1.0] * 12, None), (905, [1.0, 2.0], 1)]
    again = [(10, *embeddings[10]), (50, *embeddings[50]), (11, [9.0] * 12, 9)]
    return spark.createDataFrame([(i, v, n, "x") for i, v, n in [*((i, *e) for i, e in embeddings.items()), *odd, *again]], SCHEMA).repartition(4)


def mined(embeddings):
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, (v, _) in embeddings.items()}
    label = {i: n for i, (_, n) in embeddings.items()}
    want = set()
    for a in (i for i in whole if i % 50 == 0):
        order = sorted((-int(whole[a] @ v), i) for i, v in whole.items() if i != a)
        for p, i in [x for x in order if label[x[1]] == label[a]][:5]:
            below = [x for x in order if label[x[1]] != label[a] and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
            want |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(below, 1)}
    return want


def test_hard_negatives_equal_all_scores(rows, embeddings, monkeypatch):
    want = mined(embeddings)
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)
    assert want and {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    monkeypatch.setattr(vectors, "BROADCAST_BYTES", 500)  # more queries than one broadcast holds
    assert {tuple(r) for r in hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0).collect()} == want
    assert hard_negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_residue_products_are_exact():
    rng = np.random.default_rng(1)
    for largest in (1, 300, 10**5, 4 * 10**7):
        for dims in (1, 64, 150):
            a, b = rng.integers(-largest, largest + 1, (5, dims)), rng.integers(-largest, largest + 1, (6, dims))
            assert (hard_negatives.exact_scores(a, b) == a @ b.T).all()


def test_whitening_equals_floating_point_components(spark, rows):
    found = whitening.whiten(rows.filter(vectors.is_sound(F.col("embedding"))), vectors.scaled(F.col("embedding"), 64), 5).toPandas()
    kept = [(r.vec_id, r.embedding) for r in rows.collect() if r.embedding and len(r.embedding) == 12 and all(x is not None and np.isfinite(x) for x in r.embedding)]
    x = np.floor(np.array([v for _, v in kept]) * 64).astype(int)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 5 * len(x) and set(found.n) == {len(x)} and found.identity_error.max() < 1e-12
    want = sorted((i, int(d)) for (i, _), d in zip(kept, ((len(x) * x - x.sum(0)) ** 2).sum(1)))
    assert sorted(zip(found.vec_id[found.component == 1], found.deviation[found.component == 1])) == want
    for c in range(5):
        own = found[found.component == c + 1]
        assert np.allclose(own.explained, values[c] / values.sum())
        assert np.allclose(sorted(abs(own.whitened)), sorted(abs(centred @ axes[:, c] / values[c] ** 0.5)))
    assert whitening.whiten(rows.limit(0), F.lit(None)).count() == 0


def test_whitening_of_far_and_flat_vectors(spark):
    """Vectors far from zero lose nothing, and a component without variance is left out."""
    far = 4 * 10**15
    rows = spark.createDataFrame([(i, [far + i % 3, 7, far - i]) for i in range(30)], "vec_id long, v array<long>")
    found = whitening.whiten(rows, F.col("v")).toPandas()
    assert set(found.component) == {1, 2} and found.identity_error.max() < 1e-12
    assert whitening.whiten(rows.limit(1), F.col("v")).count() == 0


def test_repeated_eigenvalues_keep_their_number():
    matrix = np.diag([5, 5, 2, 0]).astype(object)
    polynomial = eigen.combine({p: eigen.polynomial_modulo(matrix, p) for p in eigen.primes_for(4, 12)})
    assert polynomial == [1, -12, 45, -50, 0]
    roots = eigen.largest_roots(polynomial, 4)
    assert roots == [Fraction(5), Fraction(5), Fraction(2)]
    axes = eigen.null_vectors(matrix, roots)
    assert np.allclose(axes.T @ axes, np.eye(3)) and np.allclose(matrix.astype(float) @ axes, axes * [5, 5, 2])

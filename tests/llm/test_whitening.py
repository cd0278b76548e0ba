import numpy as np
import pytest

from tickbars.llm import whitening


def _vectors(n=700, dims=12, seed=5):
    """Vectors with directions of very unequal spread, far from the origin."""
    rng = np.random.default_rng(seed)
    turned, _ = np.linalg.qr(rng.normal(size=(dims, dims)))
    return rng.normal(size=(n, dims)) * np.geomspace(4, 0.05, dims) @ turned + 30


def _frame(spark, vectors, first=0):
    rows = [(first + i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def _check(rows, vectors, offset=100_000):
    """Compare rows with components from the covariance matrix of the whole table."""
    x = np.floor(1024 * vectors).astype(np.int64) + offset
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    got = {(r.vec_id, r.component): r for r in rows}
    count = min(8, x.shape[1])
    assert len(rows) == len(got) == n * count
    for c in range(count):
        expected = centred @ directions[:, c] / np.sqrt(values[c])
        found = np.array([got[i, c + 1].whitened for i in range(n)])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-8
        assert got[0, c + 1].explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
    sums = [int(s) for s in x.sum(axis=0)]
    assert all(got[i, 1].deviation == sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums)) for i in range(0, n, 50))
    assert {r.n for r in rows} == {n} and all(r.identity_error < 1e-9 for r in rows)


def test_components_equal_those_of_the_covariance_matrix(spark, tmp_path):
    vectors = _vectors()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11]
    frame = _frame(spark, vectors).unionByName(_frame(spark, odd, 5000)).selectExpr("*", "1 AS label", "2 AS id", "3 AS x")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    _check(whitening.document_components(spark, str(tmp_path)).collect(), vectors)


def test_weak_directions_survive(spark):
    rng = np.random.default_rng(2)
    strong = rng.integers(-(10**9), 10**9, size=(400, 1)) * np.ones((1, 5))
    vectors = strong + rng.integers(-3, 4, size=(400, 5))
    rows = whitening.whitened(_frame(spark, vectors), scale=1).collect()
    assert len(rows) == 400 * 5 and rows[0].identity_error < 1e-4


def test_flat_directions_other_lengths_and_few_rows(spark):
    vectors = [[i, 2 * i, 5, (i * 7) % 4] for i in range(20)]
    out = whitening.whitened(_frame(spark, vectors + [[1, 2]])).collect()
    assert {r.component for r in out} == {1, 2} and {r.n for r in out} == {20} and out[0].identity_error < 1e-9
    assert whitening.whitened(_frame(spark, [[1, 2]])).count() == 0
    assert whitening.whitened(_frame(spark, [[1, 2], [1, 2]])).count() == 0
    assert whitening.whitened(_frame(spark, [None])).count() == 0
    assert whitening.whitened(_frame(spark, vectors).limit(0)).count() == 0


def test_repeated_rows_stay(spark):
    frame = _frame(spark, [[1, 0], [0, 1], [3, 1]])
    out = whitening.whitened(frame.unionByName(frame)).collect()
    assert len(out) == 12 and {r.n for r in out} == {6}

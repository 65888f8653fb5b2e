import numpy as np
import pytest

from crmlens.llm import whitening
from crmlens.llm.eigen import leading_eigenvectors

KIND = "vec_id long, embedding array<double>, whitened string"


@pytest.mark.parametrize(
    "matrix",
    [
        np.eye(6), np.diag([3.0, 3, 3, 1, 1, 0]), np.zeros((4, 4)), np.array([[2.0]]), np.ones((5, 5)), np.diag([1e8, 1, 1e-8]),
        np.cov(np.random.default_rng(0).standard_normal((40, 90))), np.kron(np.eye(6), [[2.0, 1], [1, 2]]),
    ],
)
def test_eigenvectors_of_difficult_matrices(matrix):
    values, vectors = leading_eigenvectors(matrix, 8)
    scale = max(1e-300, np.abs(matrix).max())
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:8] / scale, atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T / scale, vectors.T * values / scale, atol=1e-12)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 1000
    rows = [(i, v, "old") for i, v in enumerate(vectors.tolist())]
    odd = [None, [], [None] * 6, [float("inf")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(None, v, "odd") for v in odd], KIND).repartition(3)
    model = whitening.fit_whitening(table, 4)
    out = whitening.whiten(table, model)
    found = {r.vec_id: r.whitened for r in out.collect()}
    assert sorted(found) == list(range(300))
    values = np.array([found[k] for k in range(300)])
    assert np.allclose(np.cov(values.T, bias=True), np.eye(4), atol=1e-9)
    assert whitening.covariance_error(out, model) < 1e-9
    share = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert np.allclose(model.variances / model.total_variance, share[:4] / share.sum())


def test_tables_without_variance(spark):
    assert whitening.fit_whitening(spark.createDataFrame([], KIND)) is None
    same = spark.createDataFrame([(k, [1.0, 2.0], "") for k in range(3)], KIND)
    model = whitening.fit_whitening(same)
    assert len(model.variances) == 0
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[], [], []]

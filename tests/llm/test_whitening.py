"""Whitening, against a dense eigenvalue solver and exact integer sums."""

import numpy as np

from fundlens.llm import jobs
from fundlens.llm.nearest import quantized
from fundlens.llm.whitening import eigenvalues_above, fit_whitening, identity_error, leading_components, tridiagonal, whiten
from tests.conftest import data_dir


def random_covariance(values, seed=1):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (basis * values) @ basis.T


def test_counts_and_components_of_known_spectra():
    for values in ([9.0, 4, 1, 0.25], [5.0, 5, 5, 1, 1e-3], [1e6, 1.0, 1.0 - 1e-9, 0, 0], [2.0], [3.0, 3.0 - 1e-12, 1]):
        matrix = random_covariance(np.array(values))
        diagonal, beside = tridiagonal(matrix)
        for shift in (0.1, 0.5, 2, 4.5, 100):
            assert eigenvalues_above(diagonal, beside, shift) == sum(v > shift for v in values)
        found, axes = leading_components(matrix, 10)
        positive = [v for v in values if v > 0]
        assert np.allclose(found, positive, rtol=1e-9, atol=1e-9 * max(values))
        assert np.allclose(axes @ axes.T, np.eye(len(positive)), atol=1e-12)
        assert np.allclose(matrix @ axes.T, axes.T * found, atol=1e-12 * max(values) * len(values))


def test_components_without_variance_are_left_out():
    assert leading_components(np.zeros((3, 3)), 2)[1].shape == (0, 3)
    assert len(leading_components(np.diag([4.0, 0, 2]), 3)[0]) == 2


def test_whitened_table_matches_a_dense_solver(spark):
    root = str(data_dir() / "odd")
    rows = jobs.whitened_vectors(spark, root).collect()
    source = [r for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    usable = [r for r in source if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    x = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in r["embedding"]] for r in usable], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums).astype(float) / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    want = centred @ vectors / np.sqrt(values)
    assert len(rows) == 32 * n and {r["n"] for r in rows} == {n}
    exact = sorted((r["vec_id"], int(((n * v - sums) ** 2).sum())) for r, v in zip(usable, x))
    assert sorted((r["vec_id"], r["deviation"]) for r in rows if r["component"] == 1) == exact
    assert max(r["identity_error"] for r in rows) < 1e-9
    for component in range(1, 33):
        own = [r for r in rows if r["component"] == component]
        assert abs(own[0]["explained"] - values[component - 1] / np.trace(covariance)) < 1e-9
        got = np.array([v for _, v in sorted((r["vec_id"], abs(r["whitened"])) for r in own)])
        expected = np.array([v for _, v in sorted((r["vec_id"], abs(v)) for r, v in zip(usable, want[:, component - 1]))])
        assert np.allclose(got, expected, atol=1e-7)


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, whitened string"
    rows = [(1, [1.0, 2.0], "own"), (1, [1.0, 2.0], "own"), (None, [2.0], None), (3, [0.5, 7.0], ""), (4, None, ""), (5, [float("nan"), 1.0], "")]
    vectors = quantized(spark.createDataFrame(rows, schema))
    model = fit_whitening(vectors)
    got = whiten(vectors, model)
    assert model.count == 4 and got.count() == 4 and identity_error(got) < 1e-9
    for few in (vectors.limit(0), vectors.where("vec_id = 3"), vectors.where("vec_id = 1")):
        model = fit_whitening(few)
        assert not len(model.axes)
        assert all(r["whitened"] == [] for r in whiten(few, model).collect())
        assert identity_error(whiten(few, model)) == 0

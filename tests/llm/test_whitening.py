"""Incremental whitening against one eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from ferry.llm.whitening import COMPONENTS, STEPS_PER_UNIT, Spectrum, whiten_vectors


@pytest.mark.parametrize("n, dimensions", [(1, 3), (2, 3), (40, 1), (300, 6), (20, 30)])
def test_updates_keep_the_spectrum(n, dimensions):
    rng = np.random.default_rng(n)
    vectors = np.floor(rng.normal(size=(n, dimensions)) @ rng.normal(size=(dimensions, dimensions)) * 50).astype(np.int64)
    vectors[:, dimensions // 2] = 7  # no variance there
    found = Spectrum.empty(dimensions)
    for block in np.array_split(vectors, 3):
        if len(block):
            sums = block.sum(0)
            found.join(len(block), sums, block - sums / len(block))
    apart = vectors - vectors.mean(0)
    assert found.n == n and (found.sums == vectors.sum(0)).all()
    assert np.allclose(found.vectors * found.values @ found.vectors.T, apart.T @ apart, atol=1e-6 * (1 + (apart ** 2).sum()))
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(dimensions))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 12)) * np.linspace(0.2, 2, 12)).tolist()
    vectors += vectors[:30] + [None, [], [0.5] * 11 + [float("nan")], [float("inf")] + [0.0] * 11, [None] + [1.0] * 11]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, id string")
    found = whiten_vectors(rows.repartition(5)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(STEPS_PER_UNIT * np.array(vectors[:430])).astype(np.int64)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:COMPONENTS], axes[:, ::-1][:, :COMPONENTS]
    expected = (x - fit.mean(0)) @ axes / np.sqrt(values)
    white = found.whitened.to_numpy().reshape(-1, COMPONENTS)
    assert np.allclose(white * np.sign((white * expected).sum(0)), expected, atol=1e-9)
    assert (found.deviation.to_numpy()[::COMPONENTS] == ((len(fit) * x - fit.sum(0)) ** 2).sum(1)).all()
    assert np.allclose(found.explained[:COMPONENTS], values / np.trace(covariance)) and found.identity_error.max() < 1e-9
    assert set(found.n) == {len(fit)} and list(found.vec_id.unique()) == list(range(430))


def test_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 5.0])], "vec_id long, embedding array<double>")
    assert whiten_vectors(rows.limit(0)).isEmpty()
    assert whiten_vectors(rows.where("vec_id = 1")).isEmpty()  # one point has no direction
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in whiten_vectors(rows).collect()) == [
        (1, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0)]

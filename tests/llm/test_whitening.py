"""Whitening against a full eigendecomposition, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.llm.jobs import whiten_embeddings
from meterwise.llm.whitening import fit_whitening, whitened, whitened_vectors

VECTORS = "vec_id long, embedding array<long>, component string, n string"


def made_up_vectors(count, size, seed=4):
    rng = np.random.default_rng(seed)
    return np.floor(rng.normal(size=(count, size)) * rng.uniform(5, 60, size) @ np.linalg.qr(rng.normal(size=(size, size)))[0]).astype(int) + 1_000_000


def test_components_equal_a_full_decomposition(spark):
    x = made_up_vectors(400, 40)
    odd = [(900, None, "", ""), (901, [], "", ""), (902, [None] * 40, "", "")]
    vectors = spark.createDataFrame([*((i, v, "", "") for i, v in enumerate(x.tolist())), *odd], VECTORS).repartition(5)
    model = fit_whitening(vectors, components=12)
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    values, basis = values[::-1][:12], basis[:, ::-1][:, :12]
    assert model.count == 400 and model.sums.tolist() == x.sum(axis=0).tolist()
    assert np.allclose(model.variances, values, rtol=1e-12)
    assert np.allclose(np.abs((model.components * basis).sum(axis=0)), 1, atol=1e-12)
    assert np.allclose(model.explained, values / centred.var(axis=0).sum(), rtol=1e-10) and model.identity_error < 1e-10
    rows = whitened_vectors(vectors.where("vec_id < 900"), model).orderBy("vec_id", "component").collect()
    got = np.array([r.whitened for r in rows]).reshape(400, 12)
    want = centred @ basis / np.sqrt(values)
    assert np.allclose(got, want * np.sign((got * want).sum(axis=0)), atol=1e-9)
    exact = [sum((400 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0), strict=True)) for v in x]
    assert [r.deviation for r in rows[::12]] == exact


def test_flat_and_missing_variance(spark):
    none = fit_whitening(spark.createDataFrame([], VECTORS))
    one = fit_whitening(spark.createDataFrame([(1, [3, 4], "", "")] * 3, VECTORS))
    assert none.components.shape == (0, 0) and one.components.shape == (2, 0) and one.count == 3
    # The second entry repeats the first, so there is one direction only; repeated rows count.
    line = spark.createDataFrame([(i, [i % 5, i % 5], "", "") for i in range(10)], VECTORS)
    model = fit_whitening(line)
    assert model.variances == pytest.approx([4.0]) and model.explained == pytest.approx([1.0])
    assert line.select(F.size(whitened(model)).alias("k")).distinct().collect() == [(1,)]
    with pytest.raises(ValueError):
        fit_whitening(spark.createDataFrame([(1, [1], "", ""), (2, [1, 2], "", "")], VECTORS))


def test_vectors_with_non_finite_entries_take_no_part(spark, tmp_path):
    vectors = [[0.5, 1.0], [1.5, 0.25], [-2.0, 3.0], [0.0, -1.0]]
    odd = [[float("nan"), 1.0], [1.0, float("inf")], [float("-inf"), 0.0], [None, 1.0], None]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    rows.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {(r.vec_id, r.n, r.deviation) for r in whiten_embeddings(spark, str(tmp_path)).collect()}
    x = np.floor(64 * np.array(vectors)).astype(int)
    assert got == {(i, 4, int(((4 * v - x.sum(axis=0)) ** 2).sum())) for i, v in enumerate(x)}

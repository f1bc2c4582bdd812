"""Whitening against NumPy's own eigenvectors."""

import os

import numpy as np
import pytest

from starmart.llm import characteristic, whitening
from starmart.sources.tables import read_table


@pytest.mark.parametrize("size", [1, 2, 3, 8, 20])
def test_polynomial_and_roots(size):
    rows = np.random.default_rng(size).integers(-9, 9, (size, size + 3))
    matrix = (rows @ rows.T).astype(object)
    moduli = characteristic.primes(characteristic.polynomial_bound(int(np.trace(matrix)), size).bit_length() // 30 + 2)
    found = characteristic.combined(moduli, [characteristic.polynomial_modulo(matrix, p) for p in moduli])
    assert np.allclose(np.array(found, float), np.poly(matrix.astype(float)), rtol=1e-5)
    roots = characteristic.largest_roots(found, size)
    assert np.allclose([r / 2**characteristic.ROOT_BITS for r in roots], np.linalg.eigvalsh(matrix.astype(float))[::-1])


def test_repeated_and_zero_roots():
    assert [r >> characteristic.ROOT_BITS for r in characteristic.largest_roots([1, -9, 24, -20, 0], 4)] == [5, 2, 2, 0]


def test_whitened_vectors_equal_numpy(spark):
    vectors = read_table(spark, os.environ["TEST_DATA_DIR"] + "/odd", "embeddings")
    vectors = vectors.unionByName(vectors.limit(40)).withColumn("x", vectors["label"])  # copies must not count
    found, given = whitening.whitened(vectors).toPandas(), vectors.toPandas()
    given = given[[v is not None and all(x is not None and np.isfinite(x) for x in v) for v in given["embedding"]]]
    rows = np.floor(64 * np.stack(given["embedding"]).astype(float)).astype(int) + 1_000_000
    fit = np.unique(rows, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    expected = (rows - total / n) @ axes / np.sqrt(values)
    assert len(found) == 16 * len(given) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    first = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component")
    own = first.loc[given["vec_id"]]
    signs = np.sign((own["whitened"].values * expected).sum(0))
    assert np.allclose(own["whitened"].values, expected * signs, atol=1e-8)
    assert np.allclose(own["explained"].values, values / np.trace(centred.T @ centred / n))
    assert (own["deviation"].values[:, 0] == ((n * rows - total) ** 2).sum(1)).all()


def test_unusable_single_and_symmetric_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [3.0, 1.0]), (4, [float("nan"), 1.0]), (5, None), (6, [None, 1.0]), (7, [float("inf"), 0.0])]
    vectors = spark.createDataFrame(rows, schema)
    found = whitening.whitened(vectors).collect()
    assert {(r["vec_id"], r["component"], r["n"]) for r in found} == {(1, 1, 2), (2, 1, 2), (None, 1, 2)}
    assert whitening.whitened(vectors.where("vec_id < 3")).isEmpty() and whitening.whitened(vectors.where("vec_id = 5")).isEmpty()
    corners = spark.createDataFrame([(i, [float(i == j) for j in range(5)]) for i in range(5)], schema)
    assert all(abs(r["explained"] - 0.25) < 1e-12 and r["identity_error"] < 1e-9 and r["component"] < 5 for r in whitening.whitened(corners).collect())


def test_vectors_of_several_lengths_fail(spark):
    with pytest.raises(ValueError):
        whitening.whitened(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))

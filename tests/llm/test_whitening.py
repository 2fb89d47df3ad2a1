"""Whitened embeddings against a floating-point version, and the exact steps against plain ones."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def plain(vectors):
    x = np.floor(256 * np.array(vectors, dtype=np.float64))
    fitted = np.unique(x, axis=0)
    away = fitted - fitted.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(fitted))
    values, vectors = values[::-1], vectors[:, ::-1]
    return len(fitted), (x - fitted.mean(axis=0)) @ vectors / np.sqrt(np.maximum(values, 1e-9)), values / values.sum()


def test_components_match_floating_point(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.2, 3, 12)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200
    odd = [(None, vectors[1]), (1001, None), (1002, [None] * 12), (1003, [math.nan] * 12), (1004, [math.inf] * 12), (1005, [1.0] * 11 + [-math.inf])]
    rows = [*enumerate(vectors), *odd]
    found = whitening.whitened_embeddings(spark.createDataFrame([(i, v, "", "") for i, v in rows], SCHEMA)).toPandas()
    n, expected, explained = plain(vectors)
    assert len(found) == 4 * (len(vectors) + 1)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    found = found.dropna(subset=["vec_id"]).sort_values(["component", "vec_id"])
    for k in range(4):
        mine = found[found.component == k + 1]
        assert mine.explained.iloc[0] == pytest.approx(explained[k], rel=1e-9)
        got = mine.whitened.to_numpy()
        assert min(np.abs(got - expected[:, k]).max(), np.abs(got + expected[:, k]).max()) < 1e-9


def test_deviation_is_exact_also_for_huge_entries(spark):
    rows = [(1, [1e12, 0.5], "", ""), (2, [3e12, -0.5], "", ""), (3, [0.0], "", "")]
    found = whitening.whitened_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, component string"))
    x = [[256 * 10**12, 128], [768 * 10**12, -128], [0, 0]]
    sums = [sum(c) for c in zip(*x)]
    expected = {i + 1: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert {r.vec_id: int(r.deviation) for r in found.collect()} == expected


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [[]], [None]])
def test_no_spread_gives_no_components(spark, vectors):
    rows = [(i, v, "", "") for i, v in enumerate(vectors)]
    assert whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_flat_dimensions_give_fewer_components(spark):
    rows = [(i, [float(i), float(i), 5.0], "", "") for i in range(10)]
    found = whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA))
    assert found.agg(F.max("component"), F.max("explained")).first() == (1, 1.0)


def test_equal_roots_get_vectors_at_right_angles():
    matrix = [[12 * (i == j) for j in range(6)] for i in range(6)]
    matrix[5][5] = 30
    polynomial = whitening.characteristic_polynomial(matrix)
    assert polynomial == [int(c) for c in np.round(np.poly([12] * 5 + [30])).tolist()]
    roots = whitening.largest_roots(polynomial, 4)
    assert [root / 2**places for root, places in roots] == pytest.approx([30, 12, 12, 12], rel=1e-15)
    vectors = whitening.unit_eigenvectors(matrix, roots)
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-12

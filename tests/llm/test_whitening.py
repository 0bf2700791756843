"""Whitening against exact sums in plain Python and properties of principal components."""

from fractions import Fraction
from math import floor

import numpy as np
import pytest

from unitecon.llm.whitening import covariance, fit_whitening, identity_error, whiten


def made_up_vectors(seed, rows, size, factor=1.0):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((rows, size)) @ rng.standard_normal((size, size)) * factor).astype(np.float32).tolist()


@pytest.mark.parametrize("factor", [1.0, 1e6])
def test_covariance_and_deviation_are_exact(spark, factor):
    vectors = made_up_vectors(1, 40, 5, factor)
    odd = [None, [], [1.0], [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5, vectors[0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(3)
    x = [[floor(64 * c) + 1_000_000 for c in v] for v in [*vectors, vectors[0]]]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    fitted = fit_whitening(table, components=3)
    assert (fitted.count, fitted.sums) == (n, sums)
    found = covariance(table.select("embedding"), 5, n, sums)
    for i in range(5):
        for j in range(5):
            exact = Fraction(sum((n * r[i] - sums[i]) * (n * r[j] - sums[j]) for r in x), n**3)
            assert found[i, j] == pytest.approx(float(exact), rel=1e-15)
    whitened = whiten(table, fitted)
    assert {r.vec_id: int(r.deviation) for r in whitened.collect()} == {
        i: sum((n * c - s) ** 2 for c, s in zip(r, sums, strict=True)) for i, r in zip([*range(40), 47], x, strict=True)}
    values = np.array([r.whitened for r in whitened.collect()])
    assert np.abs(np.cov(values.T, bias=True) - np.eye(3)).max() < 1e-9
    assert identity_error(whitened, 3) < 1e-9
    assert fitted.explained == sorted(fitted.explained, reverse=True) and sum(fitted.explained) < 1


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for vectors, rows in ((table, 2), (table.limit(0), 0), (table.selectExpr("vec_id", "null embedding").selectExpr(
            "vec_id", "cast(embedding as array<double>) embedding"), 0)):
        fitted = fit_whitening(vectors)
        found = whiten(vectors, fitted).collect()
        assert fitted.explained == [] and len(found) == rows and all(r.whitened == [] and r.deviation == 0 for r in found)
        assert identity_error(whiten(vectors, fitted), 0) is None

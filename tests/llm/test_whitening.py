"""Whitening against covariances from products, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strata.llm import whitening


@pytest.mark.parametrize("scale", [0.1, 5e6])
def test_whitening_matches_plain_covariance(spark, scale):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * scale).round(6)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 1.0, 1.0, 1.0], "x"), (903, [math.nan] * 5, "x"), (904, [math.inf] * 5, "x"), (905, [1.0], "x"), (None, rows[0][1], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string")
    model = whitening.fit(table, components=3)
    got = {r.vec_id: r for r in whitening.whiten(table, model).collect()}

    used = np.floor(1024 * np.vstack((vectors, vectors[:1]))).astype(np.int64) + 100_000
    values, directions = np.linalg.eigh(np.cov(used.T.astype(float), bias=True))
    assert np.allclose(model.variances, values[::-1][:3])
    assert np.allclose(model.explained, values[::-1][:3] / values.sum())
    want = (used - used.mean(0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert sorted(got, key=str) == sorted([*range(300), None], key=str)
    sums = [int(s) for s in used.sum(0)]
    for i in range(300):
        assert np.allclose(np.abs(got[i].whitened), np.abs(want[i]), atol=1e-6)
        assert int(got[i].deviation) == sum((len(used) * int(x) - s) ** 2 for x, s in zip(used[i], sums))
    assert whitening.identity_error(whitening.whiten(table, model), 3) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    model = whitening.fit(table)
    assert len(model.variances) == 0
    found = whitening.whiten(table, model)
    assert all(r.whitened == [] and r.deviation == 0 for r in found.collect())
    assert whitening.identity_error(found, 0) == 0.0

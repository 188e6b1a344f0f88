"""Whitening against numpy's eigenvectors.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from canvass.llm.whitening import fit_whitening, identity_error, whiten


def table(spark, x):
    return spark.createDataFrame([(i, "clash", row) for i, row in enumerate(x.tolist())], "id int, whitened_before string, vector array<double>").repartition(5)


def made_up(kind: str) -> np.ndarray:
    pick = np.random.default_rng(4)
    x = pick.standard_normal((700, 20))
    if kind == "uneven":
        return x * np.geomspace(1000, 0.01, 20) + 1e5
    if kind == "few directions":
        return np.hstack([x[:, :3] @ pick.standard_normal((3, 19)), np.full((700, 1), 7.0)])
    if kind == "one dimension":
        return x[:, :1]
    return np.floor(1024 * x) + 100_000 if kind == "whole numbers" else x


@pytest.mark.parametrize("block", [1, 3, 8])
@pytest.mark.parametrize("kind", ["even", "uneven", "few directions", "whole numbers", "one dimension"])
def test_components_equal_numpy(spark, kind, block):
    x = made_up(kind)
    vectors = table(spark, x)
    model = fit_whitening(vectors, components=5, block=block)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    kept = {"few directions": 3, "one dimension": 1}.get(kind, 5)
    assert len(model.variances) == kept
    assert model.variances == pytest.approx(values[::-1][:kept], rel=1e-9)
    assert model.total_variance == pytest.approx(values.sum())
    assert np.abs(model.components @ axes[:, ::-1][:, :kept]) == pytest.approx(np.eye(kept), abs=1e-8)
    assert identity_error(vectors, model) < 1e-8
    found = {r["id"]: r["whitened"] for r in whiten(vectors, model).collect()}
    assert np.array([found[i] for i in range(len(x))]) == pytest.approx(model.coordinates(x), abs=1e-12)


def test_no_spread_and_no_rows(spark):
    for rows in (np.zeros((0, 4)), np.ones((1, 4)), np.ones((9, 4))):
        vectors = table(spark, rows)
        model = fit_whitening(vectors)
        assert len(model.variances) == 0 and identity_error(vectors, model) == 0
        assert [r["whitened"] for r in whiten(vectors, model).collect()] == [[]] * len(rows)


def test_different_lengths_are_an_error(spark):
    vectors = spark.createDataFrame([([1.0, 2.0],), ([1.0],), ([3.0, 4.0, 5.0],)], "vector array<double>")
    with pytest.raises(Exception, match="differ in length"):
        fit_whitening(vectors)

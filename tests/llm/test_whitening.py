"""Whitened vectors against numpy's eigenvectors of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from surveylens.llm import whitening

DDL = "vec_id BIGINT, embedding ARRAY<FLOAT>, x INT, whitened INT"


def expected(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.unique(np.floor(64 * np.array(vectors, np.float32).astype(float)) + 1_000_000, axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("size, components", [(5, 3), (60, 4)])
def test_directions_match_numpy(spark, size, components):
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((400, size)) * np.linspace(3, 1, size)).tolist()
    vectors += vectors[:50]
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0], []]
    table = spark.createDataFrame([(k, v, 1, 2) for k, v in enumerate(vectors + odd)], DDL)
    grid = whitening.on_grid(table, "vec_id", "embedding")
    fit = whitening.fit_whitening(grid, components)
    x, values, directions = expected(vectors)
    assert fit.count == len(x)
    assert fit.variances == pytest.approx(values[:components], rel=1e-10)
    assert fit.explained == pytest.approx(values[:components] / values.sum(), rel=1e-10)
    assert np.abs((fit.directions * directions[:, :components]).sum(axis=0)) == pytest.approx(1, abs=1e-10)
    assert fit.identity_error < 1e-9

    rows = {r.vec_id: r for r in whitening.whiten(grid, fit).collect()}
    assert sorted(rows) == list(range(len(vectors)))
    sums = x.sum(axis=0)
    for k in (0, 7, 399):
        own = np.floor(64 * np.float32(vectors[k]).astype(float)) + 1_000_000
        assert rows[k].deviation == sum(int(d) ** 2 for d in len(x) * own - sums)
        want = (own - x.mean(axis=0)) @ directions[:, :components] / np.sqrt(values[:components])
        assert np.abs(rows[k].whitened) == pytest.approx(np.abs(want), abs=1e-8)
    assert rows[400].whitened == rows[0].whitened


def test_without_spread_there_are_no_directions(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0, 0), (2, [1.0, 2.0], 0, 0)], DDL)
    fit = whitening.fit_whitening(whitening.on_grid(table, "vec_id", "embedding"))
    assert (fit.count, len(fit.variances), fit.identity_error) == (1, 0, 0)


def test_an_empty_table_has_no_fit(spark):
    assert whitening.fit_whitening(whitening.on_grid(spark.createDataFrame([], DDL), "vec_id", "embedding")) is None

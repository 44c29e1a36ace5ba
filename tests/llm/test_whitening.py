"""Whitening against a dense decomposition, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tapeline.llm.whitening import directions, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component int"


def triangle(x):
    full = np.zeros((x.shape[1],) * 2)
    r = np.linalg.qr(x, mode="r")
    full[: len(r)] = r
    return full


@pytest.mark.parametrize("kind", ["normal", "graded", "few", "repeated", "equal"])
def test_directions_equal_a_dense_decomposition(kind):
    draw = np.random.RandomState(1)
    x = {
        "normal": draw.randn(200, 40), "graded": draw.randn(200, 40) * np.logspace(0, -7, 40), "few": draw.randn(9, 40),
        "repeated": np.repeat(draw.randn(200, 5), 8, axis=1), "equal": np.eye(40),
    }[kind]
    values, vectors = directions(triangle(x), 32)
    expected, k = np.linalg.svd(x, compute_uv=False) ** 2, vectors.shape[1]
    assert k == min(32, np.linalg.matrix_rank(x))
    assert np.allclose(values[:k], expected[:k], rtol=1e-12)
    white = x @ vectors / np.sqrt(values[:k])
    assert np.abs(white.T @ white - np.eye(k)).max() < 1e-9
    assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-9


def test_rows_are_whitened(spark):
    draw = np.random.RandomState(2)
    mixed = (draw.randn(300, 6) @ draw.randn(6, 6)).astype(np.float32)
    mixed[:, 5] = 0.25  # without variance
    vectors = [[float(c) for c in v] for v in mixed]
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "x", 1) for i, v in enumerate([*vectors, *odd])] + [(0, vectors[0], "x", 1), (None, vectors[1], "x", 1)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()

    x = np.floor(64 * np.array([*vectors, vectors[0], vectors[1]])).astype(np.int64) + 1_000_000
    n, s = len(x), x.sum(axis=0)
    assert len(got) == 5 * n and set(got["component"]) == {1, 2, 3, 4, 5} and set(got["n"]) == {n}
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1][:5], basis[:, ::-1][:, :5]
    expected = (x - s / n) @ basis / np.sqrt(values)
    one = got[got["vec_id"] == 7].sort_values("component")
    assert np.allclose(np.abs(one["whitened"]), np.abs(expected[7]), atol=1e-9)
    assert set(one["deviation"]) == {int(((n * x[7] - s) ** 2).sum())}
    assert np.allclose(one["explained"], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)
    wide = got[got["component"] == 2]["whitened"]
    assert abs(wide.mean()) < 1e-9 and abs(wide.var(ddof=0) - 1) < 1e-9 and got["identity_error"].max() < 1e-9


def test_vectors_without_variance_give_no_rows(spark):
    same = [(i, [1.0, 2.0], "x", 1) for i in range(5)]
    for rows in (same, [], [(1, None, "x", 1)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0

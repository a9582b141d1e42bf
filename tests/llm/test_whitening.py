"""Whitening against numpy's own decomposition, and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetlake.llm import spectrum, whitening


def grid(vector) -> list[int] | None:
    """The vector on the grid, or nothing if it has to be left out."""
    if not vector or any(c is None or not math.isfinite(c) for c in vector):
        return None
    return [math.floor(64 * c) + 1_000_000 for c in vector]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_numpy(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    rows = {r.vec_id: grid(r.embedding) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()}
    rows = {vec_id: x for vec_id, x in rows.items() if x}
    fit = np.array(sorted({tuple(x) for x in rows.values()}))
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    found = {(r.vec_id, r.component): r for r in whitening.whitened_embeddings(spark, tables_dir).collect()}
    assert found.keys() == {(vec_id, k) for vec_id in rows for k in range(1, 17)}
    signs = None
    for vec_id, x in rows.items():
        got = [found[vec_id, k] for k in range(1, 17)]
        assert {r.n for r in got} == {n}
        assert {r.deviation for r in got} == {sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))}
        want = (np.array(x) - sums / n) @ vectors / np.sqrt(values)
        ours = np.array([r.whitened for r in got])
        signs = np.sign(want * ours) if signs is None else signs
        assert np.allclose(ours * signs, want, atol=1e-7)
        assert np.allclose([r.explained for r in got], values / np.trace(np.cov(fit.T, bias=True)), rtol=1e-9)
        assert max(r.identity_error for r in got) < 1e-9


def make(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id int, embedding array<float>, x string")


def test_odd_vectors(spark, tmp_path):
    vectors = [None, [], [1.0, None], [math.nan, 1.0], [1.0, math.inf], [1.0], [0.5, 0.25], [0.5, 0.25], [1.5, 0.25], [-3.0, 0.25]]
    make(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    # The second entry never varies, so there is one component; equal vectors count once in the fit.
    assert sorted((r.vec_id, r.component, r.n) for r in found) == [(6, 1, 3), (7, 1, 3), (8, 1, 3), (9, 1, 3)]
    assert {round(r.explained, 12) for r in found} == {1.0}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_no_spread_gives_no_rows(spark, tmp_path, vectors):
    make(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0


def matrices():
    rng = np.random.default_rng(5)
    flat = rng.normal(size=(40, 20))
    flat[:, 3], flat[:, 7] = 0, flat[:, 8]
    return {
        "random": rng.normal(size=(50, 50)),
        "one by one": np.array([[3.0]]),
        "zero": np.zeros((4, 4)),
        "equal values": np.ones((30, 30)) + 3 * np.eye(30),
        "independent parts": np.kron(np.eye(3), rng.normal(size=(9, 9))),
        "deficient": np.linalg.qr(flat, mode="r"),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_vectors(name):
    matrix = matrices()[name]
    values, vectors = spectrum.right_singular(matrix, min(12, len(matrix)))
    square = matrix.T @ matrix
    largest = max(np.abs(square).max(), 1.0)
    assert np.allclose(values, np.linalg.eigvalsh(square)[::-1][: len(values)], atol=1e-12 * largest)
    assert np.allclose(square @ vectors, vectors * values, atol=1e-10 * largest)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)

"""Whitening against a dense eigendecomposition.  All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import whitening
from starmart.llm.whitening import Spectrum, whiten


def test_rank_one_updates_keep_the_spectrum():
    rng = np.random.default_rng(1)
    blocks = [rng.normal(size=(n, 7)) * [1, 1, 1, 0, 1e-3, 50, 2] + 9 for n in (1, 1, 3, 40, 2)]
    blocks += [np.ones((4, 7)), blocks[3]]
    found = Spectrum.empty(7)
    for block in blocks:
        found.add_block(block)
    rows = np.concatenate(blocks)
    scatter = (rows - rows.mean(axis=0)).T @ (rows - rows.mean(axis=0))
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(7), atol=1e-12)
    assert np.allclose((found.vectors * found.values) @ found.vectors.T, scatter, atol=1e-9 * scatter.max())


def dense(vectors: dict[int, np.ndarray], components: int):
    x = {k: np.floor(64 * v.astype(float)).astype(int) + 1_000_000 for k, v in vectors.items()}
    fit = np.unique(list(x.values()), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    whitened = {k: ((n * v - sums) / n) @ directions[:, :components] / np.sqrt(values[:components]) for k, v in x.items()}
    deviation = {k: int(((n * v - sums).astype(object) ** 2).sum()) for k, v in x.items()}
    return n, deviation, whitened, values / values.sum()


def test_equals_a_dense_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    rng = np.random.default_rng(2)
    mix = rng.normal(size=(12, 12))
    vectors = {k: (rng.normal(size=12) @ mix).astype("f4") for k in range(400)}
    vectors |= {400 + k: vectors[0] for k in range(50)}
    rows = [(k, v.tolist()) for k, v in vectors.items()]
    rows += [(900, None), (901, [1.0, None] * 6), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(7)
    n, deviation, want, explained = dense(vectors, 5)
    found: dict[int, list] = {}
    for r in whiten(table, components=5).collect():
        found.setdefault(r.id, []).append(r)
        assert r.n == n and r.deviation == deviation[r.id] and r.identity_error < 1e-10
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-10)
    assert sorted(found) == sorted(vectors)
    got = np.array([[r.whitened for r in sorted(found[k], key=lambda r: r.component)] for k in vectors])
    dense_rows = np.array([want[k] for k in vectors])
    signs = np.sign((got * dense_rows).sum(axis=0))
    assert np.allclose(got * signs, dense_rows, atol=1e-9)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).isEmpty()
    assert whiten(spark.createDataFrame([(1, None)], schema)).isEmpty()
    rows = whiten(spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], schema)).collect()
    assert sorted((r.id, r.component, r.n, r.deviation, r.whitened) for r in rows) == [
        (k, c, 1, 0, None) for k in (1, 2) for c in (1, 2)
    ]


def test_deviations_beyond_a_long_are_null():
    assert whitening._deviations(np.array([[1 << 31, 1], [1 << 32, 0]])) == [(1 << 62) + 1, None]

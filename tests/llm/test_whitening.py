"""Whitened embeddings against plain exact arithmetic."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np

from tidemark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string, whitened int"


def on_grid(vector: list[float]) -> tuple[int, ...]:
    return tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector)


def test_components_equal_plain_arithmetic(spark):
    rng = random.Random(1)
    vectors = [[rng.gauss(0, s) for s in (9, 5, 2, 1, 0.5)] for _ in range(300)]
    vectors += [vectors[0]] * 100  # a third of all rows may be copies
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1e30] * 5, [], [1.0, 2.0]]
    rows = [(i, v, "own", 1) for i, v in enumerate([*vectors, *odd])]
    found, model = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA))
    found = {r["vec_id"]: r for r in found.collect()}
    assert set(found) == set(range(len(vectors)))

    fit = sorted(set(map(on_grid, vectors)))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = [[Fraction(n * c - s, n) for c, s in zip(x, sums)] for x in fit]
    cov = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(5)] for i in range(5)])
    values, axes = np.linalg.eigh(cov)
    assert model.n == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1] / values.sum(), rtol=1e-12)
    for i, v in enumerate(vectors):
        x = on_grid(v)
        assert found[i]["deviation"] == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        expected = np.array([float(c - Fraction(s, n)) for c, s in zip(x, sums)]) @ axes[:, ::-1] / np.sqrt(values[::-1])
        assert np.allclose(np.abs(found[i]["whitened"]), np.abs(expected), atol=1e-9)


def test_large_entries_stay_exact(spark):
    vectors = [[1e12, 1.0], [-1e12, 2.0], [5e11, -3.0], [0.0, 0.0]]
    found, model = whitening.whiten_vectors(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    grid = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*grid)]
    assert {r["vec_id"]: r["deviation"] for r in found.collect()} == {
        i: sum((4 * c - s) ** 2 for c, s in zip(x, sums)) for i, x in enumerate(grid)}


def test_vectors_without_spread_have_no_components(spark):
    for rows in ([], [(1, [0.5, 0.5], "", 0)] * 3, [(1, None, "", 0)]):
        found, model = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA))
        assert model is None and found.collect() == []
    line = [(i, [float(i), 2.0 * i, 1.0], "", 0) for i in range(9)]
    found, model = whitening.whiten_vectors(spark.createDataFrame(line, SCHEMA))
    assert len(model.explained) == 1 and all(len(r["whitened"]) == 1 for r in found.collect())

"""Whitened vectors against a plain eigenvalue decomposition in exact sums."""

from __future__ import annotations

import numpy as np
import pytest

from plantlens.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, weight string, key string"


def made_up(scale=40):
    rng = np.random.default_rng(4)
    rows = np.round(rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) * scale).astype(int) + 1_000_000
    return np.concatenate([rows, np.repeat(rows[:1], 50, axis=0), rows[:20]])


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if x is None else [None if c is None else int(c) for c in x], "clash", None) for i, x in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("weighted", [True, False])
def test_whitened_equals_plain_decomposition(spark, weighted):
    vectors = made_up()
    fit = vectors if weighted else np.unique(vectors, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((fit * n - sums) / n, rowvar=False, bias=True))
    found = sorted(whiten(frame(spark, [*vectors, None, [1, 2, None, 4, 5], [1, 2]]), 4, weighted).collect())
    assert [x["vec_id"] for x in found] == list(range(len(vectors)))
    assert {x["n"] for x in found} == {n} and found[0]["identity_error"] < 1e-9
    assert [int(x["deviation"]) for x in found] == [sum(int(d) ** 2 for d in row) for row in vectors * n - sums]
    assert np.allclose(found[0]["explained"], values[::-1][:4] / values.sum(), rtol=1e-9)
    ours, plain = np.array([x["whitened"] for x in found]), (vectors - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(ours * np.sign(ours[0]), plain * np.sign(plain[0]), atol=1e-6)


def test_constant_directions_have_no_scale(spark):
    found = whiten(frame(spark, [[1, 5, 5], [2, 5, 5], [4, 5, 5]])).collect()
    assert all(x["whitened"][0] is not None and x["whitened"][1:] == [None, None] and x["identity_error"] < 1e-9 for x in found)
    alone = whiten(frame(spark, [[1, 5]])).first()
    assert (alone["whitened"], alone["identity_error"], alone["deviation"]) == ([None, None], None, 0)
    assert whiten(frame(spark, [])).count() == 0 and whiten(frame(spark, [None])).count() == 0


def test_deviation_beyond_64_bits_is_exact(spark):
    vectors = [[0, 3 * 10 ** 9], [4 * 10 ** 9, 0], [0, 0]]
    sums = [sum(x) for x in zip(*vectors)]
    found = sorted(whiten(frame(spark, vectors)).collect())
    assert [int(x["deviation"]) for x in found] == [sum((3 * c - s) ** 2 for c, s in zip(x, sums)) for x in vectors]

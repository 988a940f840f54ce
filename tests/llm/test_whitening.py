"""Whitening against numpy's eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from claimlens.llm import whitening
from claimlens.plans.workspace import WorkTables


def scatter(x: np.ndarray) -> np.ndarray:
    return (x - x.mean(0)).T @ (x - x.mean(0))


def data(kind: str) -> np.ndarray:
    x = np.random.default_rng(3).normal(0, 150, (300, 12)).round()
    if kind == "copies":
        x[:200] = x[0]
    if kind == "dependent":
        x[:, 4], x[:, 5] = x[:, 3], 7
    if kind == "few":
        x = x[:5]
    if kind == "far":
        x = x + 1e6
    return x


@pytest.mark.parametrize("kind", ["plain", "copies", "dependent", "few", "far"])
def test_spectrum_after_updates_and_a_merge(kind):
    x = data(kind)
    parts = [whitening.Spectrum.empty(12), whitening.Spectrum.empty(12)]
    for i, row in enumerate(x):
        parts[i % 2].add(1.0, row)
    parts[0].merge(parts[1])
    got, want = parts[0], scatter(x)
    top = np.linalg.eigvalsh(want)
    assert got.n == len(x)
    assert np.allclose(got.mean, x.mean(0), rtol=1e-12)
    assert np.abs(got.values - top).max() < 1e-11 * top.max()
    assert np.abs(got.vectors.T @ got.vectors - np.eye(12)).max() < 1e-12
    assert np.abs(got.vectors * got.values @ got.vectors.T - want).max() < 1e-11 * top.max()


@pytest.mark.parametrize("kind, components", [("plain", 8), ("dependent", 10), ("few", 4)])
def test_whitened_vectors(spark, kind, components):
    x = data(kind).astype(int)
    rows = [(i, [int(e) for e in row]) for i, row in enumerate(x)]
    odd = [(900, None), (901, []), (902, [1] * 3), (903, [1] * 11 + [None])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, x array<long>").repartition(11)
    got = whitening.whiten(vectors, WorkTables(spark, "test"), components=12).toPandas()
    assert sorted(got["component"].unique()) == list(range(1, components + 1 if kind != "plain" else 13))
    values, axes = np.linalg.eigh(scatter(x) / len(x))
    kept = got["component"].max()
    values, axes = values[::-1][:kept], axes[:, ::-1][:, :kept]
    want = (x - x.mean(0)) @ axes / np.sqrt(values)
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(white * np.sign((white * want).sum(0)) - want).max() < 1e-8
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    assert np.allclose(got.groupby("component")["explained"].first(), values / np.trace(scatter(x) / len(x)), rtol=1e-9)
    exact = [sum((len(x) * int(e) - int(s)) ** 2 for e, s in zip(row, x.sum(0), strict=True)) for row in x]
    assert [int(d) for d in got.groupby("vec_id")["deviation"].first()] == exact


def test_nothing_to_whiten(spark):
    schema = "vec_id long, x array<long>"
    for rows in ([], [(1, None)], [(1, [4, 5])], [(1, [4, 5]), (2, [4, 5])]):
        out = whitening.whiten(spark.createDataFrame(rows, schema), WorkTables(spark, "test"))
        assert out.count() == 0 and out.columns[:2] == ["vec_id", "component"]

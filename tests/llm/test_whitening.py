"""Whitening against eigenvectors computed directly, with clustered eigenvalues and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from feedmart.llm import whitening
from feedmart.llm.whitening import eigenvectors, fit_whitening, usable, whiten

from table_checks import data_dir


@pytest.mark.parametrize("gaps", [np.arange(1, 25), np.repeat([1, 2, 3], 8), 1 + np.arange(24) * 1e-9, np.r_[np.zeros(20), 1, 1 + 1e-12, 2, 5]])
def test_eigenvectors_are_right_to_double_precision(gaps):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(24, 24)))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (3 * np.eye(24) - turn.T @ turn) / 2
    a = turn @ np.diag(np.sort(gaps)[::-1].astype(np.longdouble)) @ turn.T
    a = (a + a.T) / 2
    values, x = eigenvectors(a)
    assert np.abs(values - np.sort(gaps)[::-1]).max() < 1e-16 * 24 * np.max(gaps)
    assert np.abs(x.T @ x - np.eye(24)).max() < 1e-16
    assert np.abs(a @ x - x * values).max() < 1e-16 * 24 * np.max(gaps)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_a_direct_computation(spark, scale):
    root = data_dir(scale)
    rows = whitening.whitening_report(spark, root).toPandas()
    stored = [r for r in spark.read.parquet(f"{root}/embeddings.parquet").collect() if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    x = np.floor(1024 * np.array([r["embedding"] for r in stored], float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(rows) == 8 * n and set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-12
    assert sorted(rows["deviation"][rows["component"] == 1]) == sorted(((n * x - sums) ** 2).sum(axis=1))
    values, vectors = np.linalg.eigh(np.cov((n * x - sums).T / n, bias=True))
    for k in range(8):
        got = rows[rows["component"] == k + 1]
        want = (n * x - sums) / n @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(np.sort(np.abs(got["whitened"])), np.sort(np.abs(want)), atol=1e-8)
        assert np.isclose(got["explained"].iloc[0], values[-1 - k] / values.sum(), rtol=1e-10)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0, 3.0], [2.0, 2.0, 1.0], [0.0, 2.0, 5.0], [9e9, 2.0, 5.0], None, [], [1.0, None, 1.0], [nan, 1.0, 1.0], [inf, 1.0, 1.0], [1.0, 2.0]]
    table = spark.createDataFrame([(i % 3 or None, v, "x", "y") for i, v in enumerate(vectors)], "id long, v array<double>, whitened string, deviation string")
    rows, dims = usable(table, "v")
    assert (rows.count(), dims) == (4, 3)
    model = fit_whitening(rows, dims)
    x = [[int(1024 * e) + 100_000 for e in v] for v in vectors[:4]]
    sums = [sum(column) for column in zip(*x)]
    want = sorted(sum((4 * e - s) ** 2 for e, s in zip(v, sums)) for v in x)
    got = whiten(rows, model).collect()
    assert sorted(int(r["deviation"]) for r in got) == want and {len(r["whitened"]) for r in got} == {len(model.eigenvalues)} and len(model.eigenvalues) < 3
    same, dims = usable(table.where("id = 2").limit(1), "v")
    assert len(fit_whitening(same, dims).eigenvalues) == 0 and usable(table.limit(0), "v")[1] == 0


def test_tables_without_usable_vectors_give_no_rows(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitening_report(spark, str(tmp_path)).count() == 0

"""Components against numpy's own, exact deviations against plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from oncoframe.llm.whitening import eigenvectors, whiten_vectors


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [1, 1, 1, 2, 2, 9], [1e9, 1, 1e-3, 1e-3, 0, 0], [3] * 6, [0, 0, 0, 1, 1, 1], [-2, -1, 0, 1, 2, 7], [2, 2, 2, 2, 2, 8]])
def test_eigenvectors_take_the_matrix_apart(values):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0]
    a = basis @ np.diag(np.array(values, float)) @ basis.T
    found = eigenvectors((a + a.T) / 2)
    assert np.allclose(found.T @ found, np.eye(6), atol=1e-13)
    inner = found.T @ a @ found
    assert np.abs(inner - np.diag(np.diag(inner))).max() <= 1e-13 * max(map(abs, values))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 5)) * [900, 500, 90, 20, 0] @ np.linalg.qr(rng.normal(size=(5, 5)))[0]).astype(int) + 10**9
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [1, None, 3, 4, 5], ""), (902, [1, 2], ""), (903, [], "")]
    found = whiten_vectors(spark.createDataFrame([*rows, rows[0], (None, rows[1][1], ""), *odd], "vec_id long, vector array<long>, component string"), components=3).toPandas()
    x = np.vstack([x, x[:2]])
    assert len(found) == 3 * len(x) and set(found["n"]) == {len(x)}
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 4):
        part = found[found["component"] == k].dropna().drop_duplicates("vec_id").sort_values("vec_id")
        want = (x[:300] - x.mean(0)) @ basis[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(part["whitened"] - want).max(), np.abs(part["whitened"] + want).max()) < 1e-6
        assert np.allclose(part["explained"], values[-k] / values.sum(), rtol=1e-9)
    sums = [int(s) for s in x.sum(0)]
    exact = {i: sum((len(x) * int(c) - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in enumerate(x[:300])}
    assert {int(i): int(d) for i, d in zip(found["vec_id"], found["deviation"]) if i == i} == exact
    assert found["identity_error"].max() < 1e-9


def test_vectors_without_variance_give_no_rows(spark):
    for rows in ([], [(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])], [(1, None)]):
        found = whiten_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>"))
        assert found.count() == 0 and found.columns[-1] == "identity_error"


def test_deviations_beyond_64_bits(spark):
    rows = [(1, [2**40, 0]), (2, [-(2**40), 0]), (3, [0, 5])]
    found = whiten_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>")).where("component = 1").toPandas()
    assert dict(zip(found["vec_id"], map(int, found["deviation"]))) == {1: (3 * 2**40) ** 2 + 25, 2: (3 * 2**40) ** 2 + 25, 3: 100}

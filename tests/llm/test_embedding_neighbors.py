"""Near-copies of embeddings against all pairs."""

from __future__ import annotations

import math

import numpy as np

from oncoframe.llm.embedding_neighbors import near_copies

ROWS = "vec_id long, embedding array<float>, label int, kept string"


def test_links_and_components(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.standard_normal(16), i % 3) for i in range(900)]
    rows += [(1000 + i, rows[i][1] + 0.02 * rng.standard_normal(16), i % 3) for i in range(0, 200, 2)]
    rows += [(2000 + i, rows[5][1] * 3 + 0.05 * rng.standard_normal(16), 2) for i in range(700)]
    rows = [(i, [float(np.float32(x)) for x in v], k, "clash") for i, v, k in rows]
    rows += [(3000, None, 1, ""), (3001, [0.0] * 16, 1, ""), (3002, [math.nan] * 16, 1, ""), (3003, rows[5][1], None, ""), (3004, [None, *rows[5][1][1:]], 2, ""), (3005, [1.0], 2, ""), (3006, [], 2, "")]
    x = np.array([r[1] for r in rows[:1700]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:1700]])
    link = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(link, False)
    got = {r.vec_id: r for r in near_copies(spark.createDataFrame(rows, ROWS)).collect()}
    assert len(got) == len(rows)
    counted = np.array([got[r[0]].n_links for r in rows[:1700]])
    assert (counted <= link.sum(1)).all() and counted.sum() >= 0.98 * link.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(3000, 3007))
    assert got[2699].component_id == 5 and not got[2699].kept
    assert near_copies(spark.createDataFrame([], ROWS)).count() == 0


def test_close_groups_larger_than_the_neighbour_lists_are_one(spark):
    rng = np.random.default_rng(3)
    one, two = np.linalg.qr(rng.standard_normal((16, 2)))[0].T
    centres = [one, 0.986 * one + math.sqrt(1 - 0.986**2) * two]
    rows = [(i, [float(v) for v in centres[i % 2] + 1e-4 * rng.standard_normal(16)], 1, "") for i in range(40)]
    rows += [(100 + i, [float(v) for v in rng.standard_normal(16)], 1, "") for i in range(50)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_copies(spark.createDataFrame(rows, ROWS)).collect()}
    assert all(got[i] == (39, 0, i == 0) for i in range(40))
    assert all(got[i] == (0, i, True) for i in range(100, 150))

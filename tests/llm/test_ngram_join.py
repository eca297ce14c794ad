"""N-gram components against all pairs, for rare and for very large families."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest

from oncoframe.llm import ngram_join
from oncoframe.llm.ngram_join import drop_near_copies, ngram_components


def brute(rows, n, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    top = list(range(len(rows)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                top[root(i)] = root(j)
    least: dict = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((repr(d), len(s), repr(least.get(root(i)))) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True)))


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, odd_rows, monkeypatch, n, percent):
    monkeypatch.setattr(ngram_join, "LEAF_SETS", 24)
    rng = random.Random(n)
    rows = [(r[0], r[1]) for r in odd_rows]
    for size, copies in ((12, 20), (45, 60), (150, 90), (400, 12)):
        base = [f"v{rng.randrange(3000)}" for _ in range(size)]
        rows += [(1000 * size + i, edited(rng, base, rng.randrange(1 + size // 12))) for i in range(copies)]
    got = ngram_components(spark.createDataFrame(rows, "doc_id long, text string"), n, percent).collect()
    assert sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id)) for r in got) == brute(rows, n, percent)


def test_large_families_over_many_branches(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LEAF_SETS", 8)
    monkeypatch.setattr(ngram_join, "BRANCH_SETS", 16)
    rng = random.Random(9)
    base = [f"v{rng.randrange(3000)}" for _ in range(150)]
    rows = [(i, edited(rng, base, rng.randrange(1, 9))) for i in range(120)]
    got = ngram_components(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id)) for r in got) == brute(rows, 5, 80)


def test_only_sets_that_may_link_leave_their_branch():
    rng = np.random.default_rng(2)
    common = rng.integers(0, 1 << 62, 60)
    # Made-up sets: 0 and 1 nearly equal, 2 connected with 0 already, the others share too little.
    tokens = [np.append(common, rng.integers(0, 1 << 62, k)) for k in (3, 3, 3, *[90] * 40)]
    rows = pd.DataFrame({"one": 1, "two": 2, "branch": [1, 2, 2, *[1, 2] * 20], "node": range(43), "top": [0, 1, 0, *range(3, 43)],
                         "size": [len(t) for t in tokens], "bits": [np.packbits(ngram_join.bitmap(t)).view(np.int64) for t in tokens]})
    for every in (False, True):
        assert ngram_join.join_branches(80, every)(rows).to_numpy().tolist() == [[0, 1]]


def test_large_sets_are_told_apart_by_their_counts():
    rng = np.random.default_rng(4)
    draw = lambda k: rng.integers(0, 1 << 62, k)
    common = draw(12_000)
    # Made-up sets that fill their bitmaps: 0 and 1 nearly equal, the others share nothing.
    tokens = [np.append(common, draw(900)), np.append(common, draw(900)), *[draw(12_900) for _ in range(10)]]
    rows = pd.DataFrame({"one": 1, "two": 2, "branch": [1, 2] * 6, "node": range(12), "top": range(12), "size": [len(t) for t in tokens],
                         "bits": [np.packbits(ngram_join.bitmap(t)).view(np.int64) for t in tokens], "counts": list(map(ngram_join.part_counts, tokens))})
    assert len(ngram_join.join_branches(80, True)(rows.drop(columns="counts"))) == 36
    assert ngram_join.join_branches(80, True)(rows).to_numpy().tolist() == [[0, 1]]


def test_rows_that_a_join_needs_stay(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) as id", "id % 3 as k")
    wanted = rows.where("id is null or id % 100 = 0")
    found = ngram_join.likely_in(rows, wanted, ["id", "k"])
    assert found.columns == rows.columns and wanted.exceptAll(found).isEmpty() and found.count() < 250


def test_one_of_each_group_stays(odd_documents, no_documents):
    kept = drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 0 in ids and 120 not in ids and 123 not in ids
    assert drop_near_copies(no_documents).count() == 0

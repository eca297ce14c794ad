"""Mixed words by source against targets filled up step by step."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from oncoframe.llm.source_mix import mix_sources, mixed_documents


def filled(sizes: dict, weights=(5, 2, 1), passes=3) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        over = {s: passes * sizes[s] for s in share if share[s] > passes * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize("shard_rows", [3, 1000])
def test_taken_words_meet_targets(odd_documents, odd_rows, shard_rows):
    got = mix_sources(odd_documents, shard_rows=shard_rows).collect()
    assert len(got) == len(odd_rows)
    again = mix_sources(odd_documents.repartition(5), shard_rows=shard_rows).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    sizes: dict = defaultdict(int)
    for _, text, _, source, *_ in odd_rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets, taken = filled(dict(sizes)), defaultdict(int)
    by_size = {size: source for source, size in sizes.items()}
    assert len(by_size) == len(sizes)
    for row in got:
        assert 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[by_size[row.source_size]])
        taken[by_size[row.source_size]] += row.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2


def test_no_documents(no_documents):
    assert mix_sources(no_documents).count() == 0


def test_mixed_rows_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", 5, "x"), (2, None, "s", 6, "y")], "doc_id long, text string, source string, copies long, _id string")
    rows = {tuple(r) for r in mixed_documents(docs).collect()}
    assert rows == {(1, "a b c", "s", 5, "x")}

"""Near words, forms and roots against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from oncoframe.llm.spelling_variants import WORTH, choose_pivots, group_variants, letter_runs


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] if len(a) < len(b) else len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def expected(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    top = {w: min(vs, key=lambda v: (-counts[v], v.encode())) for w, vs in near.items() if vs}
    form = {w: v for w, v in top.items() if counts[v] >= ratio * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "aaaaaaab\U0001f600"])
def test_groups_equal_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = Counter()
    for _ in range(150):
        word = "".join(rng.choices(letters, k=rng.randint(4, 9)))
        for _ in range(4):
            words[word] += rng.choice([1, 2, 5, 30, 400])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1 :]
    rows = [(w, i) for w, n in words.items() for i in range(n)]
    found = group_variants(spark.createDataFrame([*rows, (None, 0)], "word string, key int"), least_length=4, ratio=3)
    counts = {w: n for w, n in words.items() if len(w) >= 4 and n >= 2}
    assert {tuple(r) for r in found.collect()} == expected(counts, 3)
    assert found.count() == len(counts)


def test_pivots_lie_apart_and_cost_least():
    rng = random.Random(1)
    for _ in range(300):
        length = rng.randint(5, 12)
        places = sorted({0, length - 2, *rng.choices(range(length - 1), k=3)})
        costs = [rng.uniform(1, 99) for _ in places]
        cost = {p: c for p, c in zip(places, costs, strict=True)}
        pairs = [(a, b) for a in places for b in places if b >= a + 2]
        assert choose_pivots(places, costs, length) == min(pairs, key=lambda p: cost[p[0]] * WORTH ** p[0] + cost[p[1]] * WORTH ** (length - 2 - p[1]))


def test_runs_of_odd_texts(spark, odd_documents, no_documents):
    docs = spark.createDataFrame([(1, "Élan ÄB-x, don't"), (2, None), (3, "42")], "doc_id long, text string")
    assert sorted(r.word for r in letter_runs(docs).collect()) == ["don", "t", "x", "Äb", "Élan"]
    assert group_variants(letter_runs(no_documents)).count() == 0
    assert group_variants(letter_runs(odd_documents)).count() > 0
